"""Test fingerprints against a scalar reference implementation and exact edit distances."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pactline.llm.edit_embedding import EditEmbedding, is_within_edit_distance
from pactline.llm.fingerprints import (
    are_near_duplicates,
    fingerprint,
    fingerprint_similarity,
    near_copy_classes,
)
from pactline.llm.words import mix64
from tests.llm.support import make_corpus, random_text, table, with_clashing_columns


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        num_deleted, inserted = rng.choice([(1, ""), (0, "#"), (1, "#")])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 9))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert is_within_edit_distance(left, right, max_edits) == (row[-1] <= max_edits)


def test_vectorized_fingerprints_match_scalar_reference():
    embedding = EditEmbedding(3)
    texts = [
        "a",
        "😀é\x00",
        random_text(40, random.Random(0)),
        random_text(5000, random.Random(1)),
    ]
    for text, bands in zip(texts, embedding.fingerprints(pa.array(texts))):
        bits = []
        for origin, salts in zip(embedding._origins.tolist(), embedding._salts):
            output, pos = [], 0
            while pos < len(text):
                lookup_index = (
                    origin
                    + len(output)
                    + int(embedding._symbols[ord(text[pos]) % 2**16])
                )
                output.append(ord(text[pos]))
                pos += int(embedding._stays[lookup_index % 2**16] == 1)
            positions = embedding._places[
                np.count_nonzero(embedding._lengths < len(output)) - 1
            ]
            bits.extend(mix64(np.array(output, np.uint64)[positions] + salts) >> 63)
        assert "".join(map(str, bits)) == "".join(f"{band:032b}" for band in bands)


def test_similarity_tracks_unchanged_fraction(spark):
    rng = random.Random(2)
    text = random_text(60_000, rng)
    other = random_text(60_000, rng)
    quarter, prefix = len(text) // 4, text[:3000]
    pairs = [(None, ""), (prefix, apply_random_edits(prefix, 1, rng))]
    pairs += [(text, text[:-quarter] + other[:quarter]), (text, other), ("a", "")]
    df = table(spark, pairs, "a string, b string")
    df = df.withColumns({"x": fingerprint("a"), "y": fingerprint("b")})
    is_near_duplicate = are_near_duplicates(("a", "b"), ("x", "y"))
    scores, flags = zip(
        *df.select(fingerprint_similarity("x", "y"), is_near_duplicate).collect()
    )
    assert scores == pytest.approx([1, 1, 0.77, 0.07, 0], abs=0.1)
    assert flags == (True, True, False, False, False)


def test_detects_near_duplicates_without_false_positives(spark):
    rng = random.Random(4)
    originals = [random_text(rng.randrange(150, 900), rng) for _ in range(100)]
    texts = [
        *originals,
        *(apply_random_edits(text, rng.randint(1, 6), rng) for text in originals),
    ]
    texts += [text[:-40] + "#" * 40 for text in originals]
    texts += [apply_random_edits(originals[0], 1, rng) for _ in range(100)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x"), (900, None), (901, "")]
    documents = with_clashing_columns(make_corpus(spark, rows))
    cluster_ids = dict(near_copy_classes(documents, block_rows=16).collect())
    assert (
        len(cluster_ids) == 403
        and cluster_ids[901] == 900
        and cluster_ids[None] is None
    )
    assert all(
        cluster_ids[n] == n and cluster_ids[200 + n] == 200 + n for n in range(100)
    )
    assert sum(cluster_ids[100 + n] == n for n in range(100)) >= 95
    assert {cluster_ids[300 + n] for n in range(100)} == {0}


def test_empty_input_returns_no_rows(spark):
    assert near_copy_classes(make_corpus(spark, [])).collect() == []
