"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pactline.llm import jaccard, queries, tiles
from pactline.llm.jaccard import drop_near_duplicates, jaccard_classes
from tests.llm.support import (
    connected_component_ids,
    make_corpus,
    random_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support.compare import to_multiset


def brute_force_clusters(rows, shingle_size: int, threshold_pct: int):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right), 1)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    labels = connected_component_ids(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_chains(rng: random.Random) -> list[tuple[int, str | None]]:
    """Generate chains of near-duplicates by editing an earlier text from the same group."""
    texts = [
        None,
        "",
        " ",
        "One",
        "one",
        "ONE two",
        "one\ntwo",
        "É",
        "é",
        "a " * 9,
        "a a a",
    ]
    for length, num_variants in [
        (4, 8),
        (12, 15),
        (25, 25),
        (45, 90),
        (110, 30),
        (400, 6),
    ]:
        group = [words(length, rng)]
        for _ in range(num_variants):
            variant = list(rng.choice(group))
            pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            variant[pos : pos + rng.randrange(3)] = words(rng.randrange(3), rng, 9)
            group.append(variant)
        texts += [" ".join(tokens) for tokens in group]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, block_rows, count_links",
    [(3, 90, 512, True), (1, 55, 7, True), (3, 90, 4, False), (5, 80, 512, False)],
)
def test_clusters_and_counts_match_brute_force(
    spark, width, percent, block_rows, count_links
):
    rows = make_near_duplicate_chains(random.Random(block_rows))
    actual = jaccard_classes(
        make_corpus(spark, rows),
        shingle_words=width,
        threshold=percent / 100,
        count_links=count_links,
        block_rows=block_rows,
    )
    expected = [
        row[: 3 + count_links] for row in brute_force_clusters(rows, width, percent)
    ]
    assert to_multiset(actual.drop("row_hash", "is_first")) == to_multiset(expected)


def test_new_edges_merge_entire_components(spark):
    schema = "id long, component long"
    components = table(spark, [(2, 2), (3, 2), (5, 5), (6, 5), (8, 8), (9, 8)], schema)
    updates = table(spark, [(1, 1), (2, 1), (5, 1), (7, 1)], schema)
    expected = [*((n, 1) for n in (1, 2, 3, 5, 6, 7)), (8, 8), (9, 8)]
    assert to_multiset(tiles._merge_components(components, updates)) == to_multiset(
        expected
    )


def test_bitmap_filter_accepts_pair_at_threshold_and_rejects_pairs_below():
    rng = random.Random(0)
    measure = jaccard._Jaccard(1, 9, 10)
    base = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(base),
        " ".join(base[:90]),
        " ".join(base[:89]),
        random_text(100, rng),
    ]
    profiles = list(
        measure.profiles(
            pa.array(texts), np.zeros((2, jaccard._NUM_COUNTERS), np.uint8)
        )
    )
    prefilter = measure.screen(
        np.array([p[1] for p in profiles]), [p[2] for p in profiles]
    )
    for predicate in (prefilter, measure.verify(texts)):
        assert list(predicate(0, np.arange(1, 4))) == [True, False, False]


def test_keeps_one_row_per_cluster(spark):
    long_text = random_text(150_000, random.Random(1))
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        *[(3, "a b")] * 3,
        (4, "A B"),
        (5, None),
        (6, None),
    ]
    documents = with_clashing_columns(
        make_corpus(spark, [*rows, (None, "a b"), (7, "c"), (7, "d")])
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 3, 5, 6, 7, 7, None]
    )


def test_rows_with_duplicate_ids_are_compared_by_text(spark):
    text_a, text_b, text_c = (
        random_text(100, random.Random(seed)) for seed in range(3)
    )
    rows = [
        (1, text_a),
        (5, f"{text_a} more"),
        (5, text_b),
        (5, text_c),
        (8, f"{text_b} more"),
        (9, text_c),
    ]
    rows += [(9, text_c), (None, text_a), (4, ""), (4, "")]
    actual = jaccard_classes(make_corpus(spark, rows), count_links=True)
    expected = [(1, 1, 1), (5, 1, 1), (5, 5, 1), (5, 5, 2), (8, 5, 1), (9, 5, 2)]
    expected += [(9, 5, 2), (None, None, 0), (4, 4, 0), (4, 4, 0)]
    assert to_multiset(
        actual.select("doc_id", "component_id", "n_links")
    ) == to_multiset(expected)
    expected_rows = [(1, text_a), (5, text_b), (5, text_c), (None, text_a), (4, "")]
    assert to_multiset(drop_near_duplicates(make_corpus(spark, rows))) == to_multiset(
        expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(make_corpus(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(queries.similar_documents(spark, sample)) == to_multiset(
        brute_force_clusters(rows, 3, 90)
    )
