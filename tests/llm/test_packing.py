"""Test sequence packing against a naive best-fit reference and check that token IDs round-trip."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pactline.llm import queries, tokens
from pactline.llm.packing import OpenBins, assemble_sequences, pack_documents
from tests.llm.support import make_corpus, random_text, with_clashing_columns
from tests.support.compare import to_multiset, get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ é ́x\x0bİ b\x85c\x1cd 12,5 😀",
    "\x01 a\x01",
    "a<|endoftext|>b <|startoftext|>",
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def expected_pieces(rows, tokenizer_file: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_list_reference(limit):
    rng, bins, free_spaces = random.Random(limit), OpenBins(100, limit), []
    for length in (rng.randint(1, 100) for _ in range(3000)):
        best_fit = min((space for space in free_spaces if space >= length), default=100)
        if best_fit < 100:
            free_spaces.remove(best_fit)
        if best_fit > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == limit :],
                best_fit - length,
            ]
        assert bins.place(length)[1] == 100 - best_fit


def test_word_encoder_matches_text_encoder_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    text_encoder = tokens.TextEncoder(tokenizer_path())
    word_encoder = tokens.WordEncoder(tokenizer_path())
    rng = random.Random(0)
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        [random_text(300, rng, 80)],
        [random_text(300, rng, 80), *EDGE_CASE_TEXTS],
    ):
        column = pa.array(texts, pa.string())
        assert (
            word_encoder.encode(column).to_pylist()
            == text_encoder.encode(column).to_pylist()
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, name):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(30_000, rng)]
    rows = [
        *enumerate(texts + [random_text(rng.randrange(30), rng) for _ in range(200)])
    ]
    rows += [rows[-1], (None, "no id")]
    documents = with_clashing_columns(make_corpus(spark, rows))
    packed = pack_documents(
        documents, tokenizer_path(name), capacity=64, by_word="word" in name
    )
    pieces = packed.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        expected_pieces(rows, tokenizer_path(name), 64)
    )
    assert max(sequence_lengths(pieces)) == 64
    assert "Exchange" not in get_physical_plan(packed)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = random.Random(2)
    rows = [(n, random_text(3, rng)) for n in range(100)]
    first, second = (
        to_multiset(
            pack_documents(
                make_corpus(spark, ordered_rows).coalesce(1),
                tokenizer_path(),
                capacity=40,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_corpus(spark, []), tokenizer_path()).collect() == []


def test_sample_corpus_is_packed_with_high_utilization(spark, sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in expected_pieces(rows, tokenizer_path(), 2048)
    ]
    pieces = queries.packed_pieces(spark, sample).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
