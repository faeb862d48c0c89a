"""Test substring deduplication against brute-force n-gram counts."""

import hashlib
import random
from collections import Counter

import pytest

from pactline.llm import passages, queries
from pactline.llm.passages import find_repeated_spans, remove_repeated_passages
from tests.llm.support import make_corpus, random_text, with_clashing_columns, words
from tests.support.compare import to_multiset, get_physical_plan


def expected_retained_words(texts: list[str | None], window: int) -> list[list[bytes]]:
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    retained = []
    for doc_words, doc_ngrams in zip(tokenized, ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        retained.append([word for i, word in enumerate(doc_words) if i not in removed])
    return retained


def assert_matches_brute_force(spark, rows, window, **options):
    cleaned = remove_repeated_passages(
        make_corpus(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, tuple((r.text or "").encode().split()), r.n_removed) for r in cleaned
    ]
    expected = [
        (doc_id, tuple(retained), len((text or "").encode().split()) - len(retained))
        for (doc_id, text), retained in zip(
            rows, expected_retained_words([text for _, text in rows], window)
        )
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize(
    "window, vocabulary, shard_words",
    [(1, 3000, 10**6), (6, 4, 10**6), (9, 3, 40), (35, 999, 300)],
)
def test_removal_matches_brute_force(spark, window, vocabulary, shard_words):
    rng = random.Random(window)
    shared_words = words(90, rng, vocabulary)
    texts = [None, "", " \t\n", "a " * (window + 1), "b " * window, "c d " * 50]
    for _ in range(70):
        start = rng.randrange(50)
        passage = shared_words[
            start : start + rng.choice([0, window - 1, window, window + 1, 60])
        ]
        doc_words = [
            *words(rng.randrange(30), rng, vocabulary),
            *passage,
            *words(9, rng, vocabulary),
        ]
        texts.append(
            "".join(word + rng.choice([" ", "\n", "\x0b\r"]) for word in doc_words)
        )
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, shard_words=shard_words
    )


def test_handles_long_texts_and_duplicate_or_null_ids(spark):
    rng = random.Random(1)
    long_doc = words(120_000, rng)
    repeated_text = random_text(40, rng)
    rows = [
        (1, " ".join(long_doc)),
        (2, " ".join([*long_doc[5_000:110_000], "x" * 100_000])),
        *[(3, repeated_text)] * 3,
        (3, random_text(50, rng)),
        (None, random_text(50, rng)),
        (None, " ".join(long_doc[:36])),
    ]
    assert sum(map(len, long_doc[5_000:110_000])) > passages._AUTOMATON_CHARACTERS
    assert_matches_brute_force(spark, rows, 35, shard_words=10**7)


def test_removal_preserves_remaining_whitespace_and_columns(spark):
    rows = [
        (1, "Top\n\none two three\n\nEnd \n"),
        (2, " go\tone  two three "),
        (3, " a b\n"),
    ]
    documents = with_clashing_columns(make_corpus(spark, [*rows, (4, None)]))
    cleaned = remove_repeated_passages(documents, 3)
    assert cleaned.columns == [*documents.columns, "n_removed"]
    assert get_physical_plan(cleaned.filter("text <> ''")).count("EvalPython") == 1
    assert to_multiset(
        cleaned.select("doc_id", "text", "n_removed", "spans")
    ) == to_multiset(
        [
            (1, "Top\n\nEnd \n", 3, "extra"),
            (2, " go", 3, "extra"),
            (3, " a b\n", 0, "extra"),
            (4, None, 0, "extra"),
        ]
    )


def test_adjacent_spans_are_merged(spark):
    documents = make_corpus(spark, [(1, "a b c d x e f"), (2, "a b y c d z e f")])
    rows = find_repeated_spans(documents, 2).collect()
    actual = {row.doc_id: list(map(tuple, row.spans)) for row in rows}
    assert actual == {1: [(0, 4), (5, 7)], 2: [(0, 2), (3, 5), (6, 8)]}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample):
    documents = queries.read_table(spark, sample, "documents").collect()
    expected = []
    for row, retained in zip(
        documents, expected_retained_words([row.text for row in documents], 35)
    ):
        word_count = len(row.text.encode().split())
        digest = hashlib.sha256(b" ".join(retained)).hexdigest()
        expected.append((row.doc_id, word_count, word_count - len(retained), digest))
    assert to_multiset(queries.repeated_passages(spark, sample)) == to_multiset(
        expected
    )
