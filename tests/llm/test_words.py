"""Tests for vectorised word splitting and hashing against a plain Python reference."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from pactline.llm.words import split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1c aé😀")))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(texts)
    tokens = words.strings().to_pylist()
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        assert tokens[start:end] == [
            word.decode() for word in (text or "").encode().split()
        ]
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


def test_hashes_distinguish_words_differing_only_in_order_or_length():
    chunks = ["aaaaaaaa", "bbbbbbbb", "\x00" * 8, "a", "\x00"]
    distinct_words = {
        "".join(p) for n in range(1, 6) for p in itertools.product(chunks, repeat=n)
    }
    assert len(set(split_words(sorted(distinct_words)).hashes())) == len(distinct_words)
