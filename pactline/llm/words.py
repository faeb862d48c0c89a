"""Vectorized word tokenization and n-gram hashing, using NumPy arrays over UTF-8 bytes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text on ASCII whitespace, producing the same words as ``split_words``."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` starts at word index ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(np.arange(len(text_ends)) + width <= text_ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow array."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(boundaries), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._octets(self.starts, lengths) + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            block_counts = (lengths[long_words] - 1) >> 3
            first_blocks = np.cumsum(block_counts) - block_counts
            word_indices = np.repeat(long_words, block_counts)
            byte_offsets = 8 * (
                np.arange(len(word_indices)) - np.repeat(first_blocks, block_counts) + 1
            )
            blocks = self._octets(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            block_hashes = mix64(blocks - byte_offsets.view(np.uint64) * _GOLDEN_GAMMA)
            hashes[long_words] = mix64(
                hashes[long_words] + np.add.reduceat(block_hashes, first_blocks)
            )
        return hashes

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)


def split_words(
    texts: pa.Array | pa.ChunkedArray | Sequence[str],
    is_separator: Callable[[np.ndarray], np.ndarray] = is_white_space,
) -> Words:
    """Tokenize texts into words. Nulls yield no words. ``is_separator`` must match newlines."""
    if isinstance(texts, Sequence):
        texts = pa.array(texts, pa.large_string())
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"\n".join([b"", *encoded, b"\n" * 8])
    separator_mask = is_separator(np.frombuffer(data, np.uint8))
    boundaries = np.flatnonzero(separator_mask[1:] != separator_mask[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
    num_ngrams = max(0, len(word_hashes) - width + 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)
