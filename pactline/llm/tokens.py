"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pactline.llm.batches import chunk_by_weight
from pactline.llm.words import split_words

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_DIVIDER = "\x01"
_WORDS_PER_CALL = 512
_CHARACTERS_PER_CALL = 1 << 16


class TextEncoder:
    """Encodes whole texts, without adding special tokens."""

    def __init__(self, vocabulary_file: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null."""
        ids, counts = [np.empty(0, ID_TYPE)], [0]
        for chunk in chunk_by_weight(
            texts.fill_null("").to_pylist(), len, _CHARACTERS_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            counts.extend(map(len, id_lists))
        return pa.LargeListArray.from_arrays(np.cumsum(counts), np.concatenate(ids))


class WordEncoder:
    """Encodes each distinct word once, which is several times faster than encoding whole texts.

    Produces the same ids as ``TextEncoder`` if the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, vocabulary_file: str):
        self._encoder = TextEncoder(vocabulary_file)
        self._words = pa.array([], pa.large_string())
        self._ids = self._encoder.encode(self._words)
        self._divider = self._encoder.encode(pa.array([_DIVIDER])).values.to_numpy()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null."""
        words = split_words(texts)
        dict_encoded = words.strings().dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.LargeListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, *self._encode_new(new_words)])
        # Frequent words tend to be seen first, so stop caching when full rather than evicting.
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> Iterator[pa.LargeListArray]:
        """Encode each chunk of words as one delimited string to amortize per-call overhead."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            text = f" {_DIVIDER} ".join([*chunk.to_numpy(zero_copy_only=False), ""])
            ids = self._encoder.encode(pa.array([text])).values.to_numpy()
            delimiter_indices = np.flatnonzero(np.isin(ids, self._divider))
            if len(delimiter_indices) == len(chunk):
                offsets = np.append(
                    0, delimiter_indices - np.arange(len(delimiter_indices))
                )
                yield pa.LargeListArray.from_arrays(
                    offsets, np.delete(ids, delimiter_indices)
                )
            else:
                yield self._encoder.encode(chunk)
