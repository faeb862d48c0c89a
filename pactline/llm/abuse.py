"""Lexicon-based abuse scoring, with each match weighted by its context."""

import re
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pactline.llm.lexicon import LexiconAutomaton
from pactline.llm.words import Words, split_words

# Second-person and reported-speech markers in English, German, French and Spanish.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine bist toi vous eres tú usted".split()
)
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quoted word term slur sagte schrieb nannte wort dit écrit mot terme "
    "dijo escribió llamó palabra".split()
)
_OPEN_QUOTE = re.compile(r'(?:(?<!\S)["“]|[„«])[^"“”»]*$')
_CLOSING_QUOTE = re.compile(r'["“”»]')

_CONTEXT_WORDS = 6
_ADDRESSED = 2.0
_QUOTED = 0.3
_REPORTED = 0.4
_PER_EDIT = 0.5

_ASCII_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ASCII_SEPARATORS[list(b"@$")] = False


def dictionary_encode_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Lowercase and tokenize texts. Return the words, their dictionary codes and the vocabulary."""
    words = split_words(pc.utf8_lower(texts), _is_punctuation)
    encoded = words.strings().dictionary_encode()
    return words, encoded.indices.to_numpy(), encoded.dictionary


class AbuseScorer:
    """Scores texts by summing weighted term matches. Allowlisted ``ordinary`` words never match."""

    def __init__(self, terms: Iterable[str], ordinary: Collection[str]):
        self._automaton = LexiconAutomaton(terms)
        self._ordinary = ordinary

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the abuse score and word count of each text."""
        words, codes, vocabulary = dictionary_encode_words(texts)
        match_weights = np.zeros(len(vocabulary))
        for code, word in enumerate(vocabulary.to_numpy(zero_copy_only=False)):
            if (
                edits := self._automaton.edits(word)
            ) is not None and word not in self._ordinary:
                match_weights[code] = _PER_EDIT**edits
        match_indices = np.flatnonzero(match_weights[codes])
        text_indices = words.text_of(match_indices)
        weights = match_weights[codes[match_indices]] * [
            _context_weight(words, *match) for match in zip(match_indices, text_indices)
        ]
        return np.bincount(text_indices, weights, len(texts)), np.diff(words.offsets)


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII separators, U+0080 to U+00BF and U+2000 to U+203F.

    An asterisk inside a word is treated as a censored letter, not a separator.
    """
    mask = _ASCII_SEPARATORS.take(data)
    asterisks = np.flatnonzero(data == ord("*"))
    mask[asterisks] = mask[asterisks - 1] | mask[asterisks + 1]
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    mask[latin1_starts[:, None] + np.arange(2)] = True
    mask[
        general_punct_starts[data[general_punct_starts + 1] == 0x80, None]
        + np.arange(3)
    ] = True
    return mask


def _context_weight(words: Words, word_idx: int, text_idx: int) -> float:
    """Return a weight above 1 for a term directed at someone, or below 1 if quoted or reported."""
    first = word_idx - _CONTEXT_WORDS - 1
    last = word_idx + _CONTEXT_WORDS + 1
    start = (
        words.ends[first]
        if first >= words.offsets[text_idx]
        else words.text_starts[text_idx] - 1
    )
    end = (
        words.starts[last]
        if last < words.offsets[text_idx + 1]
        else words.text_starts[text_idx + 1]
    )
    before = words.data[start : words.starts[word_idx]].decode()
    after = words.data[words.ends[word_idx] : end].decode()
    context_words = re.findall(r"\w+", f"{before} {after}")
    in_quote_marks = _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.search(after)
    is_quoted = in_quote_marks or before[before.rfind("\n") :].startswith("\n>")
    is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(context_words)
    if is_quoted or is_reported:
        return (_QUOTED if is_quoted else 1) * (_REPORTED if is_reported else 1)
    return 1 if _SECOND_PERSON_WORDS.isdisjoint(context_words) else _ADDRESSED
