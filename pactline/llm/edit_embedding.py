"""CGK embedding of edit distance into Hamming distance, using random walks shared by all texts.

At each step a walk emits the current character, and a random bit determined by the step and that
character decides whether it advances (Chakraborty, Goldenberg and Koucký, 2016). After an edit,
the walks over two texts diverge until they resynchronize and emit the same output again. Texts a
few edits apart thus differ in few output positions, from which the fingerprint samples single bits.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pactline.llm.words import mix64

NUM_WALKS = 4
BITS_PER_WALK = 256
FINGERPRINT_BITS = NUM_WALKS * BITS_PER_WALK
BAND_BITS = 32

_RANDOM_TAPE_LENGTH = 1 << 16
_MAX_OUTPUT_LENGTH = 1 << 36
_CHARACTERS_PER_BATCH = 4_000_000
_TEXTS_PER_BATCH = 500


class EditEmbedding:
    """Seeded random bits and sample positions. Fingerprints are comparable only within one seed."""

    def __init__(self, seed: int):
        draws = mix64(
            np.arange(4 * _RANDOM_TAPE_LENGTH, dtype=np.uint64)
            + np.uint64((seed + 1) << 32)
        )
        advance_draws, symbol_draws, salts, jump_draws = draws.reshape(
            4, _RANDOM_TAPE_LENGTH
        )
        # Each character and walk reads the same circular tape of random bits at its own offset.
        advance_steps = np.flatnonzero(np.tile(advance_draws & 1, 2))
        steps = np.arange(_RANDOM_TAPE_LENGTH)
        self._stays = (
            advance_steps[np.searchsorted(advance_steps, steps)] - steps + 1
        ).astype(np.uint16)
        self._symbols = np.argsort(symbol_draws).astype(np.uint16)
        self._origins = salts[-NUM_WALKS:].astype(np.uint16)
        self._salts = salts[:FINGERPRINT_BITS].reshape(NUM_WALKS, BITS_PER_WALK)
        self._lengths, self._places = _sample_positions(
            jump_draws.reshape(BITS_PER_WALK, -1) / 2.0**64
        )

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of 32-bit bands per text. Null and empty texts get all zeros."""
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        bands = np.zeros((len(texts), FINGERPRINT_BITS // BAND_BITS), np.int64)
        pending = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        while len(pending):
            batch_size = np.clip(
                _CHARACTERS_PER_BATCH // lengths[pending[0]], 1, _TEXTS_PER_BATCH
            )
            row_indices, pending = pending[:batch_size], pending[batch_size:]
            code_points = [
                _code_points(text) for text in texts.take(row_indices).to_pylist()
            ]
            run_lengths = self._walk(code_points)
            for i, (row_idx, text) in enumerate(zip(row_indices, code_points)):
                bands[row_idx] = self._sample(text, run_lengths[: len(text), i].T)
        return bands

    def _walk(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return how many times each walk emits each character.

        The computation is vectorized across ``texts``, of which the longest must come first.
        """
        buffer = np.zeros((len(texts), len(texts[0])), np.uint16)
        for row, text in zip(buffer, texts):
            row[: len(text)] = self._symbols.take(text, mode="wrap")
        buffer = np.repeat(buffer.T, NUM_WALKS, axis=1)
        tape_offsets = np.tile(self._origins, len(texts))
        for characters in buffer:
            self._stays.take(characters + tape_offsets, out=characters, mode="clip")
            tape_offsets += characters
        return buffer.reshape(-1, len(texts), NUM_WALKS)

    def _sample(self, text: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
        run_ends = np.cumsum(np.ascontiguousarray(run_lengths), axis=1, dtype=np.int64)
        positions = self._places[self._lengths.searchsorted(run_ends[:, -1]) - 1]
        sampled = text[
            [
                ends.searchsorted(walk_positions, "right")
                for ends, walk_positions in zip(run_ends, positions)
            ]
        ]
        return np.packbits(mix64(sampled + self._salts) >> 63 == 1).view(">u4")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``.

    Tracks the furthest position reached on each diagonal for each edit count (Ukkonen, 1985).
    """
    left_codes = _code_points(left)
    right_codes = _code_points(right)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(
            -min(edits, len(left_codes)), min(edits, len(right_codes)) + 1
        ):
            reach = max(
                previous.get(diagonal - 1, -1) - 1,
                *(previous.get(diagonal + offset, -2) for offset in (0, 1)),
            )
            start = min(reach + 1, len(left_codes), len(right_codes) - diagonal)
            furthest[diagonal] = start + _common_prefix_length(
                left_codes[start:], right_codes[start + diagonal :]
            )
        if furthest.get(len(right_codes) - len(left_codes)) == len(left_codes):
            return True
    return False


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    if not length or left[0] != right[0]:
        return 0
    return int((left[:length] != right[:length]).argmax()) or length


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _sample_positions(uniform_draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return output length breakpoints and each bit's sample position just above each breakpoint.

    As in reservoir sampling, a bit's position occasionally jumps to the end as the output grows.
    It is thus uniform over any output, and usually the same for outputs of similar length.
    """
    jumps = np.zeros(uniform_draws.shape, np.int64)
    for step in range(1, jumps.shape[1]):
        jumps[:, step] = np.minimum(
            (jumps[:, step - 1] + 1) / uniform_draws[:, step], _MAX_OUTPUT_LENGTH
        )
    lengths = np.unique(jumps)
    positions = [
        bit_jumps[np.searchsorted(bit_jumps, lengths, "right") - 1]
        for bit_jumps in jumps
    ]
    return lengths, np.stack(positions, axis=1)
