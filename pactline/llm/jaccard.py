"""An exact Jaccard self-join on word shingles, in size-banded tiles with bitmap signatures.

Length and prefix filtering assign documents to tiles (see ``tiles``): similar sets have similar
sizes and share one of their rarest shingles. Within a tile, the Hamming distance between hashed
bitmaps gives an upper bound on the overlap (Sandes et al., "Bitmap Filter", 2017), and the
remaining pairs are intersected as sorted arrays of 64-bit shingle hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pactline.llm.batches import chunk_by_weight, chunk_text_batches, to_batch
from pactline.llm.tables import ROW_KEY, keyed_rows, keyed_texts, leaves_only_its_result
from pactline.llm.tiles import PROFILE_SCHEMA, Verifier, cluster_documents
from pactline.llm.words import ngram_hashes, split_words

_NUM_COUNTERS = 1 << 20
_COUNTER_BLOCKS = 512
_BITS_PER_SHINGLE = 2
_CHUNK_CHARACTERS = 1 << 20


@leaves_only_its_result
def jaccard_classes(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_rows: int = 192,
) -> DataFrame:
    """Find connected components of documents whose shingle Jaccard similarity is >= ``threshold``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with too few words forms
    one shingle; a null or blank text has none and matches nothing. Returns ``doc_id``,
    ``row_hash``, ``n_shingles``, ``component_id`` (the smallest ID in the cluster) and
    ``is_first`` (the row sorts first in its cluster by ID, then hash). With ``count_links``,
    ``n_links`` counts a document's direct matches; unlike clustering alone, this takes time
    quadratic in the number of distinct near-duplicates of a text.

    Returns one row per input row. Rows that share an ID are each matched on their own text, and
    identical rows count as duplicates. A row with a null ID has no matches and a null cluster.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    measure = _Jaccard(shingle_words, *Fraction(str(threshold)).as_integer_ratio())
    texts = keyed_texts(documents)
    log_frequencies = documents.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts, measure)
    )

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            keys = zip(*(chunk[name].to_pylist() for name in ROW_KEY))
            profiles = measure.profiles(chunk["text"], log_frequencies.value)
            yield to_batch(
                [(*key, *profile) for key, profile in zip(keys, profiles)],
                PROFILE_SCHEMA,
            )

    profiles = texts.mapInArrow(build_profiles, from_arrow_schema(PROFILE_SCHEMA))
    clusters = cluster_documents(texts, profiles, measure, count_links, block_rows)
    return clusters.withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one unmodified row per cluster, that with the smallest ID, and all null-ID rows."""
    clusters = jaccard_classes(documents, **options)
    representative_keys = clusters.where("is_first").select(*ROW_KEY).distinct()
    deduplicated = (
        keyed_rows(documents)
        .dropDuplicates(ROW_KEY)
        .join(representative_keys, ROW_KEY, "left_semi")
    )
    return deduplicated.select("row.*").union(documents.where(F.col("doc_id").isNull()))


@dataclass(frozen=True)
class _Jaccard:
    """Jaccard similarity over ``width``-word shingles, with a threshold of ``above / below``."""

    width: int
    above: int
    below: int

    def shingles(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's word hashes and shingle hashes, in document order."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingles = ngram_hashes(hashes, self.width)
        for start, end in zip(offsets, offsets[1:]):
            word_hashes = hashes[start:end]
            if len(word_hashes) >= self.width:
                yield word_hashes, shingles[start : end - self.width + 1]
            else:
                yield word_hashes, ngram_hashes(word_hashes, max(len(word_hashes), 1))

    def profiles(self, texts: pa.Array, log_frequencies: np.ndarray) -> Iterator[tuple]:
        """Yield each text's digest, set size, bitmap, size bands and prefix of rarest shingles."""
        for words, shingles in self.shingles(texts):
            if not (size := len(shingle_set := _sorted_unique(shingles))):
                yield None, 0, None, [], []
                continue
            min_overlap = -(-size * self.above // self.below)
            prefix = _sorted_unique(_rank_shingles(words, shingles, log_frequencies))[
                : size - min_overlap + 1
            ]
            bands = range(
                self._band(size), self._band(size * self.below // self.above) + 1
            )
            digest = xxhash.xxh3_128_digest(shingle_set)
            yield digest, size, _build_bitmap(shingle_set), list(bands), prefix.view(
                np.int64
            )

    def screen(self, sizes: np.ndarray, signatures: list[bytes]) -> Verifier:
        # Widths are powers of two, so XOR-folding a bitmap equals building it at a smaller width.
        width = min(map(len, signatures)) // 8
        folds = [
            np.frombuffer(bits, np.uint64).reshape(-1, width) for bits in signatures
        ]
        bitmaps = np.array([np.bitwise_xor.reduce(fold) for fold in folds])

        def passes_filter(probe: int, candidates: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(
                bitmaps[candidates] ^ bitmaps[probe]
            ).sum(axis=1, dtype=np.int64)
            size_sum = sizes[candidates] + sizes[probe]
            max_overlap = (
                size_sum
                - np.maximum(hamming_distance, abs(sizes[candidates] - sizes[probe]))
            ) // 2
            return self._enough(max_overlap, size_sum)

        return passes_filter

    def verify(self, texts: list[str]) -> Verifier:
        shingle_sets = [
            _sorted_unique(shingles)
            for chunk in chunk_by_weight(texts, len, _CHUNK_CHARACTERS)
            for _, shingles in self.shingles(pa.array(chunk, pa.large_string()))
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

        def is_match(probe: int, candidates: np.ndarray) -> np.ndarray:
            candidate_shingles = np.concatenate(
                [shingle_sets[i] for i in candidates.tolist()]
            )
            is_shared = (
                shingle_sets[probe].take(
                    np.searchsorted(shingle_sets[probe], candidate_shingles),
                    mode="clip",
                )
                == candidate_shingles
            )
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            return self._enough(overlap, sizes[candidates] + sizes[probe])

        return is_match

    def _enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * float(self.below) >= (size_sum - overlap) * float(self.above)

    def _band(self, size: int) -> int:
        """Return the logarithmic band of a set size.

        Bands span four times the maximum log size ratio of a match, so most sets need only one.
        """
        return int(math.log(size, max(1.25, (self.below / self.above) ** 4)))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _counter_index(hashes: np.ndarray, num_counters: int = _NUM_COUNTERS) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)


def _build_bitmap(shingle_set: np.ndarray) -> bytes:
    """Build a bitmap signature by flipping one bit per shingle.

    The Hamming distance of two bitmaps is at most the size of the sets' symmetric difference.
    """
    num_bits = max(128, 1 << (_BITS_PER_SHINGLE * len(shingle_set) - 1).bit_length())
    flips = np.bincount(
        _counter_index(shingle_set, num_bits), minlength=num_bits
    ).astype(np.uint8)
    return np.packbits(flips & 1).tobytes()


def _rank_shingles(
    words: np.ndarray, shingles: np.ndarray, log_frequencies: np.ndarray
) -> np.ndarray:
    """Return sort keys that put rare shingles first. The order affects speed, not correctness."""
    kernel = np.ones(len(words) - len(shingles) + 1)
    word_scores = np.convolve(
        log_frequencies[0, _counter_index(words)], kernel, "valid"
    )
    rank = np.minimum(
        word_scores + 64.0 * log_frequencies[1, _counter_index(shingles)], 1023
    )
    return (rank.astype(np.uint64) << 54) | (shingles >> 10)


def _estimate_log_frequencies(texts: DataFrame, measure: _Jaccard) -> np.ndarray:
    """Estimate log frequencies of words (row 0) and shingles (row 1) using hashed counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_COUNTERS), np.float32)
        for chunk in chunk_text_batches(batches):
            for row, hashes in zip(counts, zip(*measure.shingles(chunk["text"]))):
                row += np.bincount(
                    _counter_index(np.concatenate(hashes)), minlength=_NUM_COUNTERS
                )
        blocks = [block.tobytes() for block in counts.reshape(_COUNTER_BLOCKS, -1)]
        yield pa.record_batch({"block": range(_COUNTER_BLOCKS), "counts": blocks})

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            np.frombuffer(b.as_py(), np.float32)
            for batch in batches
            for b in batch["counts"]
        )
        yield pa.record_batch({"block": key, "counts": [sum(partial_counts).tobytes()]})

    schema = "block long, counts binary"
    partition_counts = texts.select("text").mapInArrow(count_partition, schema)
    counts = np.zeros((2, _NUM_COUNTERS), np.float32)
    for block, data in (
        partition_counts.groupBy("block").applyInArrow(merge_counts, schema).collect()
    ):
        counts.reshape(_COUNTER_BLOCKS, -1)[block] = np.frombuffer(data, np.float32)
    # Most shingles are unique and fill the counters evenly, so subtract that noise floor.
    median, upper_quartile = np.quantile(counts[1], [0.5, 0.75])
    counts[1] = np.maximum(counts[1] - median, 0) / (4 * (upper_quartile - median + 1))
    return np.log2(counts + 1).astype(np.uint8)
