"""Near-duplicate detection using document fingerprints that approximate edit distance.

A fingerprint is 1,024 bits sampled from a randomized embedding of the whole text, in 32 bands.
Documents that share a band are candidate pairs, which are verified by edit distance (Zhang and
Zhang, "EmbedJoin", 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, alias_columns
from pactline.llm.edit_embedding import (
    BAND_BITS,
    FINGERPRINT_BITS,
    EditEmbedding,
    is_within_edit_distance,
)
from pactline.llm.tables import ROW_KEY, keyed_texts, leaves_only_its_result
from pactline.llm.tiles import Verifier, cluster_documents

_MIN_SIMILARITY = 0.25


def fingerprint(text: ColumnOrName, seed: int = 0) -> Column:
    """Compute a text's fingerprint as an array of bands. Null is treated as an empty string."""

    def embed(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(EditEmbedding(seed).fingerprints(texts)), pa.list_(pa.int64())
        )

    return F.arrow_udf(embed, "array<long>")(text)


def as_hex(bands: ColumnOrName) -> Column:
    """Format a fingerprint as 256 hexadecimal digits."""
    hex_bands = F.transform(
        bands, lambda band: F.lpad(F.hex(band), BAND_BITS // 4, "0")
    )
    return F.lower(F.array_join(hex_bands, ""))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of matching embedding positions (0 to 1) from two fingerprints."""
    band_distances = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    hamming_distance = F.aggregate(band_distances, F.lit(0), lambda acc, x: acc + x)
    return F.greatest(_similarity_from_hamming(hamming_distance), F.lit(0.0))


def are_near_duplicates(
    texts: tuple[ColumnOrName, ColumnOrName],
    fingerprints: tuple[ColumnOrName, ColumnOrName],
    max_edits: int = 32,
) -> Column:
    """Check that two texts share a band, have similar fingerprints and are within ``max_edits``."""

    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [
                None not in pair and is_within_edit_distance(*pair, max_edits)
                for pair in pairs
            ]
        )

    band_matches = F.zip_with(*fingerprints, lambda x, y: x == y)
    is_candidate = F.array_contains(band_matches, True) & (
        fingerprint_similarity(*fingerprints) >= _MIN_SIMILARITY
    )
    candidate_texts = [
        F.when(is_candidate, F.coalesce(text, F.lit(""))) for text in texts
    ]
    return F.arrow_udf(verify, "boolean")(*candidate_texts)


@leaves_only_its_result
def near_copy_classes(
    documents: DataFrame, *, max_edits: int = 32, seed: int = 0, block_rows: int = 128
) -> DataFrame:
    """Map each ``doc_id`` to a ``component_id``, the smallest ID in its near-duplicate cluster.

    Every edge is verified to be within ``max_edits``. A pair is found with high probability if its
    edit distance is well below the square root of its length. Identical texts, including null and
    empty ones, always share a cluster. Returns one row per input row: rows that share an ID are
    each matched on their own text, and a row with a null ID has no matches and a null cluster.
    """
    texts = keyed_texts(documents)
    profiles = texts.withColumn("fingerprint", fingerprint("text", seed)).select(
        *ROW_KEY,
        *alias_columns(
            digest=F.unhex(F.sha2("text", 256)),
            size=F.length("text"),
            signature=F.unhex(as_hex("fingerprint")),
            bands=F.array(F.lit(0)),
            keys=F.transform(
                "fingerprint",
                lambda band, i: band * (FINGERPRINT_BITS // BAND_BITS) + i,
            ),
        ),
    )
    clusters = cluster_documents(
        texts, profiles, _EditDistance(max_edits), False, block_rows
    )
    return clusters.select("doc_id", "component_id")


@dataclass(frozen=True)
class _EditDistance:
    max_edits: int

    def screen(self, sizes: np.ndarray, signatures: list[bytes]) -> Verifier:
        bits = np.array(
            [np.frombuffer(signature, np.uint64) for signature in signatures]
        )

        def passes_filter(probe: int, candidates: np.ndarray) -> np.ndarray:
            similarity = _similarity_from_hamming(
                np.bitwise_count(bits[candidates] ^ bits[probe]).sum(axis=1)
            )
            return (similarity >= _MIN_SIMILARITY) & (
                abs(sizes[candidates] - sizes[probe]) <= self.max_edits
            )

        return passes_filter

    def verify(self, texts: list[str]) -> Verifier:
        def is_match(probe: int, candidates: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    is_within_edit_distance(texts[probe], texts[i], self.max_edits)
                    for i in candidates
                ]
            )

        return is_match


def _similarity_from_hamming(
    hamming_distance: Column | np.ndarray,
) -> Column | np.ndarray:
    """Convert Hamming distance to similarity. Bits of unequal characters differ half the time."""
    return 1 - hamming_distance * (2 / FINGERPRINT_BITS)
