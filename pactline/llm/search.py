"""Exact top-k inner product search over vectors bucketed by norm.

This follows Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
A query's current k-th best score, divided by its norm and a bucket's maximum norm, gives the cosine
threshold for that bucket. Above 1 the bucket is skipped. High thresholds use coordinate-based
pruning, and lower ones use norm-based pruning. The remaining candidates are scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, alias_columns
from pactline.operators.joins import join_groups
from pactline.session import shuffle_partitions
from pactline.sources.scratch import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BAND_RATIO = 1.1
_BUCKET_ROWS = 512
_QUERIES_PER_BATCH = 256
_FOCUS_COORDINATES = 8
_COORDINATE_PRUNING_THRESHOLD = 0.75
# Bounds are computed in floating point. This tolerance keeps rounding errors from pruning a tie.
_EPSILON = 1e-6


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; see ``quantize``. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. Each task holds about
    ``block_rows`` queries and as many candidates, regardless of skew in the norms.

    Rows with a null id, vector or component are ignored. Duplicate rows are treated independently;
    ``skip_own_id`` excludes all candidates with the query's id. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries = _with_norms(queries)
    candidates = _with_norms(candidates)
    num_blocks = max(1, -(-queries.count() // block_rows))
    rows_per_task = (
        candidates.count() * num_blocks // shuffle_partitions(queries.sparkSession)
    )
    rows_per_part = min(block_rows, max(_BUCKET_ROWS, rows_per_task))
    # Norms of int64 vectors span fewer than 600 bands.
    bands = candidates.groupBy("band").agg(
        *alias_columns(
            longest=F.max("length"), parts=F.ceil(F.count("*") / rows_per_part)
        )
    )
    replicated_candidates = join_groups(
        candidates, F.broadcast(bands), ["band"]
    ).select(
        *candidates.columns,
        F.pmod(F.xxhash64("number"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block"),
    )
    routed_queries = _route_queries(
        _with_score_lower_bounds(queries, candidates, k, skip_own_id), bands
    )
    routed_queries = routed_queries.withColumn(
        "block", F.pmod(F.hash("number"), F.lit(num_blocks))
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_partition(query_table, candidate_table, k, skip_own_id)

    tile_key = ["band", "part", "block"]
    tiles = routed_queries.groupBy(*tile_key).cogroup(
        replicated_candidates.groupBy(*tile_key)
    )
    matches = tiles.applyInArrow(
        search, "number long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _with_norms(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and add a unique ``number``, the L2 norm (``length``) and its ``band``."""
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    numbered_df = valid_df.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        F.monotonically_increasing_id().alias("number"),
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    band = F.floor(F.log(_BAND_RATIO, F.col("length") + 1))
    return materialize(numbered_df.withColumn("length", norm).withColumn("band", band))


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th best score, from the top-norm bucket."""
    top_by_norm = (
        candidates.orderBy(F.desc("length"), "vec_id")
        .limit(max(k, _BUCKET_ROWS))
        .toArrow()
    )
    bucket = _Vectors.of(top_by_norm, _dimensions(top_by_norm))

    def add_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                lower_bounds = np.full(len(chunk), _LOWEST)
                if len(bucket.ids) >= k:
                    query_vectors = _Vectors.of(pa.table(chunk), bucket.values.shape[1])
                    skip_mask = skip_own_id & (query_vectors.ids[:, None] == bucket.ids)
                    scores = np.where(
                        skip_mask, _LOWEST, query_vectors.products(bucket)
                    )
                    lower_bounds = np.partition(scores, -k)[:, -k]
                yield chunk.append_column("floor", pa.array(lower_bounds))

    schema = "number long, vec_id long, vector array<long>, length double, floor long"
    return queries.select("number", "vec_id", "vector", "length").mapInArrow(
        add_lower_bounds, schema
    )


def _route_queries(queries: DataFrame, bands: DataFrame) -> DataFrame:
    """Replicate each query to the bands whose maximum norm can reach its score lower bound."""
    all_bands = bands.agg(F.collect_list(F.struct("band", "longest", "parts"))).scalar()
    eligible_bands = F.filter(
        "bands",
        lambda band: band["longest"] * F.col("length") * (1 + _EPSILON)
        >= F.col("floor"),
    )
    routed_df = queries.withColumn("bands", all_bands).select(
        *queries.columns, F.inline(eligible_bands)
    )
    return routed_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "_Vectors":
        vectors = table["vector"].combine_chunks()
        values = np.zeros((len(vectors), max(dimensions, _dimensions(table))), np.int64)
        value_mask = (
            np.arange(values.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        )
        values[value_mask] = vectors.flatten().to_numpy()
        return cls(
            table["vec_id"].to_numpy(),
            values[:, :dimensions],
            table["length"].to_numpy(),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]

    def products(self, other: "_Vectors") -> np.ndarray:
        """Compute exact inner products, using doubles only if all partial sums fit in 53 bits."""
        if self.lengths.max(initial=0) * other.lengths.max(initial=0) < 2**52:
            return (self.values.astype(float) @ other.values.astype(float).T).astype(
                np.int64
            )
        exact_products = self.values.astype(object) @ other.values.astype(object).T
        return np.clip(exact_products, _LOWEST, _HIGHEST).astype(np.int64)


def _dimensions(table: pa.Table) -> int:
    return table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1)


def _search_partition(
    query_table: pa.Table, candidate_table: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    dimensions = max(_dimensions(query_table), _dimensions(candidate_table))
    queries = _Vectors.of(query_table, dimensions)
    lower_bounds = query_table["floor"].to_numpy()
    candidates = _Vectors.of(
        candidate_table.sort_by([("length", "descending")]), dimensions
    )
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_table), _QUERIES_PER_BATCH):
        rows = slice(start, start + _QUERIES_PER_BATCH)
        top_k = _search_buckets(
            queries[rows], lower_bounds[rows], candidates, k, skip_own_id
        )
        top_k[0] += start
        matches.append(top_k)
    query_indices, ids, scores = np.hstack(matches)
    query_keys = query_table.select(["number", "vec_id"]).take(query_indices)
    return pa.table(
        [*query_keys.columns, ids, scores], ["number", "query_id", "vec_id", "score"]
    )


def _search_buckets(
    queries: _Vectors,
    lower_bounds: np.ndarray,
    candidates: _Vectors,
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    """Return the query indices, candidate ids and scores of the top-k matches.

    Buckets are scanned in descending norm order, tightening the lower bounds after each one.
    """
    top_k = np.empty((3, 0), np.int64)
    lower_bounds = lower_bounds.copy()
    for start in range(0, len(candidates.ids), _BUCKET_ROWS):
        bucket = candidates[start : start + _BUCKET_ROWS]
        matches = [top_k]
        for rows, unpruned in _prune(queries, lower_bounds, bucket):
            scores = queries[rows].products(unpruned)
            is_match = scores >= lower_bounds[rows, None]
            if skip_own_id:
                is_match &= queries.ids[rows, None] != unpruned.ids
            row, column = np.nonzero(is_match)
            matches.append(
                np.stack([rows[row], unpruned.ids[column], scores[row, column]])
            )
        top_k = np.hstack(matches)
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        lower_bounds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
    return top_k


def _prune(
    queries: _Vectors, lower_bounds: np.ndarray, bucket: _Vectors
) -> Iterator[tuple[np.ndarray, _Vectors]]:
    """Yield query indices paired with the bucket vectors that could reach their lower bounds."""
    thresholds = lower_bounds / np.maximum(queries.lengths, 1)
    min_cosines = thresholds / max(bucket.lengths[0], 1)
    if len(by_norm := np.flatnonzero(min_cosines < _COORDINATE_PRUNING_THRESHOLD)):
        yield by_norm, bucket[
            bucket.lengths * (1 + _EPSILON) >= thresholds[by_norm].min()
        ]
    by_coordinate = np.flatnonzero(
        (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1 + _EPSILON)
    )
    if len(by_coordinate):
        upper_bounds = _cosine_upper_bounds(
            queries[by_coordinate].directions(), bucket.directions()
        )
        is_candidate = (upper_bounds + _EPSILON) * bucket.lengths >= thresholds[
            by_coordinate, None
        ]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield by_coordinate[row : row + 1], bucket[is_candidate[row]]


def _cosine_upper_bounds(queries: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Sum the product over each query's top coordinates and a Cauchy-Schwarz bound on the rest."""
    focus_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    query_coords = np.take_along_axis(queries, focus_dims, axis=1)[:, :, None]
    bucket_coords = bucket.T[focus_dims]
    residuals = [
        np.maximum(1 - np.square(coords).sum(axis=1), 0)
        for coords in (query_coords, bucket_coords)
    ]
    return (query_coords * bucket_coords).sum(axis=1) + np.sqrt(
        residuals[0] * residuals[1]
    )
