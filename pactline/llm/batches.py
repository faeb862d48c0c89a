"""Helpers that process Arrow batches in chunks to bound Python worker memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

BATCH_BYTES = 3 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Full documents fill Spark's default 64 MB batch, and a task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def chunk_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once its total weight reaches ``limit``."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_func(item)
        if chunk_weight >= limit:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``limit`` bytes of ``text`` each, never splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().tolist()
        for indices in chunk_by_weight(range(len(sizes)), sizes.__getitem__, limit):
            yield batch.slice(indices[0], len(indices))


def to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to a record batch with the given schema."""
    columns = zip(*rows) if rows else [[]] * len(schema)
    arrays = [pa.array(column, field.type) for column, field in zip(columns, schema)]
    return pa.record_batch(arrays, schema=schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition as named tuples through ``func``, which yields output tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_weight(
            func(_iter_rows(batches, column_names)), _estimate_row_bytes, _CHUNK_BYTES
        ):
            yield to_batch(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that every group fits in memory.

    Unlike with ``applyInArrow``, many small groups share one batch.
    """

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(sorted_rows, attrgetter(*keys)):
            yield from func(list(group))

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def _iter_rows(
    batches: Iterable[pa.RecordBatch], column_names: list[str]
) -> Iterator[tuple]:
    row = namedtuple("Row", column_names)
    for batch in batches:
        chunk_rows = max(1, len(batch) * _CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_rows):
            yield from map(
                row, *(column.to_pylist() for column in batch.slice(start, chunk_rows))
            )


def _estimate_row_bytes(row: tuple) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row if isinstance(value, (str, bytes))
    )
