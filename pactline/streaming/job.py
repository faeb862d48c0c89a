"""Streaming writes to a stored table with exactly-once semantics."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pactline.operators.multisets import union_by_name
from pactline.sources.schemas import Table
from pactline.sources.scratch import scratch_scope
from pactline.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamJob:
    """A job whose ``apply_batch(batch, step)`` commits once to ``table``, tagged with ``step``.

    Spark replays the last batch after a restart; it is skipped if its step is already committed.
    The checkpoint is stored in the table's directory because the two must stay in sync.
    """

    stream: DataFrame
    table: StoredTable
    apply_batch: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"10 minutes"``) or once if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table's contents."""
        self.start().awaitTermination()
        return self.table.read()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id}"
        if step not in self.table.steps():
            with scratch_scope():
                self.apply_batch(batch, step)
        elif self.output_mode == "update":
            # Spark only commits aggregation state when the batch is consumed.
            batch.write.format("noop").mode("append").save()


class IngestStore:
    """All rows a job has ingested from its streams, partitioned by snapshot day."""

    def __init__(self, target: StoredTable):
        self._table = StoredTable(
            target.spark, f"{target.path}/arrivals", "snapshot_day"
        )

    def add(self, batch: DataFrame, step: str) -> set[date]:
        """Append a batch unless an interrupted run already did, and return its snapshot days."""
        if step not in self._table.steps():
            self._table.append(batch, step)
        return self._table.last_written_days()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the ingested rows, optionally filtered to ``days``."""
        return self._table.read(days)


def merge_streams(streams: Mapping[Table, DataFrame]) -> DataFrame:
    """Union streams, tagged by table name, so they share one checkpoint and writer."""
    return union_by_name(
        stream.withColumn("table_name", F.lit(table.name))
        for table, stream in streams.items()
    )


def split_streams(
    df: DataFrame, streams: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Split the output of ``merge_streams(streams)`` back into one DataFrame per table."""
    return {
        table: df.filter(F.col("table_name") == table.name).select(stream.columns)
        for table, stream in streams.items()
    }
