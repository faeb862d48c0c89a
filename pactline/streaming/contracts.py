"""Contract snapshots ingested by a stream, stored as packed versions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.operators.packed import (
    block_start,
    block_start_of,
    merge_days,
    pack_days,
    unpack_without_shuffle,
)
from pactline.plans.daily.load_days import LoadDayIndex
from pactline.sources.crm import days_stale, snapshot_days
from pactline.sources.schemas import CONTRACT_HISTORY, LOAD_TS
from pactline.sources.scratch import materialize
from pactline.sources.stored import StoredTable


class ContractIngestStore:
    """Like ``IngestStore``, but stores every contract snapshot column the daily history needs.

    These are the string columns, ``snapshot_day``, ``load_day`` and the load timestamp. The
    timestamp is only compared with day boundaries, so it is rounded up to midnight, which lets the
    snapshots of an unchanged contract be packed into a single row.
    """

    def __init__(self, result: StoredTable):
        self._table = StoredTable(
            result.spark, f"{result.path}/contract_arrivals", "block_start"
        )

    def add(self, batch_df: DataFrame, step: str) -> set[date]:
        """Append a batch unless ``step`` is already committed, and return its snapshot days."""
        after_midnight = F.col(LOAD_TS) > F.col("load_day").cast("timestamp_ntz")
        load_columns = alias_columns(
            days_stale=days_stale(), after_midnight=after_midnight.cast("int")
        )
        snapshots = batch_df.select(
            *CONTRACT_HISTORY.texts, "snapshot_day", *load_columns
        )
        packed_df = materialize(pack_days(snapshots))
        if step not in self._table.steps():
            self._table.append(packed_df.withColumn("block_start", block_start()), step)
        return snapshot_days(unpack_without_shuffle(merge_days(packed_df)))

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the snapshots needed to recompute ``days`` and the days related by load day.

        Related days have dependencies of their own, so ``with_rivals`` is applied twice.
        """
        load_day_index = LoadDayIndex.of(
            _unpack_with_load_day(merge_days(self._table.read(), "days_stale"))
        )
        required_days = load_day_index.with_rivals(load_day_index.with_rivals(days))
        snapshots = _unpack_with_load_day(
            self._table.read(set(map(block_start_of, required_days)))
        )
        load_ts = (
            F.date_add("load_day", "after_midnight")
            .cast("timestamp_ntz")
            .alias(LOAD_TS)
        )
        return snapshots.select(
            *CONTRACT_HISTORY.texts, load_ts, "snapshot_day", "load_day"
        )


def _unpack_with_load_day(packed_df: DataFrame) -> DataFrame:
    return unpack_without_shuffle(packed_df).withColumn(
        "load_day", F.date_sub("snapshot_day", "days_stale")
    )
