"""Land history tables partitioned by day, so jobs read only the partitions they need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import any_of, alias_columns
from pactline.functions.dates import is_unreadable
from pactline.operators.layout import (
    partition_for_write,
    small_splits,
    split_clustered_and_scattered,
)
from pactline.operators.multisets import union_by_name
from pactline.session import run_concurrently
from pactline.sources.crm import Crm, Source, open_crm
from pactline.sources.schemas import HISTORY_TABLES, Table
from pactline.sources.scratch import scratch_scope
from pactline.sources.stored import StoredTable, resolve_output_folder

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def land_snapshots(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Land the source snapshots unchanged, overwriting existing partitions for the same days.

    Rows with malformed date strings are also copied to the ``review_table``. Returns landed and
    suspect row counts per table for each day in the source.
    """
    crm, output = open_crm(spark, source), resolve_output_folder(spark, output)

    def land_table(table: Table) -> set[date]:
        target_table = landed_table(spark, output, table, laid_out=True)
        target_table.replace_days(
            partition_for_write(*split_clustered_and_scattered(crm[table]))
        )
        return target_table.last_written_days()

    with scratch_scope(), small_splits(spark):
        days = set().union(*run_concurrently(spark, land_table, HISTORY_TABLES))

    def read_landed(table: Table) -> DataFrame:
        df = landed_table(spark, output, table).read(days)
        return df.withColumn("table_name", F.lit(table.name))

    landed_dfs = dict(
        zip(
            HISTORY_TABLES,
            run_concurrently(spark, read_landed, HISTORY_TABLES),
            strict=True,
        )
    )
    review = review_table(spark, output)
    review_dfs = [
        _build_review_rows(df, table)
        for table, df in landed_dfs.items()
        if table.date_texts
    ]
    review.replace_days(union_by_name(review_dfs), days)

    is_review_row = F.col("unreadable_columns").isNotNull()
    return (
        union_by_name([*landed_dfs.values(), review.read(days)])
        .groupBy("table_name", "snapshot_day")
        .agg(
            *alias_columns(
                landed_rows=F.count_if(~is_review_row),
                suspect_rows=F.count_if(is_review_row),
            )
        )
    )


def landed_table(
    spark: SparkSession, landing: str, table: Table, laid_out: bool = False
) -> StoredTable:
    """Return a landed history table, which includes ``snapshot_day`` and ``load_day``."""
    return StoredTable(
        spark, f"{landing}/{table.name}", "snapshot_day", laid_out=laid_out
    )


def review_table(spark: SparkSession, landing: str) -> StoredTable:
    """Return the table of all suspect rows, stored as JSON with their malformed columns listed."""
    return StoredTable(spark, f"{landing}/review", "snapshot_day")


def with_landed_history(crm: Crm, landing: str | None) -> Crm:
    """Return a CRM that reads history from ``landing``, if set. Usable as any report's source."""
    if landing is None:
        return crm
    return Crm(
        crm.spark,
        lambda table: (
            landed_table(crm.spark, landing, table).read()
            if table.is_history
            else crm[table]
        ),
    )


def _build_review_rows(df: DataFrame, table: Table) -> DataFrame:
    malformed_cols = F.array(
        [F.when(is_unreadable(name), name) for name in table.date_texts]
    )
    return df.filter(any_of(map(is_unreadable, table.date_texts))).select(
        "table_name",
        "snapshot_day",
        "id",
        F.array_compact(malformed_cols).alias("unreadable_columns"),
        F.to_json(F.struct(table.columns), _JSON_OPTIONS).alias("row"),
    )
