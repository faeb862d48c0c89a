"""Read CRM tables as DataFrames from a folder of Parquet tables or a catalog."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, any_of
from pactline.sources import schemas
from pactline.sources.schemas import LOAD_TS, SNAPSHOT_TS, Table

# A source with this prefix refers to a catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"

_ONE_DAY = timedelta(days=1)


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table within a folder of Parquet tables."""
    return f"{folder}/{table.name}.parquet"


def read_raw_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table from a folder or catalog database without applying its declared schema."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table.name}")
    return spark.read.parquet(table_path(source, table))


def with_day_columns(history: DataFrame) -> DataFrame:
    """Add ``snapshot_day`` and ``load_day``, the dates of the snapshot and load timestamps.

    An existing ``snapshot_day`` partition column is reused to preserve partition pruning.
    """
    snapshot_column = (
        "snapshot_day" if "snapshot_day" in history.columns else SNAPSHOT_TS
    )
    return history.withColumns(
        {
            "snapshot_day": F.col(snapshot_column).cast("date"),
            "load_day": F.col(LOAD_TS).cast("date"),
        }
    )


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a history table as a file stream, adding ``snapshot_day`` and ``load_day``."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_day_columns(reader.parquet(table_path(folder, table)))


def days_stale() -> Column:
    """Return the number of days from a history row's CRM load to its snapshot; usually 0."""
    return F.datediff("snapshot_day", "load_day")


def is_on_days(days: Collection[date]) -> Column:
    """Build a predicate that matches the given snapshot days.

    Consecutive days are collapsed into ranges to keep the expression small, even for years of days.
    """
    days = set(days)
    starts = sorted(day for day in days if day - _ONE_DAY not in days)
    ends = sorted(day for day in days if day + _ONE_DAY not in days)
    return any_of(
        F.col("snapshot_day").between(start, end) for start, end in zip(starts, ends)
    )


def on_days(history: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter to the given snapshot days, pruning partitions if the table is partitioned by day."""
    return history.filter(is_on_days(days))


def snapshot_days(history: DataFrame) -> set[date]:
    """Collect the distinct snapshot days. The result size is bounded by the date range."""
    return {
        row.snapshot_day for row in history.select("snapshot_day").distinct().collect()
    }


def _apply_declared_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns, adding the day columns for history tables."""
    if df.schema != table.schema:
        declared_columns = [
            F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema
        ]
        has_snapshot_day = table.is_history and "snapshot_day" in map(
            str.lower, df.columns
        )
        df = df.select(*declared_columns, *["snapshot_day"] * has_snapshot_day)
    return with_day_columns(df) if table.is_history else df


def _table_property(table: Table) -> property:
    return property(lambda crm: crm[table], doc=f"The rows of ``{table.name}``.")


class Crm:
    """The source tables of one CRM, each loaded lazily on first access.

    History tables include ``snapshot_day`` and ``load_day`` after their declared columns.
    """

    contracts = _table_property(schemas.CONTRACTS)
    opportunities = _table_property(schemas.OPPORTUNITIES)
    accounts = _table_property(schemas.ACCOUNTS)
    users = _table_property(schemas.USERS)
    orders = _table_property(schemas.ORDERS)
    contract_history = _table_property(schemas.CONTRACT_HISTORY)
    account_history = _table_property(schemas.ACCOUNT_HISTORY)
    opportunity_history = _table_property(schemas.OPPORTUNITY_HISTORY)
    order_history = _table_property(schemas.ORDER_HISTORY)
    user_history = _table_property(schemas.USER_HISTORY)
    overrides = _table_property(schemas.OVERRIDES)
    field_changes = _table_property(schemas.FIELD_CHANGES)

    def __init__(self, spark: SparkSession, read_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = cache(read_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Crm:
        """Read each table from ``<folder>/<table name>.parquet`` with its declared schema."""

        def read_table(table: Table) -> DataFrame:
            df = spark.read.schema(table.schema).parquet(table_path(folder, table))
            return _apply_declared_schema(df, table)

        return cls(spark, read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Crm:
        """Read each table from a catalog database, cast to its declared schema."""

        def read_table(table: Table) -> DataFrame:
            return _apply_declared_schema(
                spark.table(f"{database}.{table.name}"), table
            )

        return cls(spark, read_table)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: Mapping[Table, DataFrame]) -> Crm:
        """Wrap existing DataFrames. Apply ``with_day_columns`` to history tables first."""
        return cls(spark, lambda table: tables[table])

    def with_tables(self, tables: Mapping[Table, DataFrame]) -> Crm:
        """Return a copy with the given tables replaced."""
        return Crm(
            self.spark, lambda table: tables[table] if table in tables else self[table]
        )

    def where_history(self, condition: Column) -> Crm:
        """Return a copy with history tables filtered by a condition on their day columns."""
        return Crm(
            self.spark,
            lambda table: (
                self[table].filter(condition) if table.is_history else self[table]
            ),
        )

    def on_days(self, days: Collection[date]) -> Crm:
        """Return a copy with history tables filtered to the given snapshot days."""
        return self.where_history(is_on_days(days))

    def distinct_contracts(self, *columns: ColumnOrName) -> DataFrame:
        """Return one row per current contract, with ``contract_id`` and the given columns.

        The source table contains duplicate contracts, but they are always exact duplicates.
        """
        return self.contracts.select(
            F.col("id").alias("contract_id"), *columns
        ).distinct()


Source = str | Crm


def open_crm(spark: SparkSession, source: Source) -> Crm:
    """Return a ``Crm`` for a folder path, ``catalog:<database>``, or an existing instance."""
    if isinstance(source, Crm):
        return source
    if source.startswith(CATALOG_PREFIX):
        return Crm.from_catalog(spark, source.removeprefix(CATALOG_PREFIX))
    return Crm.from_folder(spark, source)
