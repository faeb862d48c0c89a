"""Validation of the source table grain that both reports assume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, alias_columns, zero_if_null
from pactline.operators.joins import join_groups
from pactline.operators.multisets import labels, union_by_name
from pactline.operators.packed import summarize_snapshot_days, find_duplicate_candidates
from pactline.operators.sieve import Sieve
from pactline.sources.checks import validate_source_schemas
from pactline.sources.crm import Crm, open_crm
from pactline.sources.schemas import CRM_TABLES, LOAD_TS, SNAPSHOT_TS, Table
from pactline.sources.scratch import materialize
from pactline.sources.stored import overwrite_table

_KEY_COLUMNS = ["table_name", "id", "snapshot_day"]


def validate_source_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report whether each source table has one row per ID, or per ID and day for history tables.

    The verdict is ``repeats`` if a key has multiple rows, and ``conflicts`` if those differ in
    more than their timestamps. Conflicting keys are written to ``output`` for review. Duplicate
    keys don't fail the job; a missing column or a type mismatch does.
    """
    validate_source_schemas(spark, source, CRM_TABLES)
    crm = open_crm(spark, source)
    all_rows = union_by_name(
        _to_common_schema(crm[table], table) for table in CRM_TABLES
    )
    candidates = union_by_name(
        _to_common_schema(_find_duplicate_candidates(crm, table), table)
        for table in CRM_TABLES
    )
    duplicate_keys = materialize(_find_duplicate_keys(materialize(candidates)))
    has_conflict = F.col("versions") > 1
    overwrite_table(duplicate_keys.filter(has_conflict), output)

    counts = union_by_name(
        [
            labels(spark, [[table.name] for table in CRM_TABLES], ["table_name"]),
            all_rows.groupBy("table_name").count(),
            duplicate_keys,
        ]
    )
    table_stats = counts.groupBy("table_name").agg(
        *alias_columns(
            row_count=_sum_or_zero(F.col("count")),
            key_count=_sum_or_zero(F.col("count")) - _sum_or_zero(F.col("rows") - 1),
            exact_repeats=_sum_or_zero(F.col("rows") - F.col("distinct_rows")),
            repeated_keys=F.count("id"),
            conflicting_keys=F.count_if(has_conflict),
        )
    )
    verdict_cases = [
        (F.col("conflicting_keys") > 0, "conflicts"),
        (F.col("repeated_keys") > 0, "repeats"),
    ]
    return table_stats.withColumn("verdict", first_match(verdict_cases, "clean"))


def _find_duplicate_candidates(crm: Crm, table: Table) -> DataFrame:
    """Return all rows whose key may be duplicated. Other rows are never shuffled."""
    df = crm[table]
    if table.is_history:
        keys = find_duplicate_candidates(summarize_snapshot_days(df))
    else:
        keys = df.groupBy("id").count().filter(F.col("count") > 1).select("id")
    return Sieve.of(keys).passing(df)


def _to_common_schema(df: DataFrame, table: Table) -> DataFrame:
    """Project a table onto a common schema so that a single job can check all tables."""
    timestamp_cols = [SNAPSHOT_TS, LOAD_TS]
    value_cols = [
        F.col(name).cast("string")
        for name in table.columns
        if name not in ["id", *timestamp_cols]
    ]
    history_cols = (
        ["snapshot_day", F.array(timestamp_cols).alias("stamps")]
        if table.is_history
        else []
    )
    common_cols = alias_columns(
        table_name=F.lit(table.name), id="id", content=F.array(value_cols)
    )
    return df.select(*common_cols, *history_cols)


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the row, distinct row and version counts of each duplicate key.

    Keys are counted first so that full rows are compared only for duplicate keys.
    """
    keys = (
        df.groupBy(_KEY_COLUMNS).count().filter(F.col("count") > 1).select(_KEY_COLUMNS)
    )
    duplicate_counts = (
        join_groups(df, keys, _KEY_COLUMNS, "left_semi")
        .groupBy(*_KEY_COLUMNS, "content", "stamps")
        .count()
    )
    return duplicate_counts.groupBy(_KEY_COLUMNS).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("content").alias("versions"),
    )


def _sum_or_zero(count: Column) -> Column:
    return zero_if_null(F.sum(count))
