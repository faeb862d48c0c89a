"""Repair missing, incomplete and duplicated nightly loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns, zero_if_null
from pactline.jobs.landing import landed_table, with_landed_history
from pactline.operators.layout import (
    partition_for_write,
    small_splits,
    split_clustered_and_scattered,
)
from pactline.operators.multisets import union_by_name
from pactline.operators.packed import (
    compare_by_day,
    summarize_snapshot_days,
    find_snapshot_gaps,
    find_duplicate_candidates,
)
from pactline.operators.sieve import Sieve
from pactline.operators.snapshots import get_daily_states_for_window
from pactline.plans.daily.history import (
    HISTORY_DAY,
    daily_contract_history,
    build_history_parts,
)
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import run_concurrently
from pactline.sources.crm import Crm, Source, open_crm, with_day_columns
from pactline.sources.schemas import HISTORY_TABLES, LOAD_TS, SNAPSHOT_TS, Table
from pactline.sources.scratch import materialize, scratch_scope
from pactline.sources.stored import resolve_output_folder, overwrite_table

_KEY_COLUMNS = ["id", "snapshot_day"]


def repair_snapshots(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Land repaired copies of the five history tables and return daily change counts.

    Keeps the latest row per record and day, and forward-fills gaps of up to ``max_gap_days``
    between snapshots. Reports can read the copies via ``with_landed_history``. Reruns overwrite
    the copies and the sources are not modified. The counts are written to ``repairs`` and cover
    the five tables and the daily contract history derived from them.

    Gaps and duplicates are detected using only ids and days. Only potentially affected rows are
    shuffled and compared; all other rows are copied unchanged.
    """
    crm, output = open_crm(spark, source), resolve_output_folder(spark, output)

    def repair_table(table: Table) -> tuple[Sieve, DataFrame, DataFrame]:
        summary_df = materialize(summarize_snapshot_days(crm[table]))
        gaps_df = materialize(
            find_snapshot_gaps(summary_df).filter(F.col("gap") <= rules.max_gap_days)
        )
        bloom_filter = Sieve.of(
            find_duplicate_candidates(summary_df).union(gaps_df.select(_KEY_COLUMNS))
        ).stored()
        candidates_df = materialize(bloom_filter.passing(crm[table]))
        return (
            bloom_filter,
            candidates_df,
            materialize(_fill_gaps(candidates_df, table, gaps_df)),
        )

    def land_table(table: Table) -> DataFrame:
        bloom_filter, candidates_df, repaired_df = repairs_by_table[table]
        clustered_df, scattered_df = (
            with_day_columns(bloom_filter.rest(df).select(table.columns))
            for df in split_clustered_and_scattered(crm[table])
        )
        target_table = landed_table(spark, output, table, laid_out=True)
        target_table.replace(
            partition_for_write(clustered_df, scattered_df.unionByName(repaired_df))
        )
        daily_counts_df = _count_row_occurrences(
            crm[table].select("snapshot_day"),
            target_table.read().select("snapshot_day"),
        )
        return _summarize_changes(
            table.name,
            [
                daily_counts_df,
                _compute_count_deltas(
                    _count_row_occurrences(candidates_df, repaired_df)
                ),
            ],
        )

    with scratch_scope():
        repairs_by_table = dict(
            zip(
                HISTORY_TABLES,
                run_concurrently(spark, repair_table, HISTORY_TABLES),
                strict=True,
            )
        )
        with small_splits(spark):
            change_dfs = run_concurrently(spark, land_table, HISTORY_TABLES)
        change_dfs.append(_diff_history(crm, with_landed_history(crm, output), rules))
        return overwrite_table(union_by_name(change_dfs), f"{output}/repairs")


def _fill_gaps(history_df: DataFrame, table: Table, gaps_df: DataFrame) -> DataFrame:
    latest_df = get_daily_states_for_window(
        history_df, [*table.texts[1:], LOAD_TS]
    ).join(gaps_df, _KEY_COLUMNS, "left")
    exploded_df = latest_df.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), zero_if_null("gap")))
    )
    shifted_timestamps = {
        name: F.col(name) + F.make_dt_interval("days_on")
        for name in (SNAPSHOT_TS, LOAD_TS)
    }
    return with_day_columns(
        exploded_df.withColumns(shifted_timestamps).select(table.columns)
    )


def _diff_history(before: Crm, after: Crm, rules: Rules) -> DataFrame:
    """Diff the daily history. Contract rows are compared packed and never equal pending orders."""
    parts = run_concurrently(
        before.spark, lambda crm: build_history_parts(crm, rules), [before, after]
    )
    contract_dfs, order_dfs = zip(*parts, strict=True)
    pending_counts_df = _count_row_occurrences(
        *(df.withColumnRenamed(HISTORY_DAY, "snapshot_day") for df in order_dfs)
    )
    count_dfs = [
        _compute_count_deltas(df, "before", "after")
        for df in (compare_by_day(*contract_dfs), pending_counts_df)
    ]
    return _summarize_changes(daily_contract_history.__name__, count_dfs)


def _count_row_occurrences(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``before`` and ``after`` occurrence counts."""
    combined_df = before_df.withColumn("is_after", F.lit(False)).unionByName(
        after_df.withColumn("is_after", F.lit(True))
    )
    return combined_df.groupBy(before_df.columns).agg(
        *alias_columns(
            before=F.count_if(~F.col("is_after")), after=F.count_if("is_after")
        )
    )


def _compute_count_deltas(counts_df: DataFrame, *extra_cols: str) -> DataFrame:
    return counts_df.select(
        "snapshot_day",
        *extra_cols,
        *alias_columns(surplus=F.col("after") - F.col("before")),
    )


def _summarize_changes(table_name: str, count_dfs: list[DataFrame]) -> DataFrame:
    """Aggregate row changes by day, counting each added or removed duplicate separately."""
    grouped_by_day = union_by_name(count_dfs).groupBy(
        F.lit(table_name).alias("table_name"), "snapshot_day"
    )
    count_delta = F.col("surplus")
    return grouped_by_day.agg(
        *alias_columns(
            rows_before=F.sum("before"),
            rows_after=F.sum("after"),
            rows_added=F.sum(F.greatest(count_delta, F.lit(0))),
            rows_removed=F.sum(F.greatest(-count_delta, F.lit(0))),
        )
    )
