"""Completeness and consistency checks for the nightly snapshot loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, alias_columns, sum_if, zero_if_null
from pactline.functions.dates import days_between, lenient_date
from pactline.operators.calendar import explode_date_range, with_calendar_position
from pactline.operators.joins import join_groups
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import preceding_rows_frame
from pactline.operators.packed import pack_days, unpack_days
from pactline.operators.snapshots import record_history_window
from pactline.sources.crm import Source, days_stale, open_crm
from pactline.sources.schemas import HISTORY_TABLES
from pactline.sources.scratch import materialize

# A load is "short" below this fraction of the previous load's distinct ids, and "doubled" above
# this number of rows per id.
PARTIAL_LOAD_RATIO = 0.5
DUPLICATE_LOAD_ROWS_PER_ID = 1.5


def snapshot_load_health(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each history table's load for each calendar day as missing, short, doubled or ok."""
    crm = open_crm(spark, source)
    snapshots = union_by_name(
        crm[table].select(
            F.lit(table.name).alias("table_name"), "id", "snapshot_day", "load_day"
        )
        for table in HISTORY_TABLES
    )
    load_key = ["table_name", "snapshot_day"]
    counts = {
        "row_count": F.count("*"),
        "id_count": F.count_distinct("id"),
        "stale_rows": F.count_if(days_stale() > 0),
    }
    load_stats = materialize(snapshots.groupBy(load_key).agg(*alias_columns(**counts)))
    date_bounds = load_stats.agg(
        *alias_columns(first=F.min("snapshot_day"), last=F.max("snapshot_day"))
    )
    table_names = F.lit([table.name for table in HISTORY_TABLES])
    expected_loads = explode_date_range(
        date_bounds, "first", "last", "snapshot_day"
    ).withColumn("table_name", F.explode(table_names))
    preceding_window = preceding_rows_frame(
        Window.partitionBy("table_name").orderBy("snapshot_day")
    )
    daily_stats = expected_loads.join(load_stats, load_key, "left").select(
        *load_key,
        *(zero_if_null(name).alias(name) for name in counts),
        F.last("id_count", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_id_count"),
    )
    row_count = F.col("row_count")
    id_count = F.col("id_count")
    checks = [
        (row_count == 0, "missing"),
        (id_count < F.col("previous_id_count") * PARTIAL_LOAD_RATIO, "short"),
        (row_count > id_count * DUPLICATE_LOAD_ROWS_PER_ID, "doubled"),
    ]
    return daily_stats.withColumn("verdict", first_match(checks, "ok"))


def snapshot_join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count contract snapshots per day that are unmatched or fan out in account and owner joins.

    Only per-key counts are joined, so the fan-out is measured without producing the extra rows.
    """
    crm = open_crm(spark, source)
    user_counts = crm.user_history.groupBy(
        F.col("id").alias("ownerid"), "snapshot_day"
    ).count()
    account_counts = (
        join_groups(
            crm.account_history, user_counts, ["ownerid", "snapshot_day"], "left"
        )
        .groupBy(F.col("id").alias("accountid"), "snapshot_day")
        .agg(
            *alias_columns(
                matches=F.sum(F.coalesce("count", F.lit(1))), owned=F.count("count") > 0
            )
        )
    )
    contract_counts = crm.contract_history.groupBy("accountid", "snapshot_day").count()
    joined = contract_counts.join(account_counts, ["accountid", "snapshot_day"], "left")
    return joined.groupBy("snapshot_day").agg(
        *alias_columns(
            contract_rows=F.sum("count"),
            without_account=sum_if(F.col("matches").isNull(), "count"),
            without_owner=sum_if(~F.col("owned"), "count"),
            multiplied_rows=sum_if(F.col("matches") > 1, "count"),
            joined_rows=F.sum(F.col("count") * F.coalesce("matches", F.lit(1))),
        )
    )


def account_snapshot_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gaps between an account's consecutive snapshots, where lookups find no match.

    ``outage_days`` counts the days in the gap on which no account has a snapshot.
    """
    history = open_crm(spark, source).account_history
    account_days = unpack_days(pack_days(history.select("id", "snapshot_day")), "id")
    numbered_days = with_calendar_position(account_days, history, "snapshot_day")
    history_window = record_history_window()
    previous_day = F.lag("snapshot_day").over(history_window)
    gap_days = days_between(previous_day, "snapshot_day") - 1
    loaded_days_in_gap = (
        F.col("day_number") - F.lag("day_number").over(history_window) - 1
    )
    gaps = numbered_days.select(
        *alias_columns(
            account_id="id",
            gap_start=F.date_add(previous_day, 1),
            gap_end=F.date_sub("snapshot_day", 1),
            gap_days=gap_days,
            outage_days=gap_days - loaded_days_in_gap,
        )
    )
    return gaps.filter(F.col("gap_days") > 0)


def backfilled_contracts(spark: SparkSession, source: Source) -> DataFrame:
    """Find contracts backfilled into loads that predate them. The daily history skips these rows."""
    history = open_crm(spark, source).contract_history
    with_created = history.withColumn("created", lenient_date("createddate"))
    backfilled = with_created.filter(F.col("created") > F.col("load_day"))
    return backfilled.groupBy(F.col("id").alias("contract_id")).agg(
        *alias_columns(
            created_date=F.max("created"),
            first_load_day=F.min("load_day"),
            last_load_day=F.max("load_day"),
            backfilled_days=F.count_distinct("load_day"),
            max_days_ahead=F.max(days_between("load_day", "created")),
        )
    )
