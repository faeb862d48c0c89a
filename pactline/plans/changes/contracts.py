"""Contract changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, is_true, alias_columns
from pactline.functions.contracts import (
    effective_end_text,
    grace_cutoff,
    is_active,
    is_within_grace_period,
)
from pactline.functions.dates import days_between, lenient_date, month_start
from pactline.functions.text import blank_to_null
from pactline.operators.calendar import with_calendar_position
from pactline.operators.snapshots import (
    record_history_window,
    collapse_state_runs,
    get_daily_states_for_window,
)
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.schemas import CONTRACT_HISTORY

AGE_PERCENTILES = (50, 90, 99)


def contract_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contract status change with the number of days in the previous status."""
    states = get_daily_states_for_window(
        open_crm(spark, source).contract_history, ["status", "sub_status"]
    )
    history_window = record_history_window()
    changes = collapse_state_runs(states, ["status"]).select(
        *alias_columns(
            contract_id="id",
            change_day="snapshot_day",
            old_status=F.lag("status").over(history_window),
            new_status="status",
            new_sub_status="sub_status",
            days_in_old_status=days_between(
                F.lag("snapshot_day").over(history_window), "snapshot_day"
            ),
        )
    )
    return changes.filter(F.col("days_in_old_status").isNotNull())


def contract_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Diff consecutive full contract snapshots into a CDC feed of inserts, updates and deletes.

    A contract missing from one snapshot day yields a delete that day and an insert when it returns.
    """
    history = open_crm(spark, source).contract_history
    tracked_columns = [name for name in CONTRACT_HISTORY.texts if name != "id"]
    states = with_calendar_position(
        get_daily_states_for_window(history, tracked_columns), history, "snapshot_day"
    )
    history_window = record_history_window()
    day_number = F.col("day_number")
    flagged_states = states.withColumns(
        {
            "old": F.lag(F.struct(*tracked_columns)).over(history_window),
            "appears": ~is_true(
                F.lag(day_number).over(history_window) == day_number - 1
            ),
            "vanishes": ~is_true(
                F.lead(day_number).over(history_window) == day_number + 1
            ),
        }
    )
    changed_names = (
        F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), c)
        for c in sorted(tracked_columns)
    )
    updated_columns = F.when(
        ~F.col("appears"), blank_to_null(F.concat_ws(",", *changed_names))
    )
    change_type_cases = [
        (F.col("appears"), "insert"),
        (F.col("updated").isNotNull(), "update"),
    ]
    upsert_event = alias_columns(
        snapshot_day="snapshot_day",
        change_type=first_match(change_type_cases, None),
        changed_columns="updated",
    )
    delete_event = alias_columns(
        snapshot_day="next_day",
        change_type=F.when(F.col("vanishes"), "delete"),
        changed_columns=F.lit(None),
    )
    changes = flagged_states.withColumn("updated", updated_columns).select(
        F.col("id").alias("contract_id"),
        F.inline(F.array(F.struct(upsert_event), F.struct(delete_event))),
    )
    return changes.dropna(subset=["snapshot_day", "change_type"])


def grace_period_contracts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each ended contract's snapshot days within and past its grace period.

    A contract whose end date changed has one row per end date.
    """
    history = open_crm(spark, source).contract_history
    ended_contracts = history.filter(
        F.col("status").isin(*rules.ended_statuses)
    ).withColumn("end_date", lenient_date(effective_end_text()))
    daily_flags = (
        ended_contracts.filter(F.col("end_date").isNotNull())
        .groupBy(F.col("id").alias("contract_id"), "end_date", "snapshot_day")
        .agg(F.bool_or(is_within_grace_period("end_date", rules)).alias("in_grace"))
    )
    in_grace = F.col("in_grace")
    return daily_flags.groupBy("contract_id", "end_date").agg(
        *alias_columns(
            cutoff_date=grace_cutoff("end_date", rules),
            days_in_grace=F.count_if(in_grace),
            last_day_in_grace=F.max(F.when(in_grace, F.col("snapshot_day"))),
            days_past_grace=F.count_if(~in_grace),
        )
    )


def contract_age_quantiles(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute median and upper percentile ages of activated contracts per month and billing type.

    Every snapshot is counted. Ages are whole days, so a histogram is as compact and mergeable
    as a quantile sketch while giving exact results.
    """
    billing_type = F.col("mspbillingtype")
    reported_type = F.when(
        billing_type.isin(*rules.billing_types), billing_type
    ).otherwise("Other")
    age = days_between(lenient_date("startdate"), "snapshot_day")
    active_contracts = open_crm(spark, source).contract_history.filter(is_active(rules))
    histogram = active_contracts.groupBy(
        *alias_columns(
            month_start=month_start("snapshot_day"), billing_type=reported_type, age=age
        )
    ).count()
    group_window = Window.partitionBy("month_start", "billing_type")
    cumulative = histogram.filter(F.col("age") >= 0).withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy("age")),
            "all": F.sum("count").over(group_window),
        }
    )
    percentiles = {
        f"p{percent}_days": F.min(
            F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("age"))
        )
        for percent in AGE_PERCENTILES
    }
    return cumulative.groupBy("month_start", "billing_type").agg(
        *alias_columns(row_count=F.sum("count"), **percentiles)
    )
