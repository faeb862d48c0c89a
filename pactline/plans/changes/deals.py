"""Deal changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.functions.dates import days_between, lenient_date, same_month
from pactline.functions.text import is_filled
from pactline.operators.snapshots import (
    record_history_window,
    collapse_state_runs,
    get_daily_states_for_window,
)
from pactline.sources.crm import Source, open_crm


def opportunity_stage_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate deal stage transitions, with their counts and the days spent in the prior stage.

    Backward transitions are included. Time in a deal's current stage is not counted.
    """
    stage_history = open_crm(spark, source).opportunity_history.filter(
        is_filled("stagename")
    )
    history_window = record_history_window()
    stage_runs = collapse_state_runs(
        get_daily_states_for_window(stage_history, ["stagename"]), ["stagename"]
    ).select(
        "id",
        *alias_columns(
            from_stage="stagename",
            to_stage=F.lead("stagename").over(history_window),
            days=days_between(
                "snapshot_day", F.lead("snapshot_day").over(history_window)
            ),
        ),
    )
    transitions = stage_runs.filter(F.col("to_stage").isNotNull())
    return transitions.groupBy("from_stage", "to_stage").agg(
        *alias_columns(
            move_count=F.count("*"),
            deal_count=F.count_distinct("id"),
            mean_days=F.avg("days"),
            max_days=F.max("days"),
        )
    )


def close_date_slips(spark: SparkSession, source: Source) -> DataFrame:
    """Return deals whose close date changed, which can shift the month they count as new."""
    history = open_crm(spark, source).opportunity_history
    close_date_history = history.withColumn("close", lenient_date("closedate")).dropna(
        subset=["close"]
    )
    slip_days = F.datediff("close", F.lag("close").over(record_history_window()))
    states = get_daily_states_for_window(close_date_history, ["close"]).withColumn(
        "slip", slip_days
    )
    first_close = F.min_by("close", "snapshot_day")
    last_close = F.max_by("close", "snapshot_day")
    deals = states.groupBy(F.col("id").alias("opportunity_id")).agg(
        *alias_columns(
            times_later=F.count_if(F.col("slip") > 0),
            times_earlier=F.count_if(F.col("slip") < 0),
            first_close_date=first_close,
            last_close_date=last_close,
            net_slip_days=days_between(first_close, last_close),
            changed_month=~same_month(first_close, last_close),
        )
    )
    return deals.filter(F.col("times_later") + F.col("times_earlier") > 0)
