"""Forecast the number of active partners."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns, zero_if_null
from pactline.functions.contracts import is_active, is_non_test_snapshot
from pactline.functions.dates import days_between
from pactline.operators.calendar import explode_date_range
from pactline.plans.daily.partners import ACCOUNT_DAY_KEY, get_partner_days
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.scratch import materialize

# A daily count below this fraction of the rolling median (+/- 7 days) indicates a partial load.
_FULL_LOAD_SHARE = 0.9
# Trend damping factor: the fraction of each day's growth that carries over to the next.
_DAMPING = 0.98


def active_partner_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    cutoff: date = date(2021, 4, 14),
    days_ahead: int = 28,
    half_life_days: float = 10,
) -> DataFrame:
    """Return forecast and actual daily counts of partners with an activated contract.

    Fits a linear trend to all fully loaded days through the cutoff, with weights that halve for
    every ``half_life_days`` of age, then extrapolates it past the cutoff with damping. Snapshots
    after the cutoff are used only for the actual counts.
    """
    last_day = cutoff + timedelta(days=days_ahead)
    crm = open_crm(spark, source).where_history(F.col("snapshot_day") <= last_day)
    active_contracts = crm.contract_history.filter(
        is_active(rules) & is_non_test_snapshot()
    )
    active_accounts = active_contracts.select(ACCOUNT_DAY_KEY).distinct()
    active_accounts = active_accounts.join(
        get_partner_days(crm, rules).distinct(), ACCOUNT_DAY_KEY
    )
    daily_counts = materialize(active_accounts.groupBy("snapshot_day").count())

    # From here on there is one row per day, so the unpartitioned window stays small.
    offset = days_between(F.lit(cutoff), "snapshot_day")
    rolling_median = F.percentile("count", 0.5).over(
        Window.orderBy(offset).rangeBetween(-7, 7)
    )
    history = daily_counts.filter(offset <= 0).withColumn("usual", rolling_median)
    complete_days = history.filter(F.col("count") >= F.col("usual") * _FULL_LOAD_SHARE)
    trend = complete_days.agg(
        *_weighted_linear_fit(offset, F.col("count"), F.pow(2, offset / half_life_days))
    )
    damped_offset = _DAMPING * (1 - F.pow(_DAMPING, offset)) / (1 - _DAMPING)
    forecast = F.greatest(F.col("level") + F.col("growth") * damped_offset, F.lit(0.0))
    forecast_days = explode_date_range(
        trend, F.lit(cutoff + timedelta(days=1)), F.lit(last_day), "snapshot_day"
    )
    return forecast_days.join(daily_counts, "snapshot_day", "left").select(
        *alias_columns(
            forecast_day="snapshot_day",
            forecast_accounts=forecast,
            actual_accounts=zero_if_null("count"),
        )
    )


def _weighted_linear_fit(x: Column, y: Column, weight: Column) -> list[Column]:
    """Build weighted least-squares aggregates for the intercept (``level``) and slope (``growth``).

    The slope is zero if there are fewer than two points.
    """

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    slope = F.try_divide(
        mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) * mean(x)
    )
    growth = zero_if_null(F.when(F.count("*") > 1, slope))
    return alias_columns(level=zero_if_null(mean(y) - growth * mean(x)), growth=growth)
