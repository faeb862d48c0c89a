"""Predict the probability of contract churn or a deal win in the weeks after a cutoff date.

Both models train on earlier observation dates whose labels were fully known by the cutoff. Later
snapshots are used only to report the actual outcomes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import first_match
from pactline.functions.contracts import (
    has_loss_reason,
    is_active,
    is_open_deal,
    is_won,
)
from pactline.functions.dates import days_between, lenient_date
from pactline.models.scorecard import build_feature_columns, with_probability
from pactline.operators.joins import join_groups, with_match_flag
from pactline.operators.snapshots import get_daily_states, record_history_window
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, on_days, open_crm
from pactline.sources.scratch import materialize


@dataclass(frozen=True)
class Horizon:
    """A prediction window of ``days`` after ``cutoff``, and the number of weeks to train on."""

    cutoff: date = date(2021, 3, 31)
    days: int = 42
    training_weeks: int = 12

    @property
    def observed_days(self) -> list[date]:
        """The cutoff, plus the weekly training dates whose horizons end on or before it."""
        latest = self.cutoff - timedelta(days=self.days)
        return [
            self.cutoff,
            *(latest - timedelta(weeks=n) for n in range(self.training_weeks)),
        ]


DEFAULT_HORIZON = Horizon()


def churn_risk_model(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Predict the churn probability of each contract that is active on the cutoff date.

    Features are time to expiry and cancellation, age, term, payment method and account attributes.
    """
    crm = open_crm(spark, source)
    observed = crm.on_days(horizon.observed_days)
    account_cols = ["partner_tier1", "geo"]
    contracts = get_daily_states(
        observed.contract_history.filter(is_active(rules)),
        ["accountid", "startdate", "enddate", "date_of_cancellation", "paymentmethod"],
    )
    accounts = get_daily_states(
        observed.account_history, account_cols
    ).withColumnRenamed("id", "accountid")
    expiry_bounds = [0, horizon.days // 2, horizon.days, 2 * horizon.days]
    fixed_features = {
        "ends_in": _band(_days_until("enddate"), expiry_bounds),
        "cancelled_in": _band(_days_until("date_of_cancellation"), [horizon.days]),
        "age": _band(-_days_until("startdate"), [0, 90, 365]),
        "term": _band(
            _days_until("enddate") - _days_until("startdate"), [45, 100, 200]
        ),
    }
    features = build_feature_columns(
        fixed_features, {name: name for name in ("paymentmethod", *account_cols)}
    )
    observations = join_groups(
        contracts, accounts, ["accountid", "snapshot_day"], "left"
    )
    losses = crm.contract_history.filter(has_loss_reason(rules))
    scored = _predict(observations, features, losses, horizon)
    return scored.toDF("contract_id", "loss_probability", "was_lost")


def deal_win_model(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Predict the win probability of each deal that is open on the cutoff date.

    Features are stage, type, time to expected close, and week-over-week changes in stage and
    close date.
    """
    history = open_crm(spark, source).opportunity_history
    days = horizon.observed_days
    with_prior_week = on_days(
        history, {*days, *(day - timedelta(weeks=1) for day in days)}
    )
    states = get_daily_states(
        with_prior_week.filter(is_open_deal(rules)), ["stagename", "type", "closedate"]
    )

    def lag_one_week(name: str) -> Column:
        was_open = F.lag("snapshot_day").over(record_history_window()) == F.date_sub(
            "snapshot_day", 7
        )
        return F.when(was_open, F.lag(name).over(record_history_window()))

    with_changes = states.withColumns(
        {
            "stalled": lag_one_week("stagename") == F.col("stagename"),
            "slipped": lag_one_week("closedate") < F.col("closedate"),
        }
    )
    fixed_features = {
        "closes_in": _band(_days_until("closedate"), [0, 14, 28, 42, 56]),
        **{name: name for name in ("stagename", "stalled", "slipped")},
    }
    text_features = {
        "type": "type",
        "stage_and_type": F.concat_ws("/", "stagename", "type"),
    }
    features = build_feature_columns(fixed_features, text_features)
    scored = _predict(
        on_days(with_changes, days), features, history.filter(is_won(rules)), horizon
    )
    return scored.toDF("opportunity_id", "win_probability", "was_won")


def _predict(
    observations: DataFrame,
    features: Sequence[Column],
    events: DataFrame,
    horizon: Horizon,
) -> DataFrame:
    """Train on rows before the cutoff and score those on it as ``(id, chance, happened)``."""
    examples = materialize(
        with_match_flag(
            observations.select("id", "snapshot_day", *features),
            _find_positive_cases(events, horizon),
            "happened",
        )
    )
    is_training = F.col("snapshot_day") < F.lit(horizon.cutoff)
    scored = with_probability(
        examples.filter(~is_training), examples.filter(is_training), "happened"
    )
    return scored.select("id", "chance", "happened")


def _find_positive_cases(events: DataFrame, horizon: Horizon) -> DataFrame:
    """Return ``(id, snapshot_day)`` for observations followed by an event within the horizon."""
    observed_day = F.explode(F.lit(horizon.observed_days)).alias("observed")
    positives = events.select("id", "snapshot_day", observed_day).filter(
        days_between("observed", "snapshot_day").between(1, horizon.days)
    )
    return positives.select("id", F.col("observed").alias("snapshot_day"))


def _days_until(date_col: str) -> Column:
    return days_between("snapshot_day", lenient_date(date_col))


def _band(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Bucket a value by ascending, exclusive upper bounds and return its label. Nulls stay null."""
    buckets = [(value < bound, f"below {bound}") for bound in upper_bounds]
    return first_match([(value.isNull(), None), *buckets], "more")
