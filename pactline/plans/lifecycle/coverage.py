"""Partner contract coverage, based on contract terms that go back before the snapshot history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.accounts import is_non_test_partner
from pactline.functions.columns import (
    ColumnOrName,
    is_true,
    alias_columns,
    zero_if_null,
)
from pactline.functions.contracts import effective_end_text
from pactline.functions.dates import (
    days_between,
    lenient_date,
    month_start,
    months_apart,
)
from pactline.operators.calendar import explode_date_range
from pactline.operators.intervals import interval_edges, merge_intervals
from pactline.operators.joins import semi_join_by_id
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import preceding_rows_frame
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Crm, Source, open_crm


def account_coverage_periods(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each partner's continuous coverage periods up to ``as_of`` and the gap before each.

    A period is a win-back if the gap is long enough for the partner to count as new business again.
    """
    periods = merge_intervals(
        get_partner_terms(open_crm(spark, source), rules), "accountid"
    )
    account_window = Window.partitionBy("accountid").orderBy("start_date")
    gap_days = days_between(F.lag("end_date").over(account_window), "start_date")
    return periods.select(
        *alias_columns(
            account_id="accountid",
            period_start="start_date",
            period_end="end_date",
            contract_count="interval_count",
            days_since_previous=gap_days,
            is_win_back=is_true(gap_days >= rules.return_gap_days),
        )
    )


def contracts_in_force_daily(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active contracts and partners per day, from the earliest start through ``as_of``.

    Uses running sums of starts and ends to avoid exploding each term into daily rows.
    """
    terms = get_partner_terms(open_crm(spark, source), rules)
    uncapped_terms = terms.withColumn(
        "end_date", F.when(F.col("has_ended"), F.col("end_date"))
    )
    contract_events = interval_edges(uncapped_terms).toDF(
        "day", "contracts_started", "contracts_ended"
    )
    account_events = interval_edges(merge_intervals(terms, "accountid")).toDF(
        "day", "came", "went"
    )
    earliest_start = terms.agg(F.min("start_date").alias("first"))
    calendar = explode_date_range(
        earliest_start, "first", F.lit(rules.as_of), "day"
    ).select("day")
    count_columns = [*contract_events.columns[1:], *account_events.columns[1:]]
    daily_counts = (
        union_by_name([calendar, contract_events, account_events])
        .groupBy(F.col("day").alias("calendar_day"))
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in count_columns))
    )
    return daily_counts.select(
        "calendar_day",
        _running_active_total("contracts_started", "contracts_ended").alias(
            "contracts_in_force"
        ),
        _running_active_total("came", "went").alias("accounts_in_force"),
        "contracts_started",
        "contracts_ended",
    )


def cohort_retention(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute month-end retention for partner cohorts grouped by first contract month.

    A partner that churns and later returns counts as retained again.
    """
    periods = merge_intervals(
        get_partner_terms(open_crm(spark, source), rules), "accountid"
    )
    first_start = F.min("start_date").over(Window.partitionBy("accountid"))
    cohort_periods = periods.withColumns(
        {
            "cohort_month": month_start(first_start),
            "is_first": F.col("start_date") == first_start,
        }
    )
    cohort_sizes = cohort_periods.groupBy("cohort_month").agg(
        F.count_if("is_first").alias("cohort_accounts")
    )
    cohort_months = cohort_sizes.withColumn(
        "months_since", _explode_month_ends("cohort_month", F.lit(rules.as_of))
    )
    covered_months = cohort_periods.withColumn(
        "months_since", _explode_month_ends("start_date", "end_date")
    )
    retained = zero_if_null("count")
    join_keys = ["cohort_month", "months_since"]
    return cohort_months.join(
        covered_months.groupBy(join_keys).count(), join_keys, "left"
    ).select(
        *join_keys,
        "cohort_accounts",
        *alias_columns(
            retained_accounts=retained, retention=retained / F.col("cohort_accounts")
        ),
    )


def get_partner_terms(crm: Crm, rules: Rules) -> DataFrame:
    """Return one row per signed contract of a non-test partner that started by ``as_of``.

    ``start_date`` and ``end_date`` are inclusive. If ``has_ended`` is false, ``end_date`` is capped
    at ``as_of``. Terms with unparseable dates or an end before their start are excluded.
    """
    as_of = F.lit(rules.as_of)
    end_text = effective_end_text()
    contracts = crm.distinct_contracts(
        "accountid",
        "status",
        "sub_status",
        "mspbillingtype",
        *alias_columns(
            start_date=lenient_date("startdate"),
            agreed_end=lenient_date(end_text),
            is_open=end_text.isNull(),
        ),
    )
    start = F.col("start_date")
    end = F.col("agreed_end")
    is_signed = F.col("status").isin(*rules.signed_statuses)
    started_contracts = contracts.filter(
        is_signed & (start <= as_of) & (F.col("is_open") | (start <= end))
    )
    terms = semi_join_by_id(
        started_contracts, crm.accounts.filter(is_non_test_partner(rules)), "accountid"
    )
    return terms.select(
        "contract_id",
        "accountid",
        "sub_status",
        "mspbillingtype",
        "start_date",
        *alias_columns(end_date=F.least(end, as_of), has_ended=is_true(end <= as_of)),
    )


def _running_active_total(started_col: str, ended_col: str) -> Column:
    """Return cumulative starts through a day minus ends before it. The window has one row per day."""
    day_window = Window.orderBy("calendar_day")
    return F.sum(started_col).over(day_window) - zero_if_null(
        F.sum(ended_col).over(preceding_rows_frame(day_window))
    )


def _explode_month_ends(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Emit a month offset from ``cohort_month`` for each month end from ``start`` through ``end``."""
    first_offset = months_apart("cohort_month", start)
    last_offset = months_apart("cohort_month", F.date_add(end, 1)) - 1
    return F.explode(
        F.when(
            first_offset <= last_offset,
            F.sequence(first_offset.cast("long"), last_offset),
        )
    )
