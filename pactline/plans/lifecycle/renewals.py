"""Contract expiry, renewal, conversion and churn metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.accounts import is_non_test_partner
from pactline.functions.columns import is_true, alias_columns, zero_if_null
from pactline.functions.contracts import (
    contract_number,
    effective_end_text,
    is_active,
    is_open_deal,
)
from pactline.functions.dates import days_between, lenient_date, month_start
from pactline.functions.net_new import follows_conversion
from pactline.functions.text import is_filled, label_blank
from pactline.operators.intervals import join_nearest_day
from pactline.operators.joins import lookup
from pactline.operators.ordered import (
    MaxBefore,
    Lag,
    SumBefore,
    has_large_group,
    with_window_values,
)
from pactline.plans.lifecycle.coverage import get_partner_terms
from pactline.plans.net_new.contracts import get_dated_contracts, with_churn_flag
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm


def monthly_renewal_rate(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the renewal rate of ended contracts by end month and billing type.

    A renewal must start before the partner would count as new business again. ``is_final`` is true
    once that renewal period has elapsed for all of the month's contracts.
    """
    terms = get_partner_terms(open_crm(spark, source), rules)
    max_gap_days = rules.return_gap_days - 1
    ended_terms = terms.filter("has_ended").withColumn(
        "renewable_from", F.greatest("end_date", F.date_add("start_date", 1))
    )
    start_dates = terms.select(
        "accountid", F.col("start_date").alias("next_start")
    ).distinct()
    with_next_start = join_nearest_day(
        ended_terms,
        start_dates,
        "accountid",
        "renewable_from",
        "next_start",
        forward=True,
    )
    renewed_count = F.count_if(days_between("end_date", "next_start") <= max_gap_days)
    monthly_counts = with_next_start.groupBy(
        *alias_columns(
            month_start=month_start("end_date"),
            billing_type=label_blank("mspbillingtype"),
        )
    ).agg(*alias_columns(due_contracts=F.count("*"), renewed_contracts=renewed_count))
    return monthly_counts.withColumns(
        {
            "renewal_rate": F.col("renewed_contracts") / F.col("due_contracts"),
            "is_final": days_between(F.last_day("month_start"), F.lit(rules.as_of))
            >= max_gap_days,
        }
    )


def expiring_partners(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return partners whose last activated contract expires soon, with owner and open renewals."""
    crm = open_crm(spark, source)
    contracts = crm.distinct_contracts(
        "accountid", "status", effective_end_text().alias("end_text")
    )
    counts_by_end = (
        contracts.filter(is_active(rules)).groupBy("accountid", "end_text").count()
    )
    end_date = lenient_date("end_text")
    coverage = counts_by_end.groupBy("accountid").agg(
        *alias_columns(
            is_open=F.bool_or(F.col("end_text").isNull()),
            cover_ends=F.max(end_date),
            days_left=days_between(F.lit(rules.as_of), F.max(end_date)),
            contract_count=F.max_by("count", end_date),
        )
    )
    expiring = lookup(
        coverage.filter(
            ~F.col("is_open") & F.col("days_left").between(0, rules.expiry_notice_days)
        ),
        crm.accounts.filter(is_non_test_partner(rules)),
        "accountid",
        "inner",
        account_name="name",
        ownerid="ownerid",
    )
    is_open_renewal = (F.col("type") == rules.renewal_deal_type) & is_open_deal(rules)
    renewal_counts = (
        crm.opportunities.filter(is_open_renewal).groupBy("accountid").count()
    )
    with_renewals = expiring.join(renewal_counts, "accountid", "left")
    return lookup(with_renewals, crm.users, "ownerid", owner_name="name").select(
        F.col("accountid").alias("account_id"),
        "account_name",
        "owner_name",
        "cover_ends",
        "days_left",
        "contract_count",
        zero_if_null("count").alias("open_renewals"),
    )


def evergreen_conversion_origins(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Trace each contract that follows a conversion to the first contract in its conversion chain.

    The net-new report only looks back one step, so it misses the origin of longer chains.
    """
    crm = open_crm(spark, source)
    contracts = crm.distinct_contracts(
        "accountid",
        "sub_status",
        *alias_columns(
            number=contract_number("name"), start_date=lenient_date("startdate")
        ),
    ).filter(is_filled("accountid"))
    needs_slicing = has_large_group(crm.contracts, ["accountid"])
    numbered = with_window_values(
        contracts,
        ["accountid"],
        [F.asc_nulls_last("number"), "contract_id"],
        needs_slicing,
        position=SumBefore(F.lit(1)),
        previous_substatus=Lag("sub_status"),
    )
    is_continuation = is_true(follows_conversion(rules))
    origin_candidate = F.when(
        ~is_continuation, F.struct("position", "contract_id", "start_date")
    )
    conversion_contracts = numbered.filter(
        is_continuation | (F.col("sub_status") == rules.conversion_sub_status)
    )
    with_origin = with_window_values(
        conversion_contracts,
        ["accountid"],
        ["position"],
        needs_slicing,
        origin=MaxBefore(origin_candidate),
    )
    return with_origin.filter(is_continuation).select(
        "contract_id",
        "accountid",
        *alias_columns(
            origin_contract_id="origin.contract_id",
            conversions=F.col("position") - F.col("origin.position"),
            start_date="start_date",
            origin_start_date="origin.start_date",
            days_since_origin=days_between("origin.start_date", "start_date"),
        ),
    )


def contract_survival_curve(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of contracts per billing type, in days until churn.

    Contracts that are still active on ``as_of`` or ended for another reason are right-censored.
    """
    as_of = F.lit(rules.as_of)
    contracts = with_churn_flag(
        get_dated_contracts(open_crm(spark, source), rules), rules
    )
    duration = days_between("effective_startdate", F.least("contract_enddate", as_of))
    has_churned = F.col("churn_qualify") & (F.col("contract_enddate") <= as_of)
    counts_by_duration = (
        contracts.filter(F.col("status").isin(*rules.signed_statuses) & (duration >= 0))
        .groupBy(
            *alias_columns(
                billing_type=label_blank("mspbillingtype"), duration_days=duration
            )
        )
        .agg(*alias_columns(leaving=F.count("*"), churned=F.count_if(has_churned)))
    )
    billing_window = Window.partitionBy("billing_type")
    at_risk = (
        F.sum("leaving")
        .over(billing_window.orderBy(F.desc("duration_days")))
        .alias("at_risk")
    )
    risk_table = counts_by_duration.select(
        "billing_type", "duration_days", at_risk, "churned"
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk"))
    return risk_table.filter(F.col("churned") > 0).withColumn(
        "survival", survival.over(billing_window.orderBy("duration_days"))
    )
