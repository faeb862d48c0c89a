"""Management metrics derived from the net-new and churn report.

A contract can have several report rows, so each metric first aggregates to one row per counted
entity. This avoids distinct counts and lets skewed groups be partially aggregated across tasks.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.accounts import STRATEGIC
from pactline.functions.columns import alias_columns, share_of_total
from pactline.functions.dates import days_between, month_start
from pactline.functions.net_new import first_matching_rule, is_net_new
from pactline.functions.text import blank_to_null, label_blank
from pactline.operators.ordered import DenseRank, has_large_group, with_window_values
from pactline.plans.net_new.report import net_new_churn_report, get_reported_links
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.overrides import NET_NEW_CONTRACT


def monthly_net_new_churn(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count net-new and churned partners by month, account class and region, with subtotals.

    ``detail_level`` is 2 for class and region, 1 for class only and 0 for the monthly total.
    Each level counts an account once, so a subtotal can be less than the sum of its detail rows.
    """
    net_new_date = F.when(F.col("net_new_qualify"), F.col("effective_startdate"))
    churn_date = F.when(F.col("churn_qualify"), F.col("contract_enddate"))
    event_months = F.array(month_start(net_new_date), month_start(churn_date))
    events = net_new_churn_report(spark, source, rules).select(
        "sf_account_id",
        "msp_account_type",
        label_blank("geo").alias("geo"),
        F.posexplode(event_months).alias("is_loss", "month_start"),
    )
    event_keys = ["month_start", "sf_account_id", "is_loss"]
    dimensions = ["msp_account_type", "geo"]
    grouping_sets = [
        [*event_keys, *dimensions[:level]] for level in range(len(dimensions) + 1)
    ]
    detail_level = len(dimensions) - F.grouping("msp_account_type") - F.grouping("geo")
    deduplicated_events = (
        events.filter(F.col("month_start").isNotNull())
        .groupingSets(grouping_sets, *event_keys, *dimensions)
        .agg(detail_level.cast("long").alias("detail_level"))
    )
    net_new_count = F.count_if(F.col("is_loss") == 0)
    churn_count = F.count_if(F.col("is_loss") == 1)
    return deduplicated_events.groupBy("month_start", "detail_level", *dimensions).agg(
        *alias_columns(
            net_new_accounts=net_new_count,
            churned_accounts=churn_count,
            net_change=net_new_count - churn_count,
        )
    )


def owner_net_new_ranking(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all deal owners by net-new bookings within each quarter; ties share a rank.

    Also counts bookings that have since churned and bookings on accounts the deal owner also owns.
    """
    crm = open_crm(spark, source)
    net_new_rows = net_new_churn_report(spark, crm, rules).filter(
        F.col("net_new_qualify") & F.col("effective_startdate").isNotNull()
    )
    is_account_owner = blank_to_null("opportunity_owner_name") == F.col(
        "account_owner_name"
    )
    bookings = net_new_rows.groupBy(
        *alias_columns(
            quarter_start=F.trunc("effective_startdate", "quarter"),
            owner_name=label_blank("opportunity_owner_name", "Unassigned"),
            booking=_booking_key(),
        )
    ).agg(
        *alias_columns(
            churned=F.bool_or("churn_qualify"), own=F.bool_or(is_account_owner)
        )
    )
    owner_totals = bookings.groupBy("quarter_start", "owner_name").agg(
        *alias_columns(
            bookings=F.count("*"),
            churned_bookings=F.count_if("churned"),
            own_account_bookings=F.count_if("own"),
        )
    )
    bookings_desc = F.desc("bookings")
    return with_window_values(
        owner_totals,
        ["quarter_start"],
        [bookings_desc, "owner_name"],
        has_large_group(crm.users, []),
        owner_rank=DenseRank("bookings", bookings_desc),
    )


def parent_company_scorecard(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each parent company's direct child accounts that are net-new, churned or Strategic."""
    report = net_new_churn_report(spark, source, rules).filter(
        F.col("parentid").isNotNull()
    )
    # Grouping by the raw id would stop Spark from splitting a skewed parent in the upstream join.
    parent_key = F.struct("parentid", "parent_company_name").alias("parent")
    child_accounts = report.groupBy(parent_key, "sf_account_id").agg(
        *alias_columns(
            strategic=F.bool_or(F.col("msp_account_type") == STRATEGIC),
            won=F.bool_or("net_new_qualify"),
            lost=F.bool_or("churn_qualify"),
            last_won=F.max(
                F.when(F.col("net_new_qualify"), F.col("effective_startdate"))
            ),
        )
    )
    return child_accounts.groupBy("parent.parentid", "parent.parent_company_name").agg(
        *alias_columns(
            child_accounts=F.count("*"),
            strategic_accounts=F.count_if("strategic"),
            net_new_accounts=F.count_if("won"),
            churned_accounts=F.count_if("lost"),
            churn_share=F.count_if("lost") / F.count("*"),
            latest_net_new=F.max("last_won"),
        )
    )


def churn_reasons_by_tier(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return churned contract count, share and mean duration by tier, billing type and reason."""
    churned = net_new_churn_report(spark, source, rules).filter("churn_qualify")
    contracts = churned.groupBy(
        "contract_id",
        "contract_billingtype",
        label_blank("contract_substatus", "Not given").alias("reason"),
        days_between("contract_startdate", "contract_enddate").alias("days_held"),
    ).agg(label_blank(F.max("partner_tier")).alias("tier"))
    segment_keys = ["tier", "contract_billingtype"]
    reason_stats = contracts.groupBy(*segment_keys, "reason").agg(
        *alias_columns(contract_count=F.count("*"), mean_days_held=F.avg("days_held"))
    )
    share = share_of_total("contract_count", segment_keys).alias("share")
    return reason_stats.select(
        *segment_keys, "reason", "contract_count", share, "mean_days_held"
    )


def net_new_gap_sensitivity(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    gaps: Sequence[int] = (30, 60, 90, 180, 365),
) -> DataFrame:
    """Count monthly net-new bookings using each value in ``gaps`` as ``return_gap_days``.

    The contract chains are built once, and each gap adds a flag column to the same rows.
    """
    net_new_flags = {
        f"at_{gap}": is_net_new(
            first_matching_rule(
                NET_NEW_CONTRACT.column, replace(rules, return_gap_days=gap)
            )
        )
        for gap in sorted({*gaps, rules.return_gap_days})
    }
    links = get_reported_links(open_crm(spark, source), rules)
    bookings = (
        links.filter(F.col("effective_startdate").isNotNull())
        .groupBy(
            *alias_columns(
                month_start=month_start("effective_startdate"), booking=_booking_key()
            )
        )
        .agg(*(F.bool_or(flag).alias(name) for name, flag in net_new_flags.items()))
    )
    monthly_counts = bookings.groupBy("month_start").agg(
        F.count("*").alias("bookings"),
        *(F.count_if(name).alias(name) for name in net_new_flags),
    )
    gap_structs = [
        F.struct(
            *alias_columns(
                gap_days=F.lit(gap).cast("long"), net_new_bookings=f"at_{gap}"
            )
        )
        for gap in gaps
    ]
    change = F.col("net_new_bookings") - F.col(f"at_{rules.return_gap_days}")
    unpivoted = monthly_counts.select("*", F.inline(F.array(gap_structs))).withColumn(
        "change_from_default", change
    )
    return unpivoted.select(
        "gap_days", "month_start", "bookings", "net_new_bookings", "change_from_default"
    )


def _booking_key() -> Column:
    """Return the booking key: the contract id, or the order id for a deal without a contract."""
    order_id = F.when(F.col("contract_id").isNull(), F.col("orderid"))
    return F.struct("contract_id", order_id.alias("orderid"))
