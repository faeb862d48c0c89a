"""Orders that are won and activated but not yet effective."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, first_match, is_true, alias_columns
from pactline.functions.contracts import is_recent_active_order, is_won_new_business
from pactline.functions.dates import lenient_date
from pactline.operators.joins import lookup, with_match_flag
from pactline.operators.packed import join_by_day, pack_days_with_duplicates
from pactline.plans.daily.partners import filter_to_partner_days
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Crm, Source, open_crm


def is_pending_order(rules: Rules) -> Column:
    """Return whether an order snapshot is activated and takes effect after its snapshot day."""
    effective_date = lenient_date("effectivedate")
    return is_recent_active_order(effective_date, rules) & (
        effective_date > F.col("snapshot_day")
    )


def get_pending_snapshots(crm: Crm, rules: Rules) -> DataFrame:
    """Join pending order snapshots to same-day won opportunity snapshots, one row per match.

    Adds ``effective_date``, which must be after the close date. No account filter is applied yet.
    """
    orders = _get_pending_orders(crm, rules)
    opportunities = _get_won_opportunities(crm, rules)
    return _filter_effective_after_close(
        orders.join(opportunities, ["opportunityid", "snapshot_day"])
    )


def pack_pending_orders(crm: Crm, rules: Rules, *columns: ColumnOrName) -> DataFrame:
    """Pack ``effective_date`` and ``columns`` of ``get_pending_snapshots``, keeping duplicates."""
    orders = _get_pending_orders(crm, rules).filter(F.col("opportunityid").isNotNull())
    projected = orders.select(
        "snapshot_day", "opportunityid", "effective_date", *columns
    )
    won_orders = join_by_day(
        pack_days_with_duplicates(projected),
        pack_days_with_duplicates(_get_won_opportunities(crm, rules)),
        ["opportunityid"],
    )
    return _filter_effective_after_close(won_orders).drop("opportunityid", "close_date")


def pending_order_outcomes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pending period and current outcome of every order that was ever pending.

    The outcome is ``missing`` (not in the CRM), ``withdrawn``, ``contracted``, ``waiting`` (start
    date in the future) or ``overdue`` (start date reached without a contract).
    """
    crm = open_crm(spark, source)
    pending = filter_to_partner_days(get_pending_snapshots(crm, rules), crm, rules)
    order_days = pending.groupBy(F.col("id").alias("orderid"), "snapshot_day").agg(
        F.max("effective_date").alias("effective_date")
    )
    orders = order_days.groupBy("orderid").agg(
        *alias_columns(
            first_pending_day=F.min("snapshot_day"),
            last_pending_day=F.max("snapshot_day"),
            pending_days=F.count("*"),
            expected_start=F.max_by("effective_date", "snapshot_day"),
        )
    )
    current_state = lookup(
        orders,
        crm.orders,
        "orderid",
        found="id",
        status="status",
        contract_id="contract_id",
    )
    current_state = with_match_flag(
        current_state,
        crm.contracts.select(*alias_columns(contract_id="id")),
        "has_contract",
    )
    outcome_cases = [
        (F.col("found").isNull(), "missing"),
        (~is_true(F.col("status") == rules.active_order_status), "withdrawn"),
        (F.col("has_contract"), "contracted"),
        (F.col("expected_start") > F.lit(rules.as_of), "waiting"),
    ]
    return current_state.select(
        *orders.columns, first_match(outcome_cases, "overdue").alias("outcome")
    )


def _get_pending_orders(crm: Crm, rules: Rules) -> DataFrame:
    orders = crm.order_history.filter(is_pending_order(rules))
    return orders.withColumn("effective_date", lenient_date("effectivedate"))


def _get_won_opportunities(crm: Crm, rules: Rules) -> DataFrame:
    return crm.opportunity_history.filter(is_won_new_business(rules)).select(
        "snapshot_day",
        *alias_columns(opportunityid="id", close_date=lenient_date("closedate"))
    )


def _filter_effective_after_close(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("effective_date") > F.col("close_date"))
