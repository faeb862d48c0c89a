"""Ordered rules that determine whether a row in a contract chain is net-new business."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column, first_match
from pactline.functions.dates import days_between, lenient_date, same_month
from pactline.rules import Rules


class NetNewRule(IntEnum):
    """Classification rules in order of precedence. The first matching rule applies."""

    CANCELLED_IN_FIRST_MONTH = 1
    TRANSFER = 2
    FIRST_CONTRACT = 3
    FIRST_DEAL = 4
    RETURN_AFTER_GAP = 5
    FIRST_CONTRACT_CONVERTED = 6
    OVERRIDE = 7
    EXISTING_BUSINESS = 8


_DISQUALIFYING_RULES = (
    NetNewRule.CANCELLED_IN_FIRST_MONTH,
    NetNewRule.TRANSFER,
    NetNewRule.EXISTING_BUSINESS,
)


def follows_conversion(rules: Rules) -> Column:
    """Return whether the previous contract in the chain was converted into this one."""
    return F.col("previous_substatus") == rules.conversion_sub_status


def first_matching_rule(is_overridden: ColumnOrName, rules: Rules) -> Column:
    """Return the number of the first ``NetNewRule`` that matches a row in the contract chain.

    A contract whose sub-status is null, as opposed to empty, never qualifies as net-new.
    """
    sub_status = F.col("sub_status")
    rank = F.col("contract_rank")
    has_sub_status = sub_status.isNotNull()
    is_not_migration = sub_status != rules.migration_sub_status
    is_cancelled = F.col("status") == rules.cancelled_status
    ends_in_first_month = same_month(
        "effective_startdate", lenient_date("contract_enddate")
    )
    gap_days = days_between(lenient_date("previous_enddate"), "effective_startdate")
    rule_conditions = {
        NetNewRule.CANCELLED_IN_FIRST_MONTH: is_cancelled & ends_in_first_month,
        NetNewRule.TRANSFER: sub_status.isin(*rules.transfer_sub_statuses),
        NetNewRule.FIRST_CONTRACT: (rank == 1) & is_not_migration,
        NetNewRule.FIRST_DEAL: (rank == 1) & F.col("contract_id").isNull(),
        NetNewRule.RETURN_AFTER_GAP: (gap_days >= rules.return_gap_days)
        & has_sub_status,
        NetNewRule.FIRST_CONTRACT_CONVERTED: (rank == 2)
        & follows_conversion(rules)
        & has_sub_status,
        NetNewRule.OVERRIDE: as_column(is_overridden) & is_not_migration,
    }
    cases = [(condition, rule.value) for rule, condition in rule_conditions.items()]
    return first_match(cases, NetNewRule.EXISTING_BUSINESS.value).cast("long")


def is_net_new(rule_number: ColumnOrName) -> Column:
    """Return whether the matched rule classifies the row as net-new."""
    return ~as_column(rule_number).isin([rule.value for rule in _DISQUALIFYING_RULES])


def reported_start(override: ColumnOrName, rules: Rules) -> Column:
    """Return the reported start date. Conversions inherit it; other rows use any override."""
    inherits_start = follows_conversion(rules) & (F.col("contract_rank") > 1)
    adjusted_start = F.when(inherits_start, F.col("previous_effectivedate")).otherwise(
        as_column(override)
    )
    return F.coalesce(adjusted_start, "effective_startdate")
