"""Row-level rules for contracts, deals and orders, using the original CRM column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column, is_true
from pactline.functions.dates import same_month
from pactline.functions.text import first_non_blank
from pactline.rules import Rules

CONTRACT_NUMBER_LENGTH = 8


def contract_number(name: ColumnOrName) -> Column:
    """Extract the trailing number of a contract name as a string, which sorts lexicographically."""
    return F.right(name, F.lit(CONTRACT_NUMBER_LENGTH))


def effective_start_text(is_migration: ColumnOrName, rules: Rules) -> Column:
    """Return the effective start date string for a contract joined to its deal.

    Won deals use the close date. Migrations only restate existing business, so the contract start
    date takes precedence. Both fall back to the other date if the preferred one is blank.
    """
    return (
        F.when(as_column(is_migration), first_non_blank("startdate", "closedate"))
        .when(is_won(rules), first_non_blank("closedate", "startdate"))
        .otherwise(F.col("startdate"))
    )


def effective_end_text() -> Column:
    """Return the cancellation date string, falling back to the end date, or null if open-ended."""
    return first_non_blank("date_of_cancellation", "enddate")


def is_active(rules: Rules) -> Column:
    """Return whether a contract is activated."""
    return F.col("status") == rules.active_status


def is_non_test_snapshot() -> Column:
    """Return whether a contract snapshot's string flag marks it as a non-test account."""
    return F.col("test_account") == "false"


def has_loss_reason(rules: Rules) -> Column:
    """Return whether a contract ended because the partner left. Empty reasons match; nulls don't."""
    status = F.col("status")
    reason = F.col("sub_status")
    cancelled = (status == rules.cancelled_status) & reason.isin(
        *rules.cancelled_loss_reasons
    )
    expired = (status == rules.expired_status) & reason.isin(
        *rules.expired_loss_reasons
    )
    return cancelled | expired


def is_churn(start: ColumnOrName, end: ColumnOrName, rules: Rules) -> Column:
    """Return whether a contract churned, excluding those that start and end in the same month."""
    return is_true(has_loss_reason(rules) & ~same_month(start, end))


def grace_cutoff(end: ColumnOrName, rules: Rules) -> Column:
    """Return the date on which an ended contract's grace period expires."""
    return F.add_months(end, rules.grace_months)


def is_within_grace_period(end: ColumnOrName, rules: Rules) -> Column:
    """Return whether a contract snapshot was loaded by 00:00:00 on the grace cutoff date."""
    return F.col("cds_insert_ts") <= grace_cutoff(end, rules).cast("timestamp_ntz")


def is_won(rules: Rules) -> Column:
    """Return whether a deal is in a won stage."""
    return F.col("stagename").isin(*rules.won_stages)


def is_open_deal(rules: Rules) -> Column:
    """Return whether a deal is in an open stage."""
    return F.col("stagename").isin(*rules.open_stages)


def is_won_new_business(rules: Rules) -> Column:
    """Return whether a deal is won and is for a new customer."""
    return is_won(rules) & (F.col("type") == rules.new_deal_type)


def is_recent_active_order(effective_date: ColumnOrName, rules: Rules) -> Column:
    """Return whether an order is activated and recent enough to qualify without a contract."""
    is_recent = as_column(effective_date) > F.lit(rules.orders_effective_after)
    return (F.col("status") == rules.active_order_status) & is_recent
