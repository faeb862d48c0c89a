"""Account-level rules for partner status, type, tier and class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column, is_true
from pactline.functions.text import contains_ignore_case, first_non_blank, label_blank
from pactline.rules import Rules

STRATEGIC = "Strategic"
DIRECT = "Direct"


def is_partner(rules: Rules) -> Column:
    """Return whether an account has the partner type covered by the reports."""
    return F.col("partner_type") == rules.partner_type


def is_non_test_partner(rules: Rules) -> Column:
    """Return whether a current account is a partner that is not flagged as a test account."""
    return is_partner(rules) & ~is_true("test_account")


def resolve_type(
    first_known_type: ColumnOrName,
    effective_start_type: ColumnOrName,
    contract_start_type: ColumnOrName,
) -> Column:
    """Return the first non-blank account type by precedence. The final fallback may be empty."""
    return F.coalesce(
        first_non_blank(first_known_type, effective_start_type), contract_start_type
    )


def resolve_tier(
    account_type: ColumnOrName,
    usage_tier: ColumnOrName,
    program_tier: ColumnOrName,
    rules: Rules,
) -> Column:
    """Return the usage tier for child accounts and the partner program tier for all others."""
    is_child = contains_ignore_case(account_type, rules.child_type_phrase)
    child_tier = label_blank(usage_tier, rules.default_child_tier)
    return F.when(is_child, child_tier).otherwise(as_column(program_tier))


def resolve_class(
    account_type: ColumnOrName, has_strategic_parent: ColumnOrName, rules: Rules
) -> Column:
    """Classify an account as Strategic or Direct by type, or by parent if the type is unknown."""
    account_type = as_column(account_type)
    inherits_strategic = is_true(has_strategic_parent) & ~is_true(
        account_type.isin(*rules.direct_types)
    )
    is_strategic = account_type.isin(*rules.strategic_types) | inherits_strategic
    return F.when(is_strategic, STRATEGIC).otherwise(DIRECT)
