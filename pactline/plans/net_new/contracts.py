"""Base rows for the net-new report: contracts and won deals without a contract."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.accounts import is_partner
from pactline.functions.columns import is_true, alias_columns
from pactline.functions.contracts import (
    contract_number,
    effective_end_text,
    effective_start_text,
    is_churn,
    is_recent_active_order,
    is_won_new_business,
)
from pactline.functions.dates import lenient_date
from pactline.functions.text import blank_to_null, contains_ignore_case, is_blank
from pactline.operators.joins import lookup
from pactline.operators.ordered import (
    Lag,
    apply_with_skew_handling,
    has_large_group,
    with_window_values,
)
from pactline.plans.orders import with_first_orders
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.checks import validate_date_strings
from pactline.sources.crm import Crm, Source, open_crm

BASE_COLUMNS = (
    "contract_id",
    "orderid",
    "sf_account_id",
    "parentid",
    "partner_type",
    "opportunity_id",
    "account_owner_name",
    "opportunity_owner_name",
    "contract_name",
    "status",
    "sub_status",
    "mspbillingtype",
    "effective_startdate",
    "contract_startdate",
    "contract_enddate",
    "previous_substatus",
)


def contract_effective_dates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contract's number and effective start and end dates.

    The end date stays a string because the report's cutoff filter uses string comparison.
    """
    return get_dated_contracts(open_crm(spark, source), rules).select(
        "contract_id",
        "sf_account_id",
        "opportunity_id",
        "contract_name",
        "effective_startdate",
        "contract_startdate",
        "contract_enddate",
    )


def churn_flags(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Whether each contract, of any account and billing type, ended in a loss of the partner."""
    return with_churn_flag(
        get_dated_contracts(open_crm(spark, source), rules), rules
    ).select(
        "contract_id",
        "sf_account_id",
        "status",
        "sub_status",
        "effective_startdate",
        "contract_enddate",
        "churn_qualify",
    )


def contract_base(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable contracts, one row per first order, with owners and previous sub-status.

    Excludes test accounts, deals whose purchase order mentions usage, and contracts that
    ended before the cutoff. Contracts with no matching account or deal are kept.
    """
    crm = open_crm(spark, source)
    return build_base_rows(
        get_reportable_contracts(crm, rules), crm, rules, may_have_long_chains(crm)
    )


def uncontracted_deals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return activated orders for won new-business partner deals that have no contract yet.

    The order must take effect after the deal closed, and is attributed to the deal's account.
    """
    crm = open_crm(spark, source)
    orders = crm.orders.filter(is_blank("contract_id")).select(
        "status",
        *alias_columns(
            orderid="id",
            opportunity_id="opportunityid",
            effective_startdate=lenient_date("activateddate"),
            contract_startdate=lenient_date("effectivedate"),
        ),
    )
    won_orders = lookup(
        orders.filter(is_recent_active_order("contract_startdate", rules)),
        crm.opportunities.filter(is_won_new_business(rules)),
        "opportunity_id",
        "inner",
        sf_account_id="accountid",
        opportunity_owner="ownerid",
        close_date=lenient_date("closedate"),
    ).filter(F.col("contract_startdate") > F.col("close_date"))
    partner_orders = lookup(
        won_orders,
        crm.accounts.filter(is_partner(rules)),
        "sf_account_id",
        "inner",
        parentid=blank_to_null("parentid"),
        partner_type="partner_type",
        mspbillingtype=blank_to_null("mspbillingtype"),
        account_owner="ownerid",
    )
    return _with_owner_names(partner_orders, crm).select(
        "orderid",
        "sf_account_id",
        "opportunity_id",
        "parentid",
        "partner_type",
        "mspbillingtype",
        "account_owner_name",
        "opportunity_owner_name",
        "effective_startdate",
        "contract_startdate",
    )


def get_dated_contracts(crm: Crm, rules: Rules) -> DataFrame:
    """Return one row per contract, with its effective dates and opportunity attributes."""
    contracts = crm.contracts.distinct().withColumnsRenamed(
        {"id": "contract_id", "accountid": "sf_account_id"}
    )
    # Reduce free-text opportunity columns to flags before the join to avoid shuffling them.
    with_opportunities = lookup(
        contracts,
        crm.opportunities,
        "sbqq__opportunity",
        opportunity_id="id",
        opportunity_owner="ownerid",
        stagename="stagename",
        closedate="closedate",
        is_migration=F.col("name").contains(rules.migration_deal_phrase),
        is_usage_deal=contains_ignore_case("po", rules.usage_po_phrase),
    )
    start = effective_start_text("is_migration", rules)
    end = effective_end_text()
    if rules.strict_dates:
        date_strings = {"effective start": start, "effective end": end}
        validate_date_strings(with_opportunities, "contract_id", date_strings)
    return with_opportunities.withColumns(
        {
            "contract_name": contract_number("name"),
            "effective_startdate": lenient_date(start),
            "contract_startdate": lenient_date("startdate"),
            "contract_enddate": end,
        }
    )


def with_churn_flag(contracts: DataFrame, rules: Rules) -> DataFrame:
    """Parse ``contract_enddate`` as a date and add ``churn_qualify``."""
    with_end_date = contracts.withColumn(
        "contract_enddate", lenient_date("contract_enddate")
    )
    return with_end_date.withColumn(
        "churn_qualify", is_churn("effective_startdate", "contract_enddate", rules)
    )


def may_have_long_chains(crm: Crm) -> bool:
    """Return whether total contract and order volume could make an account too large for a task."""
    return has_large_group(
        crm.contracts.select("id").union(crm.orders.select("id")), []
    )


def with_chain_window_values(
    df: DataFrame,
    may_be_skewed: bool,
    add_values: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Add window values per account. If skew is possible, detect and slice oversized accounts."""
    if may_be_skewed:
        return apply_with_skew_handling(df, ["sf_account_id"], add_values)
    return add_values(df, False)


def get_reportable_contracts(crm: Crm, rules: Rules) -> DataFrame:
    """Apply the report's exclusions to ``get_dated_contracts`` and add account attributes."""
    ended_before_cutoff = (
        F.col("contract_enddate") < rules.earliest_contract_end.isoformat()
    )
    return lookup(
        get_dated_contracts(crm, rules).filter(
            ~is_true(ended_before_cutoff) & ~is_true("is_usage_deal")
        ),
        crm.accounts,
        "sf_account_id",
        parentid=blank_to_null("parentid"),
        partner_type="partner_type",
        test_account="test_account",
        account_owner="ownerid",
    ).filter(~is_true("test_account"))


def build_base_rows(
    contracts: DataFrame, crm: Crm, rules: Rules, may_be_skewed: bool
) -> DataFrame:
    """Build ``contract_base`` rows from ``get_reportable_contracts`` for some or all accounts."""
    sort_order = [
        F.asc_nulls_last(column)
        for column in ("contract_name", "contract_id", "orderid")
    ]

    def with_previous_substatus(df: DataFrame, sliced: bool) -> DataFrame:
        return with_window_values(
            df,
            ["sf_account_id"],
            sort_order,
            sliced,
            previous_substatus=Lag("sub_status"),
        )

    with_orders = with_first_orders(_with_owner_names(contracts, crm), crm, rules)
    columns = [column for column in BASE_COLUMNS if column != "previous_substatus"]
    return with_chain_window_values(
        with_orders.select(columns), may_be_skewed, with_previous_substatus
    )


def _with_owner_names(df: DataFrame, crm: Crm) -> DataFrame:
    df = lookup(df, crm.users, "account_owner", account_owner_name="name")
    return lookup(df, crm.users, "opportunity_owner", opportunity_owner_name="name")
