"""The net-new and churn report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.accounts import is_partner, resolve_class
from pactline.functions.columns import alias_columns
from pactline.functions.net_new import first_matching_rule, is_net_new, reported_start
from pactline.plans.accounts.classes import with_parent_account
from pactline.plans.net_new.chain import LINK_KEY, build_contract_chains
from pactline.plans.net_new.contracts import get_reportable_contracts, with_churn_flag
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Crm, Source, open_crm
from pactline.sources.overrides import (
    EFFECTIVE_START,
    NET_NEW_CONTRACT,
    STRATEGIC_PARENT,
    with_override,
)


def net_new_flags(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the net-new flag and matching ``NetNewRule`` for each partner contract or deal."""
    classified = get_reported_links(open_crm(spark, source), rules).select(
        *LINK_KEY,
        "sf_account_id",
        "effective_startdate",
        first_matching_rule(NET_NEW_CONTRACT.column, rules).alias("rule_number"),
    )
    return classified.withColumn("net_new_qualify", is_net_new("rule_number"))


def net_new_churn_report(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all partner contracts and won deals without a contract, with net-new and churn flags.

    A contract has multiple rows if its first orders tie or its account's snapshots conflict.
    """
    return build_report_rows(get_reported_links(open_crm(spark, source), rules), rules)


def get_reported_links(crm: Crm, rules: Rules) -> DataFrame:
    """Return the reported links of partner contract chains, with parent accounts and overrides.

    Non-partner accounts are filtered out before the chains are built. Unreported billing types are
    filtered out only afterwards, because they affect ranks and previous/next links.
    """
    links = build_contract_chains(crm, rules, is_partner(rules)).filter(
        _is_reported(rules)
    )
    links = with_override(links, crm.overrides, NET_NEW_CONTRACT, "contract_id")
    links = with_override(links, crm.overrides, EFFECTIVE_START, "sf_account_id")
    return with_parent_account(links, crm)


def build_report_rows(links: DataFrame, rules: Rules) -> DataFrame:
    """Build a report row for each link from ``get_reported_links``.

    Both flags are computed before the link's original start date is replaced by the reported one.
    """
    net_new = is_net_new(first_matching_rule(NET_NEW_CONTRACT.column, rules))
    return with_churn_flag(links.withColumn("net_new_qualify", net_new), rules).select(
        "sf_account_id",
        "parentid",
        "opportunity_id",
        "orderid",
        "contract_id",
        reported_start(EFFECTIVE_START.column, rules).alias("effective_startdate"),
        "contract_startdate",
        "contract_enddate",
        *alias_columns(
            contract_billingtype="mspbillingtype",
            contract_status="status",
            contract_substatus="sub_status",
        ),
        "account_owner_name",
        "opportunity_owner_name",
        F.coalesce("partner_tier", "next_partner_tier").alias("partner_tier"),
        F.coalesce("geo", "next_geo").alias("geo"),
        "net_new_qualify",
        "churn_qualify",
        "msp_type_new",
        "parent_company_name",
        resolve_class("msp_type_new", STRATEGIC_PARENT.column, rules).alias(
            "msp_account_type"
        ),
    )


def get_churned_contracts(crm: Crm, rules: Rules) -> DataFrame:
    """Return one row per contract the report flags as churn, without building contract chains."""
    reported = get_reportable_contracts(crm, rules).filter(_is_reported(rules))
    churned = with_churn_flag(reported, rules).filter("churn_qualify")
    return churned.select("contract_id", "sf_account_id", "contract_enddate")


def _is_reported(rules: Rules) -> Column:
    return is_partner(rules) & F.col("mspbillingtype").isin(*rules.billing_types)
