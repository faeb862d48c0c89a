"""Partner account classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.accounts import resolve_class
from pactline.functions.text import blank_to_null
from pactline.operators.joins import lookup
from pactline.operators.snapshots import get_first_complete_values, get_latest_state
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Crm, Source, open_crm
from pactline.sources.overrides import STRATEGIC_PARENT, with_override

TYPE_AND_TIER = ("msp_type", "dynamicusage_tier")


def first_filled_account_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's type and usage tier from the first snapshot day with both populated.

    Most contracts predate these fields, so their first values serve as a fallback for earlier days.
    If that day's snapshots conflict, each version gets a row.
    """
    history = open_crm(spark, source).account_history
    return get_first_complete_values(history, TYPE_AND_TIER).withColumnRenamed(
        "id", "account_id"
    )


def account_class(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify current accounts as Strategic or Direct by latest snapshot and add their parents."""
    crm = open_crm(spark, source)
    accounts = crm.accounts.select("id", blank_to_null("parentid").alias("parentid"))
    accounts_with_type = accounts.join(
        get_latest_state(crm.account_history, ["msp_type"]), "id", "left"
    )
    return with_parent_account(accounts_with_type, crm).select(
        F.col("id").alias("account_id"),
        "msp_type",
        "parentid",
        "parent_company_name",
        resolve_class("msp_type", STRATEGIC_PARENT.column, rules).alias(
            "msp_account_type"
        ),
    )


def with_parent_account(df: DataFrame, crm: Crm) -> DataFrame:
    """Add the parent account's name and strategic parent flag, looked up by ``parentid``."""
    df = lookup(df, crm.accounts, "parentid", parent_company_name="name")
    return with_override(df, crm.overrides, STRATEGIC_PARENT, "parentid")
