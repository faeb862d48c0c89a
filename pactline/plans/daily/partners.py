"""Daily snapshots of partner accounts and their owners."""

from pyspark.sql import DataFrame

from pactline.functions.accounts import is_partner
from pactline.functions.columns import alias_columns
from pactline.operators.joins import keep_matching
from pactline.rules import Rules
from pactline.sources.crm import Crm

ACCOUNT_DAY_KEY = ["accountid", "snapshot_day"]


def get_partner_days(crm: Crm, rules: Rules) -> DataFrame:
    """Return the ``accountid`` and ``snapshot_day`` of every partner account snapshot."""
    partners = crm.account_history.filter(is_partner(rules))
    return partners.select("id", "snapshot_day").toDF(*ACCOUNT_DAY_KEY)


def filter_to_partner_days(snapshots: DataFrame, crm: Crm, rules: Rules) -> DataFrame:
    """Keep contract or order snapshots whose account was a partner on the snapshot day."""
    return keep_matching(snapshots, get_partner_days(crm, rules))


def get_partner_snapshots(crm: Crm, rules: Rules) -> DataFrame:
    """Return partner account snapshots with columns renamed to match the daily history schema."""
    return crm.account_history.filter(is_partner(rules)).select(
        "snapshot_day",
        "ownerid",
        "geo",
        "partner_consultant",
        "partner_consultant_assigned_date",
        "msp_type",
        "dynamicusage_tier",
        *alias_columns(
            accountid="id",
            parent_id="parentid",
            msp_company_name="name",
            parent_nebula_account_id="nebula_account_id",
            account_billing_type="mspbillingtype",
            partner_tier="partner_tier1",
        ),
    )


def get_owner_snapshots(crm: Crm) -> DataFrame:
    """Return user snapshots as a daily lookup from ``ownerid`` to ``owner_name``."""
    return crm.user_history.select(
        "snapshot_day", *alias_columns(ownerid="id", owner_name="name")
    )
