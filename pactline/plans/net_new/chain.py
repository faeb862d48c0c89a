"""Ordered chains of each account's contracts and deals, with point-in-time account attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.accounts import resolve_tier, resolve_type
from pactline.functions.columns import alias_columns
from pactline.functions.net_new import follows_conversion
from pactline.functions.text import first_non_blank
from pactline.operators.joins import join_groups
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import DenseRank, Lag, with_window_values
from pactline.operators.packed import (
    unpack_first_day,
    lookup_on_day,
    merge_days,
    pack_days,
    shift_days,
)
from pactline.operators.snapshots import get_first_complete_values
from pactline.plans.accounts.classes import TYPE_AND_TIER
from pactline.plans.net_new.contracts import (
    BASE_COLUMNS,
    with_chain_window_values,
    build_base_rows,
    may_have_long_chains,
    get_reportable_contracts,
    uncontracted_deals,
)
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import run_concurrently
from pactline.sources.crm import Crm, Source, days_stale, open_crm
from pactline.sources.scratch import materialize

# Uniquely identifies a row within a chain, so it is the tiebreaker in every sort order.
LINK_KEY = ("contract_id", "orderid", "msp_type_new", "partner_tier", "geo")


def contract_attributes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return contracts and uncontracted deals with account type, tier and region at their start.

    Snapshots must match the exact day. Conflicting snapshots produce one row per version.
    """
    crm = open_crm(spark, source)
    return _build_links(crm, rules, F.lit(True), may_have_long_chains(crm))


def contract_chain(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``contract_attributes`` with per-account rank and values from adjacent rows.

    The previous start and end follow contract number order; after a conversion, the end comes from
    the contract before the converted one. The next tier and region follow start date order.
    Deals have no contract number, so they rank after all contracts.
    """
    return build_contract_chains(open_crm(spark, source), rules, F.lit(True))


def build_contract_chains(crm: Crm, rules: Rules, account_filter: Column) -> DataFrame:
    """Build the ``contract_chain`` for accounts matching a predicate on ``partner_type``."""
    may_be_skewed = may_have_long_chains(crm)
    chain = with_chain_window_values(
        _build_links(crm, rules, account_filter, may_be_skewed),
        may_be_skewed,
        _with_adjacent_links,
    )
    pre_conversion_end = F.when(follows_conversion(rules), F.col("earlier_enddate"))
    chain = chain.withColumn(
        "previous_enddate", pre_conversion_end.otherwise(F.col("previous_enddate"))
    )
    return chain.drop("earlier_enddate")


def _with_adjacent_links(links: DataFrame, sliced: bool) -> DataFrame:
    start_date_desc = [
        F.desc_nulls_first(name) for name in ("effective_startdate", *LINK_KEY)
    ]
    contract_number_asc = [
        F.asc_nulls_last(name) for name in ("contract_name", *LINK_KEY)
    ]
    with_next = with_window_values(
        links,
        ["sf_account_id"],
        start_date_desc,
        sliced,
        next_partner_tier=Lag("partner_tier"),
        next_geo=Lag("geo"),
    )
    return with_window_values(
        with_next,
        ["sf_account_id"],
        contract_number_asc,
        sliced,
        previous_effectivedate=Lag("effective_startdate"),
        previous_enddate=Lag("contract_enddate"),
        earlier_enddate=Lag("contract_enddate", steps=2),
        contract_rank=DenseRank("contract_name", contract_number_asc[0]),
    )


def _build_links(
    crm: Crm, rules: Rules, account_filter: Column, may_be_skewed: bool
) -> DataFrame:
    builders = [
        lambda: pack_account_history(crm),
        lambda: build_base_rows(
            get_reportable_contracts(crm, rules).filter(account_filter),
            crm,
            rules,
            may_be_skewed,
        ),
        lambda: uncontracted_deals(crm.spark, crm, rules).filter(account_filter),
    ]
    packed_history, *base_dfs = run_concurrently(
        crm.spark, lambda build: build(), builders
    )
    with_type = _with_account_snapshots(
        union_by_name(base_dfs), packed_history
    ).withColumn(
        "msp_type_new",
        resolve_type("first_type", "type_when_effective", "type_when_started"),
    )
    tier = resolve_tier("msp_type_new", "first_usage_tier", "partner_tier1", rules)
    return with_type.select(
        *BASE_COLUMNS, "msp_type_new", tier.alias("partner_tier"), "geo"
    ).distinct()


def pack_account_history(crm: Crm) -> DataFrame:
    """Pack and materialize account history for chains. ``lag`` is days from load to snapshot."""
    attribute_columns = [*TYPE_AND_TIER, "partner_tier1", "geo"]
    history = crm.account_history.select(
        "id", "snapshot_day", *attribute_columns, *alias_columns(lag=days_stale())
    )
    return materialize(pack_days(history))


def _with_account_snapshots(df: DataFrame, packed_history: DataFrame) -> DataFrame:
    """Join account attributes for three dates, reusing a history that is scanned and packed once.

    The effective start date is matched on load day, and the contract start date on snapshot day.
    """
    by_load_day = merge_days(
        shift_days(packed_history, -F.col("lag")),
        "id",
        "partner_tier1",
        "geo",
        *alias_columns(type_when_effective="msp_type"),
    )
    by_snapshot_day = merge_days(
        packed_history, "id", *alias_columns(type_when_started="msp_type")
    )
    first_values = get_first_complete_values(
        unpack_first_day(packed_history), TYPE_AND_TIER
    ).select(
        *alias_columns(
            sf_account_id="id",
            first_type="msp_type",
            first_usage_tier="dynamicusage_tier",
        )
    )
    df = join_groups(df, first_values, ["sf_account_id"], "left")
    df = lookup_on_day(df, by_load_day, "sf_account_id", "effective_startdate")
    # Look up the fallback type only where needed, since conflicting snapshots would fan out rows.
    is_type_missing = first_non_blank("first_type", "type_when_effective").isNull()
    df = df.withColumn(
        "last_resort", F.when(is_type_missing, F.col("contract_startdate"))
    )
    return lookup_on_day(df, by_snapshot_day, "sf_account_id", "last_resort")
