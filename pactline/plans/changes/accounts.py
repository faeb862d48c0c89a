"""Account changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.accounts import is_partner
from pactline.functions.columns import first_match, alias_columns, share_of_total
from pactline.functions.contracts import effective_end_text
from pactline.functions.dates import days_between, lenient_date, month_start
from pactline.functions.text import blank_to_null, label_blank
from pactline.operators.intervals import join_nearest_day
from pactline.operators.snapshots import (
    get_latest_state,
    record_history_window,
    collapse_state_runs,
    get_daily_states_for_window,
)
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.scratch import materialize_all

VERSIONED_COLUMNS = (
    "parentid",
    "ownerid",
    "partner_type",
    "msp_type",
    "dynamicusage_tier",
    "partner_tier1",
    "geo",
)


def account_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Compact account snapshots into SCD Type 2 versions, each valid until the next one begins.

    Reverting to earlier values creates a new version. The latest version has a null ``valid_to``.
    """
    states = get_daily_states_for_window(
        open_crm(spark, source).account_history, VERSIONED_COLUMNS
    )
    history_window = record_history_window()
    return collapse_state_runs(states, VERSIONED_COLUMNS).select(
        *alias_columns(
            account_id="id",
            version_number=F.row_number().over(history_window).cast("long"),
            valid_from="snapshot_day",
            valid_to=F.date_sub(F.lead("snapshot_day").over(history_window), 1),
        ),
        "days_seen",
        *VERSIONED_COLUMNS,
    )


def partner_transfers(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return partner transfers to, from or between parent companies, which aren't wins or losses.

    Each is matched to the account's transfer contract that ends nearest to the transfer date,
    before or after. Ties are broken by the lowest contract id.
    """
    crm = open_crm(spark, source)
    parent = blank_to_null("parentid")
    previous_parent = F.lag(parent).over(
        Window.partitionBy("account_id").orderBy("valid_from")
    )
    versions = account_versions(spark, crm).withColumn("from_parentid", previous_parent)
    parent_changed = (F.col("version_number") > 1) & ~parent.eqNullSafe(
        F.col("from_parentid")
    )
    transfer_contracts = crm.contracts.filter(
        F.col("sub_status").isin(*rules.transfer_sub_statuses)
    )
    end_dates = transfer_contracts.groupBy(
        *alias_columns(account_id="accountid", end=lenient_date(effective_end_text()))
    )
    transfers, end_dates = materialize_all(
        versions.filter(parent_changed & is_partner(rules)).select(
            "account_id",
            *alias_columns(moved_on="valid_from"),
            "from_parentid",
            *alias_columns(to_parentid=parent),
        ),
        end_dates.agg(F.min("id").alias("contract_id")).dropna(),
    )

    days_after = days_between("end", "moved_on")
    match = F.struct(
        F.abs(days_after).alias("away"), "contract_id", days_after.alias("days_after")
    )
    matched = transfers
    for side, forward in {"before": False, "after": True}.items():
        joined = join_nearest_day(
            matched, end_dates, "account_id", "moved_on", "end", forward
        )
        matched = joined.select(
            *matched.columns, F.when(F.isnotnull("end"), match).alias(side)
        )
    direction_cases = [
        (F.isnull("from_parentid"), "direct_to_two_tier"),
        (F.isnull("to_parentid"), "two_tier_to_direct"),
    ]
    nearest = F.least("before", "after")
    return matched.select(
        *transfers.columns,
        *alias_columns(
            direction=first_match(direction_cases, "parent_switch"),
            contract_id=nearest["contract_id"],
            days_after_end=nearest["days_after"],
        ),
    )


def account_as_of_contract_start(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each contract to its account's latest snapshot on or before the start date.

    The result includes the snapshot's age. This covers days without a snapshot, for which the
    net-new report finds no match.
    """
    crm = open_crm(spark, source)
    attribute_columns = ["msp_type", "partner_tier1", "geo"]
    # Gaps and islands: date minus row number is constant over consecutive days, so runs have no gaps.
    island_key = F.date_sub(
        "snapshot_day", F.row_number().over(record_history_window())
    )
    states = get_daily_states_for_window(
        crm.account_history, attribute_columns
    ).withColumn("unbroken", island_key)
    runs = collapse_state_runs(states, ["unbroken", *attribute_columns]).select(
        *alias_columns(accountid="id", first_day="snapshot_day"),
        "days_seen",
        *attribute_columns,
    )
    contracts = crm.distinct_contracts(
        "accountid", lenient_date("startdate").alias("start_date")
    )
    joined = join_nearest_day(contracts, runs, "accountid", "start_date", "first_day")
    day_offset = F.least(
        F.datediff("start_date", "first_day"), F.col("days_seen").cast("int") - 1
    )
    snapshot_day = F.date_add("first_day", day_offset)
    snapshot_columns = alias_columns(
        snapshot_day=snapshot_day, age_days=days_between(snapshot_day, "start_date")
    )
    return joined.select(*contracts.columns, *snapshot_columns, *attribute_columns)


def tier_migration_matrix(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count partners per program tier transition between consecutive month ends."""
    history = open_crm(spark, source).account_history
    history_with_month = history.withColumn("month_start", month_start("snapshot_day"))
    states = get_latest_state(
        history_with_month, ["partner_type", "partner_tier1"], per=["month_start"]
    )
    month_window = Window.partitionBy("id").orderBy("month_start")
    tier = label_blank("partner_tier1")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    transitions = states.filter(is_partner(rules)).select(
        "month_start",
        *alias_columns(
            from_tier=F.lag(tier).over(month_window),
            to_tier=tier,
            follows=is_consecutive,
        ),
    )
    counts = (
        transitions.filter("follows")
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(F.count("*").alias("account_count"))
    )
    return counts.withColumn(
        "share", share_of_total("account_count", ["month_start", "from_tier"])
    )
