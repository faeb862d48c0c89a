"""Reconciliation of reported net-new and churn against other CRM data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.functions.contracts import has_loss_reason, is_active
from pactline.functions.dates import days_between
from pactline.functions.net_new import NetNewRule
from pactline.operators.calendar import explode_date_range
from pactline.operators.intervals import join_nearest_day, merge_intervals
from pactline.operators.ordered import preceding_rows_frame
from pactline.operators.packed import unpack_days
from pactline.operators.ranking import filter_top_ranks
from pactline.plans.accounts.duplicates import duplicate_account_groups
from pactline.plans.daily.candidates import get_current_contracts
from pactline.plans.daily.partners import ACCOUNT_DAY_KEY
from pactline.plans.lifecycle.coverage import get_partner_terms
from pactline.plans.net_new.report import get_churned_contracts, net_new_flags
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm
from pactline.sources.scratch import materialize


def churned_but_still_active(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find churned contracts whose account had another activated current contract soon afterwards.

    The lookahead ends before the partner would count as new again (``return_gap_days``), so the
    churn is probably a false positive.
    """
    crm = open_crm(spark, source)
    churned = get_churned_contracts(crm, rules)
    end_date = F.col("contract_enddate")
    lookahead_days = explode_date_range(
        churned,
        F.date_add(end_date, 1),
        F.date_add(end_date, rules.return_gap_days - 1),
        "snapshot_day",
    ).withColumn("accountid", F.col("sf_account_id"))
    active = unpack_days(get_current_contracts(crm, rules).filter(is_active(rules)))
    # Joining two ids per account and day is enough: at least one is not the churned contract.
    candidates = filter_top_ranks(active, ACCOUNT_DAY_KEY, "id", ranks=2)
    matches = lookahead_days.join(candidates, ACCOUNT_DAY_KEY).filter(
        F.col("id") != F.col("contract_id")
    )
    return matches.groupBy(churned.columns).agg(
        *alias_columns(
            first_active_day=F.min("snapshot_day"),
            active_days=F.count_distinct("snapshot_day"),
            active_contract_id=F.min(F.struct("snapshot_day", "id"))["id"],
        )
    )


def backdated_churn(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find churned contracts whose loss was first recorded after its reporting month.

    Each one changed a churn figure that had already been reported. Contracts lost before their
    first snapshot are excluded, because the date the loss was recorded is unknown.
    """
    crm = open_crm(spark, source)
    snapshot_dates = crm.contract_history.groupBy(F.col("id").alias("contract_id")).agg(
        *alias_columns(
            first_seen=F.min("snapshot_day"),
            recorded_on=F.min(F.when(has_loss_reason(rules), F.col("snapshot_day"))),
        )
    )
    churned = get_churned_contracts(crm, rules)
    is_late = F.col("recorded_on") > F.greatest(
        "first_seen", F.last_day("contract_enddate")
    )
    days_late = days_between("contract_enddate", "recorded_on").alias("days_late")
    backdated = churned.join(snapshot_dates, "contract_id").filter(is_late)
    return backdated.select(*churned.columns, "recorded_on", days_late)


def net_new_of_known_companies(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find accounts that are net-new by their first contract or deal but belong to a known company.

    A company is a group of duplicate accounts. It is known if another account in the group was
    under contract less than ``return_gap_days`` before the win, too recently to be new again.
    """
    crm = open_crm(spark, source)
    groups = duplicate_account_groups(spark, crm).select(
        *alias_columns(accountid="account_id"), "group_id"
    )
    periods = merge_intervals(get_partner_terms(crm, rules), "accountid").join(
        groups, "accountid"
    )
    first_win_rules = [NetNewRule.FIRST_CONTRACT.value, NetNewRule.FIRST_DEAL.value]
    first_links = net_new_flags(spark, crm, rules).filter(
        F.col("rule_number").isin(first_win_rules)
    )
    wins = first_links.groupBy(*alias_columns(accountid="sf_account_id")).agg(
        F.min("effective_startdate").alias("won_on")
    )
    candidates = wins.join(groups, "accountid").withColumn(
        "eve", F.date_sub("won_on", 1)
    )
    top_end_dates = _get_top_two_end_dates(periods)
    with_coverage = join_nearest_day(
        materialize(candidates), top_end_dates, "group_id", "eve", "start_date"
    )
    is_same_account = F.col("latest.accountid") == F.col("accountid")
    other_account_end = F.when(is_same_account, F.col("runner_up")).otherwise(
        F.col("latest.end_date")
    )
    previously_covered = with_coverage.filter(other_account_end.isNotNull()).select(
        *alias_columns(sf_account_id="accountid"),
        "group_id",
        "won_on",
        F.least(other_account_end, "eve").alias("last_covered_on"),
    )
    return previously_covered.filter(
        days_between("last_covered_on", "won_on") < rules.return_gap_days
    )


def _get_top_two_end_dates(periods: DataFrame) -> DataFrame:
    """Compute each group's running top two end dates by ``start_date``, without a self-join.

    ``latest`` holds the maximum end date and its account. ``runner_up`` is the maximum end date
    among the other accounts.
    """
    end_key = F.struct("end_date", "accountid")
    candidates = filter_top_ranks(
        periods, ["group_id", "start_date"], end_key.desc(), ranks=2
    )
    group_window = Window.partitionBy("group_id").orderBy("start_date", end_key)
    with_previous_max = candidates.withColumn(
        "leader", F.max(end_key).over(preceding_rows_frame(group_window))
    )
    is_other_account = F.col("leader.accountid") != F.col("accountid")
    runner_up_end = F.when(is_other_account, F.least("leader.end_date", "end_date"))
    with_running_max = with_previous_max.withColumns(
        {
            "latest": F.greatest("leader", end_key),
            "runner_up": F.max(runner_up_end).over(group_window),
        }
    )
    return with_running_max.groupBy("group_id", "start_date").agg(
        *alias_columns(latest=F.max("latest"), runner_up=F.max("runner_up"))
    )
