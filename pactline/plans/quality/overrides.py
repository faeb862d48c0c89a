"""Validation and impact analysis of manual overrides, so that stale ones can be retired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, alias_columns, sum_if
from pactline.operators.joins import keep_matching, with_match_flag
from pactline.operators.multisets import labels, row_differences, union_by_name
from pactline.plans.daily.history import current_contract_daily
from pactline.plans.net_new.report import build_report_rows, get_reported_links
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Crm, Source, open_crm
from pactline.sources.overrides import (
    EFFECTIVE_START,
    OVERRIDE_KINDS,
    MAX_END,
    NET_NEW_CONTRACT,
    STRATEGIC_PARENT,
)
from pactline.sources.schemas import ACCOUNT_HISTORY, CONTRACT_HISTORY, OVERRIDES
from pactline.sources.scratch import materialize

_NET_NEW_KINDS = (EFFECTIVE_START, NET_NEW_CONTRACT, STRATEGIC_PARENT)


def override_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each manual override, setting ``finding`` to ``ok`` or the first failed check.

    The reports raise no error for an ``unknown_kind``, ``missing_date`` or ``missing_record``.
    """
    crm = open_crm(spark, source)
    records = union_by_name(
        crm[kind.table].select(*alias_columns(kind=F.lit(kind.name), record_id="id"))
        for kind in OVERRIDE_KINDS
    )
    referenced_records = keep_matching(records, crm.overrides.select(records.columns))
    entries = with_match_flag(crm.overrides, referenced_records, "is_found")
    needs_date = F.col("kind").isin(
        [kind.name for kind in OVERRIDE_KINDS if kind.sets_date]
    )
    checks = [
        (~F.col("kind").isin([kind.name for kind in OVERRIDE_KINDS]), "unknown_kind"),
        (needs_date & F.col("override_date").isNull(), "missing_date"),
        (~F.col("is_found"), "missing_record"),
    ]
    return entries.select(
        *OVERRIDES.columns, first_match(checks, "ok").alias("finding")
    )


def override_impact(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the report rows that would differ without each kind of manual override.

    A changed row counts as both added and removed. A kind that changes nothing can be retired.
    """
    crm = open_crm(spark, source)
    kinds = [kind.name for kind in OVERRIDE_KINDS]
    combined = union_by_name(
        [
            labels(spark, [[kind] for kind in kinds], ["kind"]),
            crm.overrides.filter(F.col("kind").isin(kinds)),
            *_diff_net_new(crm, rules),
            _diff_daily_contracts(crm, rules),
        ]
    )
    count_delta = F.col("surplus")
    return combined.groupBy("kind").agg(
        *alias_columns(
            entry_count=F.count("record_id"),
            rows_added=sum_if(count_delta > 0, count_delta),
            rows_removed=sum_if(count_delta < 0, -count_delta),
            accounts_affected=F.count_distinct("sf_account_id"),
        )
    )


def _diff_net_new(crm: Crm, rules: Rules) -> list[DataFrame]:
    """Diff the net-new report with and without each kind of override.

    These overrides apply to individual links, so the contract chains are built once and reused.
    """
    override_cols = [kind.column for kind in _NET_NEW_KINDS]
    links = materialize(
        get_reported_links(crm, rules).dropna(how="all", subset=override_cols)
    )
    report = build_report_rows(links, rules)
    diffs = []
    for kind in _NET_NEW_KINDS:
        null = F.lit(None).cast(links.schema[kind.column].dataType)
        baseline_links = links.withColumn(kind.column, null)
        diffs.append(
            _diff_against_baseline(
                kind.name, report, build_report_rows(baseline_links, rules)
            )
        )
    return diffs


def _diff_daily_contracts(crm: Crm, rules: Rules) -> DataFrame:
    """Diff the current contracts of only the accounts that an end date override can affect.

    An override can affect another account through a contract that appears under both. Ranking that
    account requires the accounts it shares contracts with, so the set is expanded by two hops.
    """
    contract_accounts = materialize(
        crm.contract_history.select("id", "accountid").distinct()
    )

    def expand_related_accounts(accounts: DataFrame) -> DataFrame:
        contract_ids = keep_matching(contract_accounts, accounts).select("id")
        return keep_matching(contract_accounts, contract_ids).select("accountid")

    overridden_accounts = MAX_END.entries(crm.overrides).select(
        F.col("record_id").alias("accountid")
    )
    accounts = materialize(
        expand_related_accounts(expand_related_accounts(overridden_accounts)).distinct()
    )
    scoped_crm = crm.with_tables(
        {
            CONTRACT_HISTORY: materialize(
                keep_matching(crm.contract_history, accounts)
            ),
            ACCOUNT_HISTORY: materialize(
                keep_matching(crm.account_history, accounts.toDF("id"))
            ),
        }
    )
    baseline_crm = scoped_crm.with_tables(
        {OVERRIDES: crm.overrides.filter(F.col("kind") != MAX_END.name)}
    )
    return _diff_against_baseline(
        MAX_END.name,
        current_contract_daily(crm.spark, scoped_crm, rules),
        current_contract_daily(crm.spark, baseline_crm, rules),
    )


def _diff_against_baseline(
    kind: str, report: DataFrame, baseline: DataFrame
) -> DataFrame:
    diff = row_differences(report, baseline)
    return diff.select(F.lit(kind).alias("kind"), "sf_account_id", "surplus")
