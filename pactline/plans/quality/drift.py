"""Drift between current records and their latest snapshots. The reports combine both sources.

A ``finding`` is the name of a mismatched column, or ``only_current`` or ``only_history`` if the
record exists on one side only. Null and the empty string are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import first_match, alias_columns
from pactline.functions.contracts import is_active
from pactline.functions.text import blank_to_null
from pactline.operators.snapshots import get_latest_state
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import Source, open_crm

_ONLY_CURRENT = "only_current"
_ONLY_HISTORY = "only_history"


def account_history_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts whose parent, name, owner or types differ from their latest snapshot."""
    crm = open_crm(spark, source)
    columns = ["parentid", "name", "ownerid", "partner_type", "mspbillingtype"]
    findings = _find_drift(crm.accounts, crm.account_history, columns)
    return findings.withColumnRenamed("id", "account_id")


def contract_history_drift(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find contracts whose account, status or term differs from their latest snapshot.

    Closed contracts drop out of the snapshots, so only activated ones are reported as missing.
    """
    crm = open_crm(spark, source)
    columns = [
        "accountid",
        "status",
        "sub_status",
        "startdate",
        "enddate",
        "date_of_cancellation",
    ]
    contracts = crm.contracts.select("id", *columns).distinct()
    findings = _find_drift(contracts, crm.contract_history, columns, is_active(rules))
    return findings.withColumnRenamed("id", "contract_id")


def _find_drift(
    current: DataFrame,
    history: DataFrame,
    columns: Sequence[str],
    requires_snapshot: Column | bool = True,
) -> DataFrame:
    """Compare ``columns``, reporting a missing snapshot only where ``requires_snapshot`` is true."""
    values = F.struct(*(blank_to_null(name).alias(name) for name in columns))
    joined = current.select(
        "id", *alias_columns(now=values, expected=F.lit(requires_snapshot))
    ).join(
        get_latest_state(history, columns).select("id", values.alias("then")),
        "id",
        "full",
    )
    current_values = F.col("now")
    snapshot_values = F.col("then")
    null = F.lit(None)
    missing_label = first_match(
        [
            (snapshot_values.isNull(), _ONLY_CURRENT),
            (current_values.isNull(), _ONLY_HISTORY),
        ],
        None,
    )
    missing_finding = F.struct(
        *alias_columns(finding=missing_label, current_value=null, snapshot_value=null)
    )
    comparisons = [
        F.struct(
            *alias_columns(
                finding=F.lit(name),
                current_value=current_values[name],
                snapshot_value=snapshot_values[name],
            )
        )
        for name in columns
    ]
    mismatches = F.filter(
        F.array(comparisons), lambda c: ~c.current_value.eqNullSafe(c.snapshot_value)
    )
    findings = F.when(missing_label.isNotNull(), F.array(missing_finding)).otherwise(
        mismatches
    )
    return joined.filter(snapshot_values.isNotNull() | F.col("expected")).select(
        "id", F.inline(findings)
    )
