"""Streams that maintain one row per key.

State uses only min and max aggregates, so it is unaffected by row order or duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.functions.contracts import has_loss_reason, is_non_test_snapshot
from pactline.functions.text import is_filled
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.schemas import SNAPSHOT_TS
from pactline.sources.scratch import materialize
from pactline.sources.stored import StoredTable
from pactline.streaming.job import StreamJob


def stream_account_state(accounts: DataFrame, output: str) -> StreamJob:
    """Track each account's latest state, and its type and usage tier when both were first set."""
    snapshot_ts = F.col(SNAPSHOT_TS)
    state = F.struct(
        snapshot_ts.alias("last_seen"),
        "partner_type",
        "msp_type",
        "partner_tier1",
        "geo",
        "ownerid",
    )
    # Negate the timestamp so max() picks the earliest row and breaks ties by the greatest values.
    negated_ts = F.lit("1970-01-01").cast("timestamp_ntz") - snapshot_ts
    first_values = alias_columns(
        earliness=negated_ts,
        first_msp_type="msp_type",
        first_usage_tier="dynamicusage_tier",
    )
    populated = F.when(
        is_filled("msp_type") & is_filled("dynamicusage_tier"), F.struct(first_values)
    )
    states = accounts.groupBy(F.col("id").alias("account_id")).agg(
        *alias_columns(
            first_seen=F.min(snapshot_ts), latest=F.max(state), first=F.max(populated)
        )
    )
    updates = states.select("account_id", "first_seen", "latest.*", "first.*").drop(
        "earliness"
    )
    return _build_upsert_job(updates, "account_id", output)


def stream_churn_alerts(
    contracts: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Emit one alert per non-test contract, dated by the first snapshot that shows it as lost.

    The alert persists if the contract is reactivated. A late-arriving earlier snapshot updates it.
    """
    alert = F.struct(
        F.col(SNAPSHOT_TS).alias("alert_ts"), "accountid", "status", "sub_status"
    )
    alerts = (
        contracts.filter(is_non_test_snapshot() & has_loss_reason(rules))
        .groupBy(F.col("id").alias("contract_id"))
        .agg(F.min(alert).alias("first"))
    )
    return _build_upsert_job(
        alerts.select("contract_id", "first.*"), "contract_id", output
    )


def _build_upsert_job(updates: DataFrame, key: str, output: str) -> StreamJob:
    target = StoredTable(updates.sparkSession, output, key=key)

    def merge_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(incoming, key, "left_anti").unionByName(incoming)

    def upsert(batch: DataFrame, step: str) -> None:
        # Materialize the batch: it is read several times, and each read runs the stateful aggregate.
        target.merge(materialize(batch), merge_by_key, step)

    return StreamJob(updates, target, upsert, output_mode="update")
