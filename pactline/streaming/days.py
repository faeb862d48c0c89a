"""Streams with results grouped by snapshot day. Each micro-batch updates the affected days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactline.functions.accounts import is_partner
from pactline.functions.columns import alias_columns
from pactline.functions.contracts import is_won_new_business
from pactline.functions.text import label_blank
from pactline.jobs.landing import with_landed_history
from pactline.jobs.updates import update_daily_history
from pactline.operators.multisets import union_by_name
from pactline.operators.packed import flag_by_day, pack_days, unpack_for_write
from pactline.operators.sieve import Sieve
from pactline.plans.daily.history import HISTORY_DAY
from pactline.plans.daily.partners import filter_to_partner_days
from pactline.plans.daily.pending import is_pending_order, get_pending_snapshots
from pactline.rules import DEFAULT_RULES, Rules
from pactline.sources.crm import (
    Crm,
    Source,
    days_stale,
    on_days,
    open_crm,
    snapshot_days,
)
from pactline.sources.schemas import (
    ACCOUNT_HISTORY,
    CONTRACT_HISTORY,
    LOAD_TS,
    OPPORTUNITY_HISTORY,
    ORDER_HISTORY,
)
from pactline.sources.stored import StoredTable
from pactline.streaming.contracts import ContractIngestStore
from pactline.streaming.job import IngestStore, StreamJob, merge_streams, split_streams


def stream_daily_history(
    contracts: DataFrame,
    orders: DataFrame,
    source: Source,
    output: str,
    rules: Rules = DEFAULT_RULES,
    landing: str | None = None,
) -> StreamJob:
    """Publish the daily contract history as contract and order snapshots arrive.

    A late snapshot can replace a published contract. All other tables come from ``source`` or,
    for histories, ``landing``. They are reopened for each batch and must already contain that day's
    accounts, deals and users. For tables partitioned by day, only the relevant partitions are read.
    """
    streams = {
        CONTRACT_HISTORY: contracts,
        ORDER_HISTORY: orders.filter(is_pending_order(rules)),
    }
    history = StoredTable(contracts.sparkSession, output, HISTORY_DAY)
    ingest_store = IngestStore(history)
    contract_store = ContractIngestStore(history)
    is_contract = F.col("table_name") == CONTRACT_HISTORY.name

    def update_history(batch: DataFrame, step: str) -> None:
        days = ingest_store.add(batch.filter(~is_contract), step)
        days |= contract_store.add(batch.filter(is_contract), step)
        ingested = split_streams(ingest_store.read(), streams)
        # Streams started before contract packing was added still have contracts in ingest_store.
        ingested[CONTRACT_HISTORY] = union_by_name(
            [ingested[CONTRACT_HISTORY], contract_store.read(days)]
        )
        static_crm = with_landed_history(open_crm(history.spark, source), landing)
        update_daily_history(
            static_crm.with_tables(ingested), days, output, step, rules
        )

    return StreamJob(merge_streams(streams), history, update_history)


def stream_pending_orders(
    orders: DataFrame,
    deals: DataFrame,
    accounts: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Join order, deal and account snapshots by day and write the pending orders.

    Matching rows may arrive in any order. Only rows eligible for the join are stored.
    """
    key_columns = ["id", "snapshot_day"]
    streams = {
        ORDER_HISTORY: orders.filter(is_pending_order(rules)).select(
            *key_columns, "accountid", "opportunityid", "status", "effectivedate"
        ),
        OPPORTUNITY_HISTORY: deals.filter(is_won_new_business(rules)).select(
            *key_columns, "type", "stagename", "closedate"
        ),
        ACCOUNT_HISTORY: accounts.filter(is_partner(rules)).select(
            *key_columns, "partner_type"
        ),
    }
    target = StoredTable(orders.sparkSession, output, "snapshot_day")
    ingest_store = IngestStore(target)

    def update_pending_orders(batch: DataFrame, step: str) -> None:
        days = ingest_store.add(batch.distinct(), step)
        crm = Crm.from_tables(
            target.spark, split_streams(ingest_store.read(days), streams)
        )
        matches = filter_to_partner_days(
            get_pending_snapshots(crm, rules), crm, rules
        ).select(
            "snapshot_day",
            *alias_columns(orderid="id"),
            "accountid",
            "opportunityid",
            "effective_date",
        )
        target.replace_days(matches.distinct(), days, step)

    return StreamJob(merge_streams(streams), target, update_pending_orders)


def stream_snapshot_dedup(contracts: DataFrame, output: str) -> StreamJob:
    """Deduplicate contract snapshots, regardless of how often or how late they are redelivered.

    Duplicates match on all text columns, snapshot day and load day; the time of day is ignored.
    Rows are compared in packed form, with stored rows Bloom-filtered by contract ID and day.
    """
    snapshots = contracts.select(*CONTRACT_HISTORY.texts, "snapshot_day", "load_day")
    target = StoredTable(contracts.sparkSession, output, "snapshot_day", laid_out=True)

    def pack_snapshots(df: DataFrame) -> DataFrame:
        day = F.col("snapshot_day")
        day_or_epoch = F.coalesce(day, F.lit(date(1970, 1, 1)))
        dated = df.withColumns(
            {"is_dated": day.isNotNull(), "snapshot_day": day_or_epoch}
        )
        return pack_days(dated.withColumn("days_stale", days_stale()).drop("load_day"))

    def append_new_snapshots(batch: DataFrame, step: str) -> None:
        new_rows = pack_snapshots(batch)
        if target.exists() and (days := snapshot_days(batch) & target.days()):
            bloom_filter = Sieve.of(on_days(batch, days).select("id", "snapshot_day"))
            existing_rows = pack_snapshots(bloom_filter.passing(target.read(days)))
            new_rows = flag_by_day(new_rows, existing_rows, "is_seen").filter(
                ~F.col("is_seen")
            )
        day_columns = alias_columns(
            snapshot_day=F.when(F.col("is_dated"), F.col("snapshot_day")),
            load_day=F.date_sub("snapshot_day", "days_stale"),
        )
        target.append(
            unpack_for_write(new_rows).select(*CONTRACT_HISTORY.texts, *day_columns),
            step,
        )

    return StreamJob(snapshots, target, append_new_snapshots)


def stream_contract_status_counts(contracts: DataFrame, output: str) -> StreamJob:
    """Maintain exact counts of snapshots and distinct contracts per snapshot day and status."""
    snapshots = contracts.select(
        "id",
        "snapshot_day",
        LOAD_TS,
        *alias_columns(status=label_blank("status"), stale=days_stale() > 0),
    )
    target = StoredTable(contracts.sparkSession, output)
    ingest_store = IngestStore(target)

    def update_counts(batch: DataFrame, step: str) -> None:
        days = ingest_store.add(batch, step)
        aggregations = alias_columns(
            row_count=F.count("*"),
            contract_count=F.count_distinct("id"),
            stale_rows=F.count_if("stale"),
            latest_load=F.max(LOAD_TS),
        )
        counts = (
            ingest_store.read(days).groupBy("snapshot_day", "status").agg(*aggregations)
        )
        if target.exists():
            counts = counts.unionByName(
                target.read().filter(~F.col("snapshot_day").isin(sorted(days)))
            )
        target.replace(counts, step)

    return StreamJob(snapshots, target, update_counts)
