"""Check that jobs avoid shuffling every snapshot of a slowly changing history table."""

import shutil
from datetime import date, timedelta
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pactline import Crm, jobs, plans, streaming
from pactline.jobs.nightly import publish_to_catalog
from pactline.jobs.updates import update_daily_history, update_latest_contracts
from pactline.operators import sieve, snapshots
from pactline.operators.packed import (
    summarize_snapshot_days,
    find_snapshot_gaps,
    find_duplicate_candidates,
)
from pactline.sources import schemas
from pactline.sources.crm import read_stream, table_path
from tests.support.compare import assert_matches_definition, to_multiset
from tests.support.movement import measure_shuffle_bytes
from tests.support.settings import session_with
from tests.support.tables import (
    account_snapshot,
    contract,
    contract_snapshot,
    deal,
    order,
    snapshot,
    write_tables,
)

DAYS = [date(2021, 3, 10) + timedelta(n) for n in range(40)]
RECORD_COUNT = 2_100
SNAPSHOT_COUNT = len(DAYS) * RECORD_COUNT
# Lower bound for shuffling a full history table: each row has 256 incompressible characters.
HISTORY_BYTES = SNAPSHOT_COUNT * 256


@pytest.fixture(scope="module")
def steady(tmp_path_factory) -> str:
    """Write static synthetic partners with a duplicate row, a missing row and a pending order."""
    payloads = {
        f"a{n}": "".join(
            sha256(f"{n} {part}".encode()).hexdigest() for part in range(4)
        )
        for n in range(RECORD_COUNT)
    }
    records = [
        (id, str(day), payload) for day in DAYS for id, payload in payloads.items()
    ]
    contracts = [
        contract_snapshot(id, 1, day, paymentterms=payload)
        for id, day, payload in records
    ]
    contracts[RECORD_COUNT + 5] = contracts[0]
    won_deal = deal("d", closedate="2021-02-01")
    pending_order = order("o", "a7", opportunityid="d", effectivedate="2021-03-13")
    tables = {
        schemas.CONTRACT_HISTORY: contracts,
        schemas.ACCOUNT_HISTORY: [
            account_snapshot(id, day, name=payload) for id, day, payload in records
        ],
        schemas.OPPORTUNITY_HISTORY: [snapshot(won_deal, str(day)) for day in DAYS],
        schemas.ORDER_HISTORY: [snapshot(pending_order, str(day)) for day in DAYS],
    }
    return write_tables(tmp_path_factory.mktemp("steady"), tables)


@pytest.fixture
def session(spark):
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("words", [2, 1 << 20], ids=["overfull", "roomy"])
def test_bloom_filter_split_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(500).select(F.nullif("id", F.lit(7)).alias("key"))
    keys = df.filter("key is null or key < 40")
    bloom_filter = sieve.Sieve.of(keys)
    matched = to_multiset(bloom_filter.passing(df))
    unmatched = to_multiset(bloom_filter.rest(df))
    assert (
        to_multiset(keys) <= matched
        and unmatched
        and matched + unmatched == to_multiset(df)
    )


def test_snapshot_summary_detects_duplicates_and_gaps_across_blocks(spark):
    def from_epoch_day(epoch_day: int | None) -> date | None:
        return None if epoch_day is None else date(1970, 1, 1) + timedelta(epoch_day)

    epoch_days_by_id = {
        "a": [1, 1, 3, 62, 65, 300],
        "b": [63, 63, 63, 64],
        "c": [None, None, -2, 0],
    }
    rows = [
        (id, from_epoch_day(n)) for id, days in epoch_days_by_id.items() for n in days
    ]
    summary = summarize_snapshot_days(
        spark.createDataFrame(rows, "id string, snapshot_day date")
    )
    assert to_multiset(find_duplicate_candidates(summary)) == to_multiset(
        [("a", from_epoch_day(1)), ("b", from_epoch_day(63)), ("c", None)]
    )
    gaps = [("a", 1, 1), ("a", 3, 58), ("a", 62, 2), ("a", 65, 234), ("c", -2, 1)]
    assert to_multiset(find_snapshot_gaps(summary)) == to_multiset(
        (id, from_epoch_day(n), gap) for id, n, gap in gaps
    )


def test_repair_does_not_shuffle_valid_snapshots(session, steady):
    counts, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.repair_snapshots(session, steady)
    )
    changed = counts.filter("rows_added + rows_removed > 0").drop(
        "rows_before", "rows_after"
    )
    tables = ("sf_contract_cds_history", "daily_contract_history")
    daily_changes = [(DAYS[0], 0, 1), (DAYS[1], 1, 0)]
    assert to_multiset(changed) == to_multiset(
        [
            (tables[0], *daily_changes[0]),
            *((name, *daily_changes[1]) for name in tables),
        ]
    )
    assert counts.filter(
        "rows_before + rows_added - rows_removed != rows_after"
    ).isEmpty()
    assert shuffle_bytes < 1.5 * HISTORY_BYTES


def make_stream(
    spark, folder: str, table: schemas.Table, stream_dir: Path, deliveries: int = 1
):
    table_dir = Path(table_path(str(stream_dir), table))
    table_dir.mkdir()
    for batch_id in range(deliveries):
        shutil.copy(table_path(folder, table), table_dir / f"{batch_id}.parquet")
    return read_stream(spark, str(stream_dir), table, 1)


def run_history_stream(spark, folder: str, stream_dir: Path):
    tables = (schemas.CONTRACT_HISTORY, schemas.ORDER_HISTORY)
    streams = [make_stream(spark, folder, table, stream_dir) for table in tables]
    return streaming.stream_daily_history(
        *streams, folder, f"{stream_dir}/out"
    ).catch_up()


def test_streaming_history_shuffles_versions_instead_of_daily_rows(
    session, steady, tmp_path
):
    history, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: run_history_stream(session, steady, tmp_path)
    )
    assert history.count() == SNAPSHOT_COUNT + 2
    assert shuffle_bytes < HISTORY_BYTES / 2


def test_streaming_grace_period_ends_exactly_at_midnight(spark, crm_of, tmp_path):
    load_times = {
        "a": "2021-03-10 00:00:00",
        "b": "2021-03-10 00:00:00.000001",
        "c": "2021-03-09 23:00",
    }
    expired_fields = {"status": "Expired", "enddate": "2021-01-10"}
    folder = crm_of(
        account_history=[account_snapshot(id, "2021-03-10") for id in load_times],
        contract_history=[
            contract_snapshot(id, 1, "2021-03-10 04:00", ts, **expired_fields)
            for id, ts in load_times.items()
        ],
    )
    history = run_history_stream(spark, folder, tmp_path)
    actual = assert_matches_definition(history, "daily_contract_history", folder)
    assert sorted(row[1] for row in actual) == ["a/1", "c/1"]


def test_catalog_publish_does_not_shuffle_daily_rows(session, steady, tmp_path):
    session.sql(f"CREATE DATABASE steady LOCATION '{tmp_path}'")
    counts, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: publish_to_catalog(session, steady, "steady")
    )
    assert counts.agg(F.sum("row_count")).first()[0] == SNAPSHOT_COUNT + 2
    assert shuffle_bytes < HISTORY_BYTES / 2


def test_validation_shuffles_only_rows_with_duplicate_keys(session, steady):
    actual, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: to_multiset(jobs.validate_source_keys(session, steady))
    )
    assert (
        "sf_contract_cds_history",
        SNAPSHOT_COUNT,
        SNAPSHOT_COUNT - 1,
        1,
        1,
        0,
        "repeats",
    ) in actual
    assert shuffle_bytes < HISTORY_BYTES / 10


def test_sorted_export_shuffles_rows_once(session, steady):
    crm = Crm.from_folder(session, steady)
    crm = crm.with_tables({schemas.ORDER_HISTORY: crm.order_history.limit(0)})
    df, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.daily_history_sorted_export(session, crm)
    )
    assert df.agg(F.count("*"), F.max("sort_position")).first() == (
        SNAPSHOT_COUNT - 1,
        SNAPSHOT_COUNT - RECORD_COUNT,
    )
    assert shuffle_bytes < 0.8 * HISTORY_BYTES


@pytest.fixture
def sorted_rows(monkeypatch) -> list[int]:
    """Record the input row count of each call to `greatest_row`, which sorts its input."""
    counts, greatest_row = [], snapshots.greatest_row

    def greatest_row_spy(df, *args):
        counts.append(df.count())
        return greatest_row(df, *args)

    monkeypatch.setattr(snapshots, "greatest_row", greatest_row_spy)
    return counts


def test_upsert_sorts_only_latest_snapshots(spark, steady, sorted_rows, tmp_path):
    history = Crm.from_folder(spark, steady).contract_history
    latest = update_latest_contracts(history, str(tmp_path), "all").read()
    assert to_multiset(latest.select(F.to_date(schemas.SNAPSHOT_TS))) == {
        (DAYS[-1],): RECORD_COUNT
    }
    assert max(sorted_rows) < 2 * RECORD_COUNT


def test_pending_orders_shuffle_only_matching_accounts(session, steady):
    actual, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: to_multiset(plans.pending_orders_daily(session, steady))
    )
    assert sorted(row[:2] for row in actual.elements()) == [
        (day, "a7") for day in DAYS[:3]
    ]
    assert shuffle_bytes < HISTORY_BYTES / 10


def test_incremental_update_does_not_shuffle_daily_rows(session, steady, tmp_path):
    crm = Crm.from_folder(session, steady)
    output = str(tmp_path)
    history, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: update_daily_history(crm, DAYS, output, "all")
    )
    assert history.read().count() == SNAPSHOT_COUNT + 2
    assert shuffle_bytes < HISTORY_BYTES / 2


def test_duplicate_batch_is_dropped_without_shuffling_daily_rows(
    session, steady, tmp_path
):
    stream = make_stream(
        session, steady, schemas.CONTRACT_HISTORY, tmp_path, deliveries=2
    )
    job = streaming.stream_snapshot_dedup(stream, f"{tmp_path}/out")
    deduplicated, shuffle_bytes = measure_shuffle_bytes(session, job.catch_up)
    assert deduplicated.count() == SNAPSHOT_COUNT - 1
    assert shuffle_bytes < HISTORY_BYTES


def test_daily_history_publish_writes_few_files_without_shuffling_daily_rows(
    session, steady
):
    history, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.publish_daily_history(session, steady)
    )
    assert history.count() == SNAPSHOT_COUNT + 2
    assert len(history.inputFiles()) <= 3 * len(DAYS)
    assert shuffle_bytes < HISTORY_BYTES / 2


def test_nightly_run_does_not_shuffle_full_history(session, steady):
    summary, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.nightly_run(session, steady)
    )
    assert (
        "daily_contract_history",
        SNAPSHOT_COUNT + 2,
        RECORD_COUNT,
        3,
        DAYS[0],
        DAYS[-1],
    ) in to_multiset(summary)
    assert shuffle_bytes < HISTORY_BYTES / 2


def test_additional_restatement_months_do_not_reshuffle_snapshots(session, crm_of):
    payloads = [
        "".join(sha256(bytes([n, k])).hexdigest() for k in range(200))
        for n in range(100)
    ]
    rows = [
        contract_snapshot("a", n, "2021-01-31", paymentterms=p)
        for n, p in enumerate(payloads)
    ]

    def measure_shuffle_until(last_day: str) -> int:
        folder = crm_of(
            contracts=[contract("a", 0)],
            contract_history=[*rows, contract_snapshot("a", 0, last_day)],
        )
        return measure_shuffle_bytes(
            session, lambda: plans.net_new_restatements(session, folder)
        )[1]

    assert measure_shuffle_until("2021-02-28") < 1.2 * measure_shuffle_until(
        "2021-02-01"
    )


def test_full_loads_are_landed_without_shuffle(session, steady):
    session.conf.set("spark.sql.files.maxPartitionBytes", "77m")
    counts, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.land_snapshots(session, steady)
    )
    assert counts.agg(F.sum("landed_rows")).first()[0] == 2 * (
        SNAPSHOT_COUNT + len(DAYS)
    )
    assert shuffle_bytes < HISTORY_BYTES / 10
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "77m"


def test_drift_check_sorts_only_latest_snapshots(spark, steady, sorted_rows):
    findings = plans.contract_history_drift(spark, steady).select("finding")
    assert to_multiset(findings) == {("only_history",): RECORD_COUNT}
    assert max(sorted_rows) < 2 * RECORD_COUNT
