"""Check that daily history shuffle volume stays low when tables are too large to broadcast."""

from datetime import date, timedelta
from hashlib import sha256
from pathlib import Path

import pytest

from pactline import Crm, jobs, plans
from pactline.jobs.updates import update_daily_history
from pactline.operators.packed import pack_days_with_duplicates, unpack_days
from pactline.session import MAX_GROUP_ROWS
from pactline.sources.crm import table_path
from pactline.sources.schemas import ACCOUNT_HISTORY, ALL_TABLES, CONTRACT_HISTORY
from tests.support.compare import assert_matches_definition, to_multiset
from tests.support.movement import measure_shuffle_bytes
from tests.support.settings import session_with
from tests.support.tables import (
    account_snapshot,
    contract_snapshot,
    deal,
    order,
    snapshot,
    write_file,
)

DAYS = [date(2021, 3, 10) + timedelta(n) for n in range(30)]
TEXT_LENGTH = 6_400
# Synthetic incompressible payloads, so every shuffle of them shows up in the metrics.
TEXTS = {
    f"a{n}": "".join(
        sha256(bytes([n, k])).hexdigest() for k in range(TEXT_LENGTH // 64)
    )
    for n in range(200)
}
TEXT_BYTES = len(TEXTS) * TEXT_LENGTH


@pytest.fixture
def session(spark):
    """Return a session that only broadcasts tables as small as the overrides table."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})


def test_incremental_update_shuffles_contracts_by_account_once(
    session, crm_of, tmp_path
):
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    day = str(DAYS[0])
    folder = crm_of(
        account_history=[account_snapshot(id, day) for id in TEXTS],
        contract_history=[
            contract_snapshot(id, 1, day, paymentterms=t) for id, t in TEXTS.items()
        ],
    )
    crm = Crm.from_folder(session, folder)
    output = str(tmp_path)
    history, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: update_daily_history(crm, DAYS, output, "all")
    )
    assert history.read().count() == len(TEXTS)
    assert shuffle_bytes < 4.5 * TEXT_BYTES


@pytest.mark.parametrize(
    "most_rows", ["2", "1000"], ids=["some_oversized", "none_oversized"]
)
def test_conflicting_snapshots_share_latest_end_date(spark, crm_of, most_rows):
    day = str(DAYS[0])
    early_end = {"enddate": "2021-06-01"}
    late_end = {"enddate": "2021-09-01"}
    folder = crm_of(
        account_history=[account_snapshot(id, day) for id in "abcde"],
        contract_history=[
            *(contract_snapshot(id, 1, day, **late_end) for id in "acd"),
            *(contract_snapshot(id, 2, day, **early_end) for id in "acd"),
            contract_snapshot("b", 2, day, id="a/2", **early_end),
            contract_snapshot("c", 2, day, status="Draft", **early_end),
            *(contract_snapshot("e", n, day, name="No. 00000007") for n in (1, 2)),
        ],
    )
    df = plans.daily_contract_history(
        session_with(spark, {MAX_GROUP_ROWS: most_rows}), folder
    )
    actual = assert_matches_definition(df, "daily_contract_history", folder)
    assert sorted(row[1] for row in actual) == [
        "a/2",
        "a/2",
        "c/2",
        "d/1",
        "e/1",
        "e/2",
    ]


def test_pending_orders_are_published_without_shuffling_daily_rows(session, crm_of):
    won_deal = deal("d", closedate="2021-02-01")
    pending_fields = {"opportunityid": "d", "effectivedate": "2021-06-01"}
    snapshot_keys = [(id, str(day)) for day in DAYS for id in TEXTS]
    folder = crm_of(
        account_history=[
            account_snapshot(id, day, name=TEXTS[id]) for id, day in snapshot_keys
        ],
        opportunity_history=[snapshot(won_deal, str(day)) for day in [*DAYS, DAYS[3]]],
        order_history=[
            snapshot(order(id, id, **pending_fields), day) for id, day in snapshot_keys
        ],
    )
    history, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.publish_daily_history(session, folder)
    )
    assert history.count() == len(snapshot_keys) + len(TEXTS)
    assert shuffle_bytes < len(DAYS) * TEXT_BYTES / 2


def test_pack_unpack_round_trip_preserves_duplicates(spark):
    epoch_days_by_id = {"a": [-1, 0, 15, 15, 16, 63, 63, 63, 64], None: [5, 5]}
    rows = [
        (id, date(1970, 1, 1) + timedelta(n))
        for id, days in epoch_days_by_id.items()
        for n in days
    ]
    snapshots = spark.createDataFrame(
        [*rows, ("a", None)], "id string, snapshot_day date"
    )
    assert to_multiset(
        unpack_days(pack_days_with_duplicates(snapshots))
    ) == to_multiset(rows)


def test_nightly_run_shuffle_stays_bounded_with_many_file_splits(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(session.sparkContext), "defaultParallelism", 4)
    session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    days = [str(DAYS[0] + timedelta(n)) for n in range(100)]
    ids = list(TEXTS.values())[:20]
    row_factories = {
        ACCOUNT_HISTORY: account_snapshot,
        CONTRACT_HISTORY: lambda id, day: contract_snapshot(id, 1, day, id=id[:18]),
    }
    for table in ALL_TABLES:
        for day in days if table in row_factories else days[:1]:
            rows = [
                row_factories[table](id, day) for id in ids if table in row_factories
            ]
            write_file(
                Path(table_path(str(tmp_path), table), f"{day}.parquet"), table, rows
            )
    summary, shuffle_bytes = measure_shuffle_bytes(
        session, lambda: jobs.nightly_run(session, str(tmp_path))
    )
    counts = to_multiset(summary.select("output_name", "row_count", "account_count"))
    assert ("daily_contract_history", len(days) * len(ids), len(ids)) in counts
    assert shuffle_bytes < len(days) * len(ids) * TEXT_LENGTH
