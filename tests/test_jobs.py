"""Tests for job outputs, idempotency and recovery from interrupted runs."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pactline import Crm, Rules, jobs, plans
from pactline.jobs.landing import landed_table, review_table, with_landed_history
from pactline.jobs.updates import (
    update_daily_history,
    update_latest_contracts,
    update_net_new_report,
)
from pactline.sources import schemas
from pactline.sources.checks import SourceError
from pactline.sources.crm import snapshot_days
from pactline.sources.stored import StoredTable
from tests.support.compare import (
    assert_matches_definition,
    assert_rows,
    to_multiset,
    connect_duckdb,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    account,
    account_snapshot,
    contract,
    contract_snapshot,
    write_tables,
)


def test_republishing_overwrites_view_and_table(spark, messy, tmp_path):
    jobs.publish_net_new_report(
        spark, messy, Rules(billing_types=("Trial",)), str(tmp_path)
    )
    jobs.publish_net_new_report(spark, messy, output=str(tmp_path))
    name = "net_new_churn_report"
    assert_matches_definition(spark.table(name), name, messy)
    assert_matches_definition(StoredTable(spark, str(tmp_path)).read(), name, messy)


def test_daily_history_is_partitioned_by_date(spark, messy, tmp_path):
    df = jobs.publish_daily_history(spark, messy, output=str(tmp_path))
    days = {
        row[0] for row in assert_matches_definition(df, "daily_contract_history", messy)
    }
    partition_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {f"cds_insert_date={day}" for day in days}


def test_rerun_overwrites_account_versions(spark, messy, tmp_path):
    for _ in range(2):
        df = jobs.publish_account_versions(spark, messy, str(tmp_path))
    assert_matches_definition(df, "account_versions", messy)


def test_export_is_globally_sorted_after_rerun(spark, messy, tmp_path):
    for _ in range(2):
        jobs.daily_history_sorted_export(spark, messy, output=str(tmp_path / "export"))
    exported = spark.read.parquet(str(tmp_path / "export"))
    assert_matches_definition(exported, "daily_history_sorted_export", messy)
    files = sorted((tmp_path / "export").rglob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == sorted(positions)


def test_nightly_run_writes_nothing_when_source_is_missing(spark, tmp_path):
    with pytest.raises(SourceError, match="manual_overrides cannot be read"):
        jobs.nightly_run(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_interrupted_nightly_run_preserves_committed_reports_and_resumes(
    spark, tmp_path
):
    def write_sources(*ids: str) -> str:
        tables = {
            schemas.ACCOUNTS: [account(id) for id in ids],
            schemas.CONTRACTS: [contract(id, 1) for id in ids],
            schemas.ACCOUNT_HISTORY: [account_snapshot(id, "2021-03-01") for id in ids],
            schemas.CONTRACT_HISTORY: [
                contract_snapshot(id, 1, "2021-03-01") for id in ids
            ],
        }
        return write_tables(tmp_path / "source", tables)

    output = str(tmp_path / "out")
    net_new = StoredTable(spark, f"{output}/net_new_churn_report")
    daily = StoredTable(spark, f"{output}/daily_contract_history")
    empty_run_summary = jobs.nightly_run(spark, write_sources(), output=output)
    assert to_multiset(empty_run_summary.drop("output_name")) == to_multiset(
        [(0, 0, 0, None, None)] * 2
    )

    source = write_sources("a", "b")
    with stopped_at_commit(daily.path):
        jobs.nightly_run(spark, source, output=output)
    committed_dirs = net_new.folders()
    assert (net_new.read().count(), daily.read().count()) == (2, 0)

    summary = to_multiset(jobs.nightly_run(spark, source, output=output))
    assert {row[1:4] for row in summary} == {(2, 2, 0)}
    assert to_multiset(jobs.nightly_run(spark, source, output=output)) == summary
    assert net_new.folders() == committed_dirs
    assert len(daily.steps()) == 2


def test_conflicting_keys_are_stored_for_review(spark, tmp_path):
    history = [
        account_snapshot("later", "2021-03-01 04:00"),
        account_snapshot("later", "2021-03-01 05:00"),
        account_snapshot("changed", "2021-03-01", geo=""),
        account_snapshot("changed", "2021-03-01", geo=None),
    ]
    source = write_tables(tmp_path / "source", {schemas.ACCOUNT_HISTORY: history})
    summary = jobs.validate_source_keys(spark, source, str(tmp_path / "out"))
    assert to_multiset(summary.select("verdict")) == {("clean",): 9, ("conflicts",): 1}
    conflicts = StoredTable(spark, str(tmp_path / "out")).read()
    assert to_multiset(conflicts.select("id", "snapshot_day")) == to_multiset(
        [("changed", date(2021, 3, 1))]
    )


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    # Synthetic malformed dates.
    malformed = [
        contract_snapshot("a", 1, day, startdate="TBD", enddate="2021-02-30")
        for day in ("2021-03-01", "2021-03-02")
    ]
    corrected = [contract_snapshot("a", 1, "2021-03-02")] * 2
    landing_dir = str(tmp_path / "landing")
    for name, rows in {"first": malformed, "second": corrected}.items():
        source = write_tables(tmp_path / name, {schemas.CONTRACT_HISTORY: rows})
        counts = jobs.land_snapshots(spark, source, landing_dir)

    assert to_multiset(counts) == to_multiset(
        [("sf_contract_cds_history", date(2021, 3, 2), 2, 0)]
    )
    assert (
        landed_table(spark, landing_dir, schemas.CONTRACT_HISTORY).read().count() == 3
    )
    [flagged_row] = review_table(spark, landing_dir).read().collect()
    assert flagged_row.snapshot_day == date(2021, 3, 1)
    assert flagged_row.unreadable_columns == ["startdate", "enddate"]
    assert json.loads(flagged_row.row)["startdate"] == "TBD"


def test_reports_run_on_landed_history(spark, messy, tmp_path):
    jobs.land_snapshots(spark, messy, str(tmp_path))
    landed = with_landed_history(Crm.from_folder(spark, messy), str(tmp_path))
    df = plans.month_end_contract_history(spark, landed)
    assert_matches_definition(df, "month_end_contract_history", messy)


def test_approx_distinct_partners_is_accurate_across_overlapping_batches(
    spark, large_sample, tmp_path
):
    crm = Crm.from_folder(spark, large_sample)
    days = sorted(snapshot_days(crm.contract_history))
    for batch_days in (days[:100], days[80:]):
        df = jobs.approx_distinct_partners(
            spark, crm.on_days(batch_days), output=str(tmp_path)
        )
    exact_result = connect_duckdb(large_sample).sql("""
        SELECT
            CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END,
            coalesce(day, month, min(cds_history_insert_ts))::DATE,
            count(DISTINCT accountid)
        FROM (
            SELECT *, cds_history_insert_ts::DATE AS day, date_trunc('month', day) AS month
            FROM sf_contract_cds_history
            WHERE status = 'Activated' AND test_account = 'false' AND accountid <> ''
        )
        GROUP BY GROUPING SETS (day, month, ())
        """)
    exact_counts = {
        (grain, start): count for grain, start, count in exact_result.fetchall()
    }
    estimates = {(grain, start): count for grain, start, count in df.collect()}
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_daily_history_is_correct_after_each_incremental_update(spark, messy, tmp_path):
    crm = Crm.from_folder(spark, messy)
    output = str(tmp_path)
    late_days = {date(2021, 3, 18)}
    on_time_days = snapshot_days(crm.contract_history) - late_days
    table = update_daily_history(
        crm.on_days(on_time_days), on_time_days, output, "on-time"
    )
    folders = set(table.folders())
    before = to_multiset(table.read())
    assert before == to_multiset(
        plans.daily_contract_history(spark, crm.on_days(on_time_days))
    )

    with stopped_at_commit(output):
        update_daily_history(crm, late_days, output, "late")
    assert set(table.folders()) == folders
    for _ in range(2):
        update_daily_history(crm, late_days, output, "late")
    after = assert_matches_definition(table.read(), "daily_contract_history", messy)
    assert {row[0] for row in before - after} == {date(2021, 3, 17)}
    assert [folder[-10:] for folder in folders - set(table.folders())] == ["2021-03-17"]
    assert table.steps() == ["on-time", "late"]


def test_new_records_are_merged_into_net_new_report(spark, messy, tmp_path):
    crm = Crm.from_folder(spark, messy)
    output = str(tmp_path)
    is_new = F.col("id").isin("C1", "C2", "C3") | F.col("id").like("O%0")
    initial_tables = {
        table: crm[table].filter(~is_new)
        for table in (schemas.CONTRACTS, schemas.ORDERS)
    }
    before = to_multiset(
        jobs.publish_net_new_report(
            spark, crm.with_tables(initial_tables), output=output
        )
    )
    new_records = crm.contracts.filter(is_new), crm.orders.filter(is_new)
    with stopped_at_commit(output, committed=True):
        update_net_new_report(crm, *new_records, output, "new")
    table = update_net_new_report(crm, *new_records, output, "new")
    assert (
        assert_matches_definition(table.read(), "net_new_churn_report", messy) != before
    )


def test_upsert_keeps_latest_contract_row_across_out_of_order_batches(
    spark, messy, tmp_path
):
    history = Crm.from_folder(spark, messy).contract_history
    for batch_id, months in enumerate([(3, 4), (5,), (1, 2, 3)]):
        batch = history.filter(F.month("snapshot_day").isin(*months))
        table = update_latest_contracts(batch, str(tmp_path), f"delivery-{batch_id}")
    assert_matches_definition(table.read(), "latest_contracts", messy)


def test_single_account_update_rewrites_only_its_bucket(spark, crm_of, tmp_path):
    ids = [f"a{n}" for n in range(40)]
    accounts = [account(id) for id in ids]
    contracts = [contract(id, 1) for id in ids]
    output = str(tmp_path)
    initial_source = crm_of(accounts=accounts, contracts=contracts)
    jobs.publish_net_new_report(spark, initial_source, output=output)
    before = set(StoredTable(spark, output).folders())
    contracts.append(contract("a7", 2))
    crm = Crm.from_folder(spark, crm_of(accounts=accounts, contracts=contracts))
    new_contracts = crm.contracts.filter("id = 'a7/2'")
    table = update_net_new_report(crm, new_contracts, crm.orders, output, "one")
    assert table.read().count() == 41
    assert len(before) > 10 and len(before - set(table.folders())) == 1


def test_repair_deduplicates_and_forward_fills_only_short_gaps(spark, crm_of, tmp_path):
    crm = crm_of(
        account_history=[
            account_snapshot("a", "2021-03-01 04:00", "2021-02-28 23:00", geo="NA"),
            account_snapshot("a", "2021-03-01 04:00", geo="APAC"),
            account_snapshot("a", "2021-03-03"),
            account_snapshot("a", "2021-03-06"),
        ],
        contract_history=[
            contract_snapshot("a", 1, f"2021-03-0{day}") for day in (1, 1, 2)
        ],
    )
    output = str(tmp_path / "repaired")
    rules = Rules(max_gap_days=1)
    assert_rows(
        jobs.repair_snapshots(spark, crm, rules, output),
        """
        sf_account_cds_history | 2021-03-01 | 2 | 1 | 0 | 1
        sf_account_cds_history | 2021-03-02 | 0 | 1 | 1 | 0
        sf_account_cds_history | 2021-03-03 | 1 | 1 | 0 | 0
        sf_account_cds_history | 2021-03-06 | 1 | 1 | 0 | 0
        sf_contract_cds_history | 2021-03-01 | 2 | 1 | 0 | 1
        sf_contract_cds_history | 2021-03-02 | 1 | 1 | 0 | 0
        daily_contract_history | 2021-03-01 | 2 | 1 | 0 | 1
        daily_contract_history | 2021-03-02 | 0 | 1 | 1 | 0
        """,
    )
    repaired = with_landed_history(Crm.from_folder(spark, crm), output)
    filled = repaired.account_history.filter("snapshot_day = '2021-03-02'")
    filled_values = filled.select("geo", schemas.SNAPSHOT_TS, schemas.LOAD_TS)
    assert_rows(filled_values, "NA | 2021-03-02 04:00:00 | 2021-03-01 23:00:00")
    rerun_counts = jobs.repair_snapshots(spark, repaired, rules, output)
    assert to_multiset(
        rerun_counts.select("rows_after", "rows_added", "rows_removed")
    ) == {(1, 0, 0): 8}
