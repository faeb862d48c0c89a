"""Query plan properties that tests on small datasets would not reveal."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pactline import Crm, Rules, plans, streaming
from pactline.operators.joins import drop_matching, keep_matching, with_group_aggregates
from pactline.operators.ordered import apply_with_skew_handling
from pactline.plans.orders import with_first_orders
from pactline.session import MAX_GROUP_ROWS
from pactline.sources.crm import on_days, open_crm, read_stream, table_path
from pactline.sources.schemas import ALL_TABLES, CONTRACT_HISTORY, ORDER_HISTORY
from pactline.sources.stored import overwrite_table
from tests.support.compare import to_multiset, get_physical_plan
from tests.support.settings import LARGE_SCALE_SETTINGS, session_with
from tests.support.tables import account, account_snapshot, order

_FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "10000"}
_LOW_SKEW_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_aggregates(df, ["key"], last=F.max("id")),
        lambda df: keep_matching(df, df.select("key")),
        lambda df: drop_matching(df, df.filter("id > 500").select("key")),
    ],
    ids=["with_group_aggregates", "keep_matching", "drop_matching"],
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    session = session_with(spark, LARGE_SCALE_SETTINGS | _LOW_SKEW_THRESHOLDS)
    skewed_key = F.when(F.col("id") % 3 != 0, F.col("id").cast("string"))
    joined_df = join(
        session.range(30_000, numPartitions=8).withColumn("key", skewed_key)
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "report",
    [plans.account_versions, plans.contract_status_changes, plans.close_date_slips],
)
def test_timeline_shuffles_history_once(spark, sample, report):
    assert get_physical_plan(report(spark, sample)).count("Exchange") == 1


def test_timeline_pre_aggregates_hot_key_snapshots(spark, crm_of):
    other_snapshots = [account_snapshot(f"a{n}", "2021-03-01") for n in range(600)]
    hot_key_snapshots = [
        account_snapshot(
            "hot", f"2021-03-0{day} 10:{minute:02}", geo=geo and f"{geo}{minute}"
        )
        for day in (1, 2)
        for minute in range(49 + day)
        for geo in (None, "APAC", "NA")
    ]
    folder = crm_of(account_history=[*other_snapshots, *hot_key_snapshots])
    session = session_with(spark, LARGE_SCALE_SETTINGS | _LOW_SKEW_THRESHOLDS)
    skew_df, base_df = (plans.account_versions(s, folder) for s in (session, spark))
    assert "partial_max" in get_physical_plan(
        skew_df
    ) and "partial_max" not in get_physical_plan(base_df)
    assert to_multiset(skew_df) == to_multiset(base_df)
    versions_df = base_df.filter("account_id = 'hot'").select("version_number", "geo")
    assert to_multiset(versions_df) == to_multiset([(1, "NA49"), (2, "NA50")])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    report_df = plans.first_filled_account_type(
        session_with(spark, _FULL_PLAN_SETTINGS), sample
    )
    [scan] = find_table_scans(get_physical_plan(report_df), "sf_account_cds_history")
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "id",
        "msp_type",
        "dynamicusage_tier",
        "cds_history_insert_ts",
    ]
    assert "Not(EqualTo(msp_type,))" in scan.partition("PushedFilters: ")[2]


def test_daily_history_does_not_rescan_contract_or_order_history(spark, sample):
    plan = get_physical_plan(
        plans.daily_contract_history(session_with(spark, _FULL_PLAN_SETTINGS), sample)
    )
    assert not find_table_scans(plan, "sf_order_cds_history")
    assert not find_table_scans(plan, "sf_contract_cds_history")
    assert len(find_table_scans(plan, "sf_account_cds_history")) == 1


def test_on_days_prunes_date_partitions(spark, messy, tmp_path):
    history_df = Crm.from_folder(spark, messy).user_history
    partitioned_df = overwrite_table(history_df, str(tmp_path), "snapshot_day")
    for file in tmp_path.glob("data/*/snapshot_day=2021-0[1245]*/*.parquet"):
        file.write_bytes(b"deliberately corrupted by the test")
    march_days = [date(2021, 3, day) for day in (1, 17, 18)]
    assert (
        on_days(partitioned_df, march_days).count()
        == on_days(history_df, march_days).count()
        > 0
    )


@pytest.mark.parametrize("count", [0, 1000])
def test_on_days_accepts_any_number_of_non_contiguous_dates(spark, count):
    start_date = date(2010, 1, 1)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    dates_df = spark.range(3000).select(day.alias("snapshot_day"))
    assert (
        on_days(dates_df, [start_date + timedelta(2 * n) for n in range(count)]).count()
        == count
    )


def largest_shuffle_share(node) -> float:
    """Return the largest fraction of any shuffle's bytes in one partition, discounting small shuffles."""
    share = 0
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec":
        partition_sizes = list(node.mapStats().get().bytesByPartitionId())
        share = max(partition_sizes) / max(sum(partition_sizes), 100_000)
    children = [node.children().apply(n) for n in range(node.children().size())]
    subplans = [node.plan()] if node_type.endswith("QueryStageExec") else children
    return max([share, *map(largest_shuffle_share, subplans)])


def test_first_orders_with_empty_contract_id_do_not_skew_shuffle(spark, crm_of):
    ids = [str(n) for n in range(30_000)]
    orders = [
        order(id, id, type="New", contract_id=id if int(id) % 3 else "") for id in ids
    ]
    session = session_with(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "16"}
    )
    crm = Crm.from_folder(
        session, crm_of(accounts=list(map(account, ids)), orders=orders)
    )
    contracts_df = session.createDataFrame(
        [("1",), ("3",), ("",)], "contract_id string"
    )
    joined_df = with_first_orders(contracts_df, crm, Rules())
    row_counts = to_multiset(row[:1] for row in joined_df.collect())
    assert row_counts == {("1",): 1, ("3",): 1, ("",): 10_000}
    assert (
        largest_shuffle_share(
            joined_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 0.12
    )


def test_skew_handling_applies_only_to_oversized_groups(spark):
    session = session_with(spark, {MAX_GROUP_ROWS: "2"})
    input_df = session.createDataFrame([(None,)] * 3 + [("a",)] * 2, "key string")
    flagged_df = apply_with_skew_handling(
        input_df, ["key"], lambda df, sliced: df.withColumn("s", F.lit(sliced))
    )
    assert to_multiset(flagged_df) == {(None, True): 3, ("a", False): 2}


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_micro_batch_prunes_source_date_partitions(spark, messy, tmp_path, in_catalog):
    crm = Crm.from_folder(spark, messy)
    day = date(2021, 3, 31)
    source = str(tmp_path / "source")
    input_dir = str(tmp_path / "inbox")
    for table in ALL_TABLES:
        writer = crm[table].drop("load_day").write
        writer.parquet(
            table_path(source, table), partitionBy=["snapshot_day"] * table.is_history
        )
    if in_catalog:
        spark.sql("CREATE DATABASE by_day")
        for table in ALL_TABLES:
            spark.catalog.createTable(
                f"by_day.{table.name}", table_path(source, table), "parquet"
            )
            if table.is_history:
                spark.catalog.recoverPartitions(f"by_day.{table.name}")
        source = "catalog:by_day"
    for file in tmp_path.glob("source/*/snapshot_day=*/*.parquet"):
        if str(day) not in file.parent.name:
            file.write_bytes(b"deliberately corrupted by the test")
    users_df = open_crm(spark, source).on_days([day]).user_history
    assert "PartitionFilters: [isnotnull(snapshot_day" in get_physical_plan(users_df)

    streams = []
    for table in (CONTRACT_HISTORY, ORDER_HISTORY):
        on_days(crm[table], [day]).select(table.columns).write.parquet(
            table_path(input_dir, table)
        )
        streams.append(read_stream(spark, input_dir, table))
    published = to_multiset(
        streaming.stream_daily_history(*streams, source, f"{tmp_path}/out").catch_up()
    )
    assert published and published == to_multiset(
        plans.daily_contract_history(spark, crm.on_days([day]))
    )
