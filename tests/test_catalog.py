"""Tests for reading sources from one catalog database and publishing reports to another."""

import uuid
from datetime import date

import pytest

from pactline import Rules
from pactline.cli import main
from pactline.jobs.nightly import publish_to_catalog, drop_replaced_tables
from pactline.sources.catalog import publish_table, drop_replaced_versions
from pactline.sources.checks import SourceError
from pactline.sources.crm import table_path
from pactline.sources.schemas import REPORT_TABLES
from pactline.sources.stored import StoredTable
from tests.support.compare import (
    assert_matches_definition,
    to_multiset,
    get_physical_plan,
)
from tests.support.stops import stopped_at_commit

REPORT_NAMES = [
    "net_new_churn_report",
    "daily_contract_history",
    "month_end_contract_history",
]


def create_database(spark) -> str:
    name = f"d{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_other_sessions_read_last_completed_run(spark, messy, tmp_path, capsys):
    source_db = create_database(spark)
    target_db = create_database(spark)
    output = str(tmp_path)
    for table in REPORT_TABLES:
        spark.catalog.createTable(
            f"{source_db}.{table.name}", table_path(messy, table), "parquet"
        )
    initial_rules = Rules(as_of=date(2021, 4, 15), billing_types=("Usage",))
    publish_to_catalog(
        spark, f"catalog:{source_db}", target_db, initial_rules, output, month_ends=True
    )
    reader = spark.newSession()
    initial_results = [
        to_multiset(reader.table(f"{target_db}.{name}")) for name in REPORT_NAMES
    ]

    command = [
        "publish",
        "--source",
        f"catalog:{source_db}",
        "--target",
        target_db,
        "--output",
        output,
    ]
    with stopped_at_commit(f"{output}/month_end_contract_history"):
        main([*command, "--month-ends"])
    assert all(
        REPORT_NAMES[2] in dropped
        for dropped in drop_replaced_tables(spark, target_db, output)
    )
    assert [
        to_multiset(reader.table(f"{target_db}.{name}")) for name in REPORT_NAMES
    ] == initial_results

    assert main([*command, "--month-ends", "--retire"]) == 0
    for name in REPORT_NAMES:
        assert assert_matches_definition(
            reader.table(f"{target_db}.{name}"), name, messy
        )
    assert spark.sql(f"SHOW TABLES IN {target_db}").filter(
        "NOT isTemporary"
    ).count() == 2 * len(REPORT_NAMES)
    assert (
        f"No longer needed: {output}/daily_contract_history" in capsys.readouterr().out
    )
    single_day_df = reader.table(f"{target_db}.{REPORT_NAMES[1]}").filter(
        "cds_insert_date = '2021-03-01'"
    )
    assert "PartitionFilters: [isnotnull(cds_insert_date" in get_physical_plan(
        single_day_df
    )


def test_publishes_nothing_when_source_validation_fails(spark, tmp_path):
    source_db = create_database(spark)
    target_db = create_database(spark)
    spark.sql(f"CREATE TABLE {source_db}.sf_user_cds (id int) USING parquet")
    with pytest.raises(
        SourceError, match="sf_user_cds.id is int.*sf_order_cds cannot be read"
    ):
        publish_to_catalog(
            spark, f"catalog:{source_db}", target_db, output=str(tmp_path)
        )
    assert (
        not spark.sql(f"SHOW TABLES IN {target_db}").filter("NOT isTemporary").collect()
    )
    assert not any(tmp_path.iterdir())


def test_published_table_reflects_partial_and_empty_overwrites(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/it's", "day")
    name = f"{create_database(spark)}.rows"
    day1, day2 = date(2021, 3, 1), date(2021, 3, 2)
    for rows in ([(day1, "old"), (day2, "old")], [(day2, "new")]):
        table.replace_days(spark.createDataFrame(rows, "day date, text string"))
        publish_table(table, name)
    assert to_multiset(spark.newSession().table(name)) == to_multiset(
        [(day1, "old"), (day2, "new")]
    )
    table.replace(table.read().limit(0))
    publish_table(table, name)
    assert len(drop_replaced_versions(table, name)) == 3
    assert (spark.table(name).columns, spark.table(name).count()) == (
        ["day", "text"],
        0,
    )
