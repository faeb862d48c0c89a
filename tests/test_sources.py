"""Tests for CRM reads, schema validation and table storage."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pactline import Crm, plans
from pactline.sources import schemas
from pactline.sources.checks import SourceError, validate_source_schemas
from pactline.sources.files import Folder
from pactline.sources.scratch import CHECKPOINT_DIR, materialize, scratch_scope
from pactline.sources.stored import StoredTable
from tests.support.compare import assert_matches_definition, to_multiset
from tests.support.settings import session_with

MONDAY, TUESDAY, WEDNESDAY = (date(2021, 3, day) for day in (1, 2, 3))


@pytest.fixture
def by_day(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path), "day")
    table.replace(
        day_rows(spark, (MONDAY, ""), (TUESDAY, None), (WEDNESDAY, "情")), "first"
    )
    return table


def day_rows(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, text string")


def test_schema_validation_reports_all_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"ID": [1], "extra": ["x"]}), tmp_path / "sf_user_cds.parquet"
    )
    with pytest.raises(SourceError) as exc_info:
        validate_source_schemas(spark, str(tmp_path), [schemas.USERS, schemas.ORDERS])
    assert str(exc_info.value).split("; ") == [
        "sf_user_cds.id is bigint, not string",
        "sf_user_cds.name is missing",
        "sf_order_cds cannot be read (PATH_NOT_FOUND)",
    ]


def test_reads_source_from_catalog(spark, messy):
    history_df = Crm.from_folder(spark, messy).contract_history
    warehouse_typed_df = history_df.withColumn(
        "test_account", F.col("test_account") == "true"
    )
    uppercase_df = warehouse_typed_df.toDF(*map(str.upper, history_df.columns))
    uppercase_df.createOrReplaceGlobalTempView(schemas.CONTRACT_HISTORY.name)
    crm = Crm.from_catalog(spark, "global_temp")
    assert crm.contract_history.dtypes == history_df.dtypes
    assert_matches_definition(
        plans.backfilled_contracts(spark, crm), "backfilled_contracts", messy
    )


def test_replace_days_preserves_other_partitions(spark, by_day):
    monday_folder = by_day.folders()[0]
    by_day.replace_days(day_rows(spark, (TUESDAY, "new")), [WEDNESDAY], "second")
    assert to_multiset(by_day.read()) == to_multiset([(MONDAY, ""), (TUESDAY, "new")])
    assert to_multiset(by_day.read([TUESDAY, WEDNESDAY])) == to_multiset(
        [(TUESDAY, "new")]
    )
    assert monday_folder in by_day.folders()
    assert [folder[-10:] for folder in by_day.unused_folders()] == [
        "2021-03-02",
        "2021-03-03",
    ]
    assert by_day.steps() == ["first", "second"]
    assert by_day.last_written_days() == {TUESDAY}


def test_failed_write_leaves_table_unchanged(spark, by_day):
    original_rows = to_multiset(by_day.read())
    failing_df = by_day.read().withColumn(
        "text", F.raise_error("lost executor").cast("string")
    )
    with pytest.raises(Exception, match="lost executor"):
        by_day.replace(failing_df, "second")
    assert to_multiset(by_day.read()) == original_rows
    assert by_day.steps() == ["first"]


def test_empty_overwrite_preserves_reader_snapshot_and_schema(spark, by_day):
    snapshot_df = by_day.read()
    by_day.replace(day_rows(spark))
    assert (snapshot_df.count(), by_day.read().count()) == (3, 0)
    assert by_day.read().dtypes == snapshot_df.dtypes


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_conflicting_commit_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "één")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "twee")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "één")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not-ours").touch()
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    session = session_with(spark, settings | {CHECKPOINT_DIR: str(tmp_path)})
    with scratch_scope():
        files = materialize(session.range(3)).inputFiles()
        assert files and all(str(tmp_path) in file for file in files)
    assert [entry.name for entry in tmp_path.iterdir()] == ["not-ours"]


def test_latest_version_lookup_avoids_directory_listing(spark, by_day, monkeypatch):
    versions_dir = Path(by_day.path, "versions")
    first_version = json.loads((versions_dir / f"{1:010d}.json").read_text())
    for version_number in range(2, 2001):
        steps = [f"batch-{n}" for n in range(version_number - 100, version_number)]
        version = first_version | {"number": version_number, "steps": steps}
        (versions_dir / f"{version_number:010d}.json").write_text(json.dumps(version))
    by_day.append(day_rows(spark), "last")
    probes, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder, "has", lambda *args: probes.append(args) or original_has(*args)
    )
    monkeypatch.delattr(Folder, "names")
    assert (len(by_day.steps()), len(probes)) == (100, 1)
    assert StoredTable(spark, by_day.path).steps()[-1] == "last" and len(probes) < 25


def test_repeated_appends_trigger_partition_compaction(spark, by_day):
    for i in range(9):
        by_day.append(day_rows(spark, (MONDAY, str(i))))
    assert sorted(row.text for row in by_day.read([MONDAY]).collect()) == [
        "",
        *"012345678",
    ]
    assert len(by_day.folders()) == 4
