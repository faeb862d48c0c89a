"""Tests for the command-line interface."""

from datetime import date

import pytest

from pactline.cli import main
from pactline.sources.stored import StoredTable
from tests.support.compare import assert_matches_definition


def test_list_prints_report_descriptions(capsys):
    assert main(["list"]) == 0
    assert "churn_flags\n    Whether each contract" in capsys.readouterr().out


def test_run_writes_report_with_rule_overrides(spark, messy, tmp_path):
    path_args = ["--source", messy, "--output", str(tmp_path)]
    assert (
        main(
            [
                "run",
                "contracts_in_force_daily",
                *path_args,
                "--rule",
                "as_of=2021-01-05",
            ]
        )
        == 0
    )
    rows = StoredTable(spark, str(tmp_path)).read().collect()
    assert max(rows).calendar_day == date(2021, 1, 5)


def test_deliver_restates_requested_day_from_landed_history(spark, messy, tmp_path):
    landing = str(tmp_path / "landing")
    output = str(tmp_path / "history")
    assert main(["run", "land_snapshots", "--source", messy, "--output", landing]) == 0
    path_args = ["--source", messy, "--landing", landing, "--output", output]
    assert main(["deliver", "late", "2021-05-12", *path_args]) == 0
    table = StoredTable(spark, output)
    assert (table.steps(), table.last_written_days()) == (["late"], {date(2021, 5, 12)})


def test_stream_processes_available_data_and_exits(spark, messy, tmp_path):
    name = "sf_contract_cds_history.parquet"
    output = str(tmp_path / "alerts")
    spark.read.parquet(f"{messy}/{name}").write.parquet(str(tmp_path / name))
    path_args = ["--source", str(tmp_path), "--output", output]
    assert main(["stream", "stream_churn_alerts", *path_args]) == 0
    assert_matches_definition(StoredTable(spark, output).read(), "churn_alerts", messy)


def test_nightly_exits_with_error_message_on_missing_sources(spark, tmp_path, capsys):
    assert (
        main(["nightly", "--source", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "sf_contract_cds cannot be read" in capsys.readouterr().err


def test_unknown_rule_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "churn_flags", "--source", "anywhere", "--rule", "gap=3"])
    assert "return_gap_days" in capsys.readouterr().err


def test_nightly_publishes_month_ends_partitioned_by_day_from_landed_history(
    spark, messy, tmp_path
):
    landing = str(tmp_path / "in")
    output = tmp_path / "out"
    name = "month_end_contract_history"
    assert main(["run", "land_snapshots", "--source", messy, "--output", landing]) == 0
    path_args = ["--source", messy, "--landing", landing, "--output", str(output)]
    assert main(["nightly", *path_args, "--month-ends"]) == 0
    table = StoredTable(spark, str(output / name))
    assert date(2021, 3, 31) in table.last_written_days()
    assert_matches_definition(table.read(), name, messy)
