"""Tests comparing point-in-time reports with source tables rolled back record by record."""

from datetime import date, datetime

from pactline import plans
from pactline.sources import schemas
from pactline.sources.schemas import SNAPSHOT_TS
from tests.support.compare import assert_matches_definition, assert_rows
from tests.support.messy import generate_messy_tables
from tests.support.tables import account, contract, contract_snapshot, write_tables


def tables_as_of(tables: dict, as_of: date) -> dict:
    result = dict(tables)
    for history in schemas.HISTORY_TABLES:
        table = next(
            t for t in schemas.CURRENT_TABLES if history.name.startswith(t.name)
        )
        result[history] = [
            row for row in tables[history] if row[SNAPSHOT_TS].date() <= as_of
        ]
        result[table] = []
        for record in tables[table]:
            snapshots = [row for row in result[history] if row["id"] == record["id"]]
            sort_columns = [SNAPSHOT_TS, *history.texts]
            snapshots.sort(
                key=lambda row: [
                    (row[name] is not None, row[name]) for name in sort_columns
                ]
            )
            later_changes = [
                change
                for change in tables[schemas.FIELD_CHANGES]
                if (change["table_name"], change["record_id"])
                == (table.name, record["id"])
                and change["changed_ts"].date() > as_of
            ]
            later_changes.sort(
                key=lambda change: (change["changed_ts"], change["change_id"]),
                reverse=True,
            )
            values = record | (snapshots[-1] if snapshots else {})
            values |= {change["field"]: change["old_value"] for change in later_changes}
            first_seen_later = not snapshots and any(
                row["id"] == record["id"] for row in tables[history]
            )
            if not first_seen_later and "created" not in values:
                result[table].append({name: values[name] for name in record})
    return result


def test_as_of_report_matches_sql_definition_on_rolled_back_tables(spark, tmp_path):
    tables = generate_messy_tables(seed=3)
    as_of = date(2021, 1, 31)
    report_df = plans.net_new_report_as_of(
        spark, write_tables(tmp_path / "now", tables), as_of=as_of
    )
    as_of_folder = write_tables(tmp_path / "then", tables_as_of(tables, as_of))
    assert assert_matches_definition(report_df, "net_new_churn_report", as_of_folder)


def test_late_arriving_records_and_corrections_restate_past_months(spark, crm_of):
    churn_fields = {"status": "Expired", "enddate": "2021-02-10"}
    creation_event = {
        "table_name": "sf_contract_cds",
        "field": "created",
        "change_id": 1,
    }
    crm = crm_of(
        accounts=[account(id) for id in ("kept", "moved", "late", "in_time")],
        contracts=[
            contract("kept", 1, **churn_fields),
            contract("moved", 1, startdate="2021-03-05"),
            contract("late", 1),
            contract("in_time", 1),
        ],
        contract_history=[
            contract_snapshot("kept", 1, "2021-01-20"),
            contract_snapshot("moved", 1, "2021-01-20"),
            contract_snapshot("kept", 1, "2021-03-30", **churn_fields),
        ],
        field_changes=[
            creation_event
            | {"record_id": "late/1", "changed_ts": datetime(2021, 2, 1)},
            creation_event
            | {
                "record_id": "in_time/1",
                "changed_ts": datetime(2021, 1, 31, 23, 59, 59),
            },
        ],
    )
    assert_rows(
        plans.net_new_restatements(spark, crm),
        """
        2021-01-01 | net_new | 3 | 3 | 1 | 1 | 0
        2021-01-01 | churn | 0 | 0 | 0 | 0 | 0
        2021-02-01 | net_new | 0 | 0 | 0 | 0 | 0
        2021-02-01 | churn | 0 | 1 | 1 | 0 | 1
        """,
    )


def test_restatements_are_empty_without_snapshots(spark, crm_of):
    assert plans.net_new_restatements(spark, crm_of()).collect() == []
