"""Factories for synthetic CRM records, with typical partner defaults that tests can override."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pactline.sources.crm import table_path
from pactline.sources.schemas import ALL_TABLES, LOAD_TS, SNAPSHOT_TS, Table

Tables = Mapping[Table, Sequence[dict]]


def write_file(path: Path, table: Table, rows: Sequence[dict]) -> None:
    """Write rows to Parquet with the table's declared schema. Missing columns are null."""
    assert all(set(row) <= set(table.columns) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all CRM source tables. Any table missing from ``tables`` is written empty."""
    for table in ALL_TABLES:
        write_file(
            Path(table_path(str(output_dir), table)), table, tables.get(table, [])
        )
    return str(output_dir)


def account(id: str, **values) -> dict:
    defaults = {"partner_type": "MSP", "mspbillingtype": "Usage", "test_account": False}
    return {"id": id, "name": f"Company {id}"} | defaults | values


def contract(accountid: str, number: int, **values) -> dict:
    """Build a contract record with the ID ``<accountid>/<number>``."""
    defaults = {"status": "Activated", "sub_status": "", "mspbillingtype": "Usage"}
    identity = {
        "id": f"{accountid}/{number}",
        "accountid": accountid,
        "name": f"No. {number:08d}",
    }
    return identity | defaults | {"startdate": "2021-01-10", "enddate": ""} | values


def deal(id: str, **values) -> dict:
    return {"id": id, "type": "New Business", "stagename": "Closed Won"} | values


def order(id: str, accountid: str, **values) -> dict:
    return {"id": id, "accountid": accountid, "status": "Activated"} | values


def snapshot(record: dict, taken: str, loaded: str | None = None) -> dict:
    """Build a history row by adding snapshot and load timestamps. The time of day is optional."""
    return record | {
        SNAPSHOT_TS: datetime.fromisoformat(taken),
        LOAD_TS: datetime.fromisoformat(loaded or taken),
    }


def account_snapshot(id: str, taken: str, loaded: str | None = None, **values) -> dict:
    return snapshot({"id": id, "partner_type": "MSP"} | values, taken, loaded)


def contract_snapshot(
    accountid: str, number: int, taken: str, loaded: str | None = None, **values
) -> dict:
    defaults = {"createddate": "2020-01-01", "test_account": "false"}
    return snapshot(contract(accountid, number, **defaults | values), taken, loaded)
