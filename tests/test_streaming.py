"""Tests that streams match their SQL definitions regardless of arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pactline import streaming
from pactline.sources.crm import read_stream, table_path
from pactline.sources.schemas import (
    ACCOUNT_HISTORY,
    CONTRACT_HISTORY,
    OPPORTUNITY_HISTORY,
    ORDER_HISTORY,
    Table,
)
from tests.support.compare import assert_matches_definition
from tests.support.stops import stopped_at_commit

BATCH_COUNT = 3
STREAMS = {
    "account_state": (streaming.stream_account_state, [ACCOUNT_HISTORY]),
    "churn_alerts": (streaming.stream_churn_alerts, [CONTRACT_HISTORY]),
    "contract_status_counts": (
        streaming.stream_contract_status_counts,
        [CONTRACT_HISTORY],
    ),
    "distinct_contract_snapshots": (
        streaming.stream_snapshot_dedup,
        [CONTRACT_HISTORY],
    ),
    "daily_contract_history": (
        streaming.stream_daily_history,
        [CONTRACT_HISTORY, ORDER_HISTORY],
    ),
    "pending_order_matches": (
        streaming.stream_pending_orders,
        [ORDER_HISTORY, OPPORTUNITY_HISTORY, ACCOUNT_HISTORY],
    ),
}


def write_input_batch(
    source: str, input_dir: str, tables: list[Table], batch_index: int
) -> None:
    """Write one batch per table to `input_dir`. Rows are in random order, so it spans all days."""
    for table in tables:
        rows = pq.read_table(table_path(source, table))
        folder = Path(table_path(input_dir, table))
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows[batch_index::BATCH_COUNT], folder / f"delivery-{batch_index}.parquet"
        )


@pytest.mark.parametrize("definition", STREAMS)
def test_output_is_exactly_once_after_failures_at_commit(
    spark, messy, tmp_path, definition
):
    build_stream, tables = STREAMS[definition]
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    static_sources = [messy] if build_stream is streaming.stream_daily_history else []

    def catch_up():
        streams = [
            read_stream(spark, input_dir, table, files_per_batch=1) for table in tables
        ]
        return build_stream(*streams, *static_sources, output_dir).catch_up()

    write_input_batch(messy, input_dir, tables, 0)
    with stopped_at_commit(output_dir, committed=True):
        catch_up()
    write_input_batch(messy, input_dir, tables, 1)
    with stopped_at_commit(output_dir):
        catch_up()
    write_input_batch(messy, input_dir, tables, 2)
    assert assert_matches_definition(catch_up(), definition, messy)
