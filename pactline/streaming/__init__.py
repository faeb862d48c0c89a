"""Tables updated incrementally from the snapshot streams.

Snapshots can arrive weeks late and none may be dropped, so there are no watermarks. State with one
row per record uses Spark's state store. State with one row per record and day is kept in a
day-partitioned table, from which each micro-batch reads only the affected partitions.
"""

from pactline.streaming.days import (
    stream_contract_status_counts,
    stream_daily_history,
    stream_pending_orders,
    stream_snapshot_dedup,
)
from pactline.streaming.records import stream_account_state, stream_churn_alerts

__all__ = [
    "stream_account_state",
    "stream_churn_alerts",
    "stream_contract_status_counts",
    "stream_daily_history",
    "stream_pending_orders",
    "stream_snapshot_dedup",
]
