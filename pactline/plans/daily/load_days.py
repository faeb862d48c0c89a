"""Find snapshot days that share a load day and must be processed together."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame

DAY_PAIR_COLUMNS = ("snapshot_day", "load_day")


@dataclass(frozen=True)
class LoadDayIndex:
    """Index of the (snapshot day, load day) pairs in the contract history, only a few per day.

    Contracts are ranked per load day, so a stale snapshot can outrank the contracts of an earlier
    snapshot day. Jobs that process a subset of days use this to find the other days they depend on.
    """

    pairs: frozenset[tuple[date, date]]

    @classmethod
    def of(cls, snapshots: DataFrame) -> LoadDayIndex:
        """Build the index by collecting the distinct day pairs in ``snapshots``."""
        return cls(
            frozenset(
                map(tuple, snapshots.select(*DAY_PAIR_COLUMNS).distinct().collect())
            )
        )

    def with_rivals(self, days: Collection[date]) -> set[date]:
        """Return ``days`` plus every snapshot day that shares a load day with one of them."""
        load_days = {
            load_day for snapshot_day, load_day in self.pairs if snapshot_day in days
        }
        return {
            *days,
            *(
                snapshot_day
                for snapshot_day, load_day in self.pairs
                if load_day in load_days
            ),
        }


def get_required_snapshot_days(snapshots: DataFrame, day_filter: Column) -> set[date]:
    """Return days matching a filter on ``snapshot_day``, plus any sharing a load day with them."""
    pairs = (
        snapshots.select(*DAY_PAIR_COLUMNS)
        .distinct()
        .withColumn("is_wanted", day_filter)
        .collect()
    )
    target_days = {pair.snapshot_day for pair in pairs if pair.is_wanted}
    return LoadDayIndex(frozenset(pair[:2] for pair in pairs)).with_rivals(target_days)
