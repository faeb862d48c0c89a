"""Window functions over skewed groups that may be too large for one task.

A window sorts each group in a single task, and one distributor can hold a third of all contracts.
Oversized groups are range-partitioned into evenly sized slices. Each slice is its own window
partition, and one carryover row supplies the state from the group's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, alias_columns, zero_if_null
from pactline.operators.joins import drop_matching, keep_matching
from pactline.session import max_group_rows, shuffle_partitions
from pactline.sources.scratch import materialize

_MAX_SKEW_FACTOR = 1.5


class WindowValue(Protocol):
    """A window function whose state can be carried over from one slice to the next."""

    def over(self, window: WindowSpec) -> Column:
        """Compute the value when ``window`` covers the whole group."""

    def summary(self, window: WindowSpec) -> Column:
        """Compute the state that later slices need. It is read from the slice's last row."""

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        """Combine the summaries of the group's preceding slices."""

    def continued(self, window: WindowSpec, carry: Column) -> Column:
        """Compute the value when ``window`` covers one slice. ``carry`` is null for the first."""


@dataclass(frozen=True)
class Lag:
    """The value ``steps`` rows before the current row, or null if the group has no such row."""

    column: str
    steps: int = 1

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.column, self.steps).over(window)

    def summary(self, window: WindowSpec) -> Column:
        trailing_values = F.array(
            *(F.lag(self.column, n).over(window) for n in range(self.steps))
        )
        return F.slice(trailing_values, 1, F.row_number().over(window))

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        preceding_summaries = F.collect_list(summary).over(
            group_window.rowsBetween(-self.steps, -1)
        )
        return F.flatten(F.reverse(preceding_summaries))

    def continued(self, window: WindowSpec, carry: Column) -> Column:
        carry_index = self.steps - F.row_number().over(window)
        return F.when(carry_index < 0, self.over(window)).otherwise(
            F.get(carry, carry_index)
        )


@dataclass(frozen=True)
class DenseRank:
    """The dense rank of ``column`` within the group. ``order`` must sort by that column."""

    column: str
    order: Column

    def over(self, window: WindowSpec) -> Column:
        return F.dense_rank().over(window.orderBy(self.order)).cast("long")

    def summary(self, window: WindowSpec) -> Column:
        first = F.first(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.struct(
            *alias_columns(first=first, last=self.column, ranks=self.over(window))
        )

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        previous = F.lag(summary).over(group_window)
        is_boundary_tie = previous["last"].eqNullSafe(summary["first"])
        return F.sum(previous["ranks"] - is_boundary_tie.cast("long")).over(
            group_window
        )

    def continued(self, window: WindowSpec, carry: Column) -> Column:
        return self.over(window) + zero_if_null(carry)


@dataclass(frozen=True)
class SumBefore:
    """The running sum over all preceding rows, or 0 for the first row."""

    column: ColumnOrName

    def over(self, window: WindowSpec) -> Column:
        return zero_if_null(F.sum(self.column).over(preceding_rows_frame(window)))

    def summary(self, window: WindowSpec) -> Column:
        return self.over(window) + zero_if_null(self.column)

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        return F.sum(summary).over(preceding_rows_frame(group_window))

    def continued(self, window: WindowSpec, carry: Column) -> Column:
        return self.over(window) + zero_if_null(carry)


@dataclass(frozen=True)
class MaxBefore:
    """The running maximum over all preceding rows, or null if none has a value."""

    column: ColumnOrName

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.column).over(preceding_rows_frame(window))

    def summary(self, window: WindowSpec) -> Column:
        return F.greatest(self.over(window), self.column)

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        return F.max(summary).over(preceding_rows_frame(group_window))

    def continued(self, window: WindowSpec, carry: Column) -> Column:
        return F.greatest(self.over(window), carry)


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit. Triggers a count job."""
    max_count = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (max_count or 0) > max_group_rows(df.sparkSession)


def is_evenly_distributed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether shuffling by ``keys`` would produce no skewed partition.

    Triggers a job that reads only the key columns and shuffles one count per task and partition.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    partition_sizes = df.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions))).count()
    counts = [count for _, count in partition_sizes.collect()]
    return max(counts, default=0) <= _MAX_SKEW_FACTOR * sum(
        counts
    ) / num_partitions + max_group_rows(spark)


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, sliced)``, enabling slicing only for oversized groups."""
    df = materialize(df)
    is_skewed = F.col("count") > max_group_rows(df.sparkSession)
    skewed_keys = materialize(df.groupBy(*keys).count().filter(is_skewed).drop("count"))
    if skewed_keys.isEmpty():
        return transform(df, False)
    non_skewed = transform(drop_matching(df, skewed_keys), False)
    return non_skewed.unionByName(transform(keep_matching(df, skewed_keys), True))


def with_window_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sliced: bool,
    /,
    **values: WindowValue,
) -> DataFrame:
    """Add window columns partitioned by ``keys``. ``order_by`` must have no ties within a group.

    ``sliced`` affects only how the work is distributed, never the result; see ``has_large_group``.
    """
    if not sliced:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: value.over(group_window) for name, value in values.items()}
        )

    # Range boundaries are sampled, so materialize the slices for both consumers to see the same ones.
    slices = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*keys))
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    with_carryovers = slices.join(
        _get_slice_carryovers(slices, slice_window, values),
        ["_group", "_slice"],
        "left",
    )
    results = {
        name: value.continued(slice_window, F.col(f"_carry_{name}"))
        for name, value in values.items()
    }
    return with_carryovers.select(*df.columns, *alias_columns(**results))


def _get_slice_carryovers(
    slices: DataFrame, slice_window: WindowSpec, values: dict[str, WindowValue]
) -> DataFrame:
    """Return one carryover row for each slice of a group except its first."""
    summaries = slices.select(
        "_group",
        "_slice",
        F.lead("_slice").over(slice_window).isNull().alias("_is_last"),
        *(value.summary(slice_window).alias(name) for name, value in values.items()),
    ).filter("_is_last")
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carryovers = summaries.select(
        "_group",
        "_slice",
        F.lag("_slice").over(group_window).isNotNull().alias("_continues"),
        *(
            v.carry(F.col(name), group_window).alias(f"_carry_{name}")
            for name, v in values.items()
        ),
    )
    return carryovers.filter("_continues").drop("_continues")
