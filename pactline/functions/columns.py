"""Helpers for aliasing and combining columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deeply nested expressions."""
    conditions = list(conditions) or [F.lit(False)]
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression that returns the first matching value, or ``default``."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def share_of_total(count_col: str, partition_cols: Sequence[str]) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated data."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(column))))
