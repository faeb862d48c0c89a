"""Calendar tables, whose size depends on the date range rather than the record count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column, alias_columns


def explode_date_range(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, output_col: str
) -> DataFrame:
    """Repeat each row for every day from ``start`` through ``end``. Empty ranges yield no rows."""
    days = F.when(as_column(start) <= as_column(end), F.sequence(start, end))
    return df.withColumn(output_col, F.explode(days))


def with_calendar_position(
    df: DataFrame, calendar: DataFrame, day_col: str
) -> DataFrame:
    """Join each row to its position among the distinct ``day_col`` values in ``calendar``.

    Adds a 1-based ``day_number`` and ``next_day``, which is null on the last day.
    """
    day_window = Window.orderBy(day_col)
    position_cols = alias_columns(
        day_number=F.row_number().over(day_window),
        next_day=F.lead(day_col).over(day_window),
    )
    day_lookup = calendar.select(day_col).distinct().select(day_col, *position_cols)
    return df.join(F.broadcast(day_lookup), day_col)
