"""Date string parsing and date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column
from pactline.functions.text import is_filled

# A cast alone would also accept "2021", "2021-3-4", padding and trailing times.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def lenient_date(text: ColumnOrName) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_unreadable(text: ColumnOrName) -> Column:
    """Return whether a string is non-blank but cannot be parsed as a date."""
    return is_filled(text) & lenient_date(text).isNull()


def strict_date(text: ColumnOrName, context: Column) -> Column:
    """Like ``lenient_date``, but raise on malformed input, reporting the value and ``context``."""
    message = F.format_string("Unreadable date '%s' in %s", text, context)
    return F.when(is_unreadable(text), F.raise_error(message)).otherwise(
        lenient_date(text)
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def same_month(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return whether two dates have the same year and month, or null if either is null."""
    return month_start(first) == month_start(second)


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def is_month_end(day: ColumnOrName) -> Column:
    """Return whether a date is the last day of its month."""
    return as_column(day) == F.last_day(day)


def is_month_end_or_current_month(day: ColumnOrName, as_of: date) -> Column:
    """Return whether a date is a month end or falls in the same month as ``as_of``."""
    return is_month_end(day) | same_month(day, F.lit(as_of))
