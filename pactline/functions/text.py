"""Helpers for CRM string columns, where a missing value may be null or an empty string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, as_column


def is_filled(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is null or empty."""
    return ~is_filled(text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return F.when(text != "", text)


def first_non_blank(*columns: ColumnOrName) -> Column:
    """Return the first non-blank string, or null if all are blank."""
    return F.coalesce(*map(blank_to_null, columns))


def default_if_blank(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace null or empty strings with ``fallback``, even if it is also blank."""
    return F.coalesce(blank_to_null(text), fallback)


def label_blank(text: ColumnOrName, label: str = "Unknown") -> Column:
    """Replace null or empty strings with the literal ``label``."""
    return default_if_blank(text, F.lit(label))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Return whether a string contains ``substring``, ignoring case. Null input returns null."""
    return F.lower(text).contains(substring.lower())
