"""Joins on column names. None uses a broadcast hint: Spark broadcasts a side only if it is small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName, is_true, alias_columns


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    /,
    **columns: ColumnOrName,
) -> DataFrame:
    """Add ``columns``, computed from the ``lookup_df`` row whose ``id`` matches column ``key``."""
    return df.join(
        lookup_df.select(F.col("id").alias(key), *alias_columns(**columns)), key, how
    )


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to group-level data with null-safe key equality, matching ``groupBy`` semantics.

    Also use this join next to an aggregation on the same ``keys`` if the keys may be skewed.
    A plain join would share its partitioning with that aggregation, so adaptive execution could
    not split a hot key. Null-safe keys are partitioned differently and get their own shuffle.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without a window, which would put each group in one task."""
    return join_groups(df, df.groupBy(*keys).agg(*alias_columns(**aggregates)), keys)


def semi_join_by_id(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` column matches an ``id`` in ``lookup_df``."""
    return join_groups(df, lookup_df.select(F.col("id").alias(key)), [key], "left_semi")


def keep_matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df`` on all of its columns."""
    return join_groups(df, keys_df.distinct(), keys_df.columns, "left_semi")


def drop_matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows without a null-safe match in ``keys_df`` on all of its columns."""
    return join_groups(df, keys_df.distinct(), keys_df.columns, "left_anti")


def with_match_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows with a null-safe match in ``keys_df``."""
    flagged = join_groups(
        df,
        keys_df.distinct().withColumn(flag_col, F.lit(True)),
        keys_df.columns,
        "left",
    )
    return flagged.withColumn(flag_col, is_true(flag_col))
