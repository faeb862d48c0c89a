"""Date intervals, from ``start_date`` through ``end_date``, and as-of joins.

No operator self-joins the rows of a key. Each first aggregates to one row per key and day,
so that the number of days bounds its window partitions, and then joins the result back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactline.functions.columns import is_true, alias_columns, zero_if_null
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import preceding_rows_frame


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge overlapping and adjacent intervals per key, counting them in ``interval_count``."""
    by_start = intervals.groupBy(key, "start_date").agg(
        *alias_columns(end_date=F.max("end_date"), interval_count=F.count("*"))
    )
    window = Window.partitionBy(key).orderBy("start_date")
    is_contiguous = (
        F.datediff("start_date", F.max("end_date").over(preceding_rows_frame(window)))
        <= 1
    )
    flagged = by_start.withColumn("_opens", ~is_true(is_contiguous))
    numbered = flagged.withColumn("_merged", F.count_if("_opens").over(window))
    merged = numbered.groupBy(key, "_merged").agg(
        *alias_columns(
            start_date=F.min("start_date"),
            end_date=F.max("end_date"),
            interval_count=F.sum("interval_count"),
        )
    )
    return merged.drop("_merged")


def interval_edges(intervals: DataFrame, *keys: str) -> DataFrame:
    """Count interval ``starts`` and ``ends`` per key and ``day``. Null end dates are ignored."""
    edges = intervals.select(
        *keys, F.posexplode(F.array("start_date", "end_date")).alias("is_end", "day")
    )
    return (
        edges.dropna(subset=["day"])
        .groupBy(*keys, "day")
        .agg(
            *alias_columns(
                starts=F.count_if(F.col("is_end") == 0),
                ends=F.count_if(F.col("is_end") == 1),
            )
        )
    )


def with_overlap_count(intervals: DataFrame, key: str) -> DataFrame:
    """Add ``overlap_count``: the number of other intervals with the same key that overlap this one.

    It is the number that started by its end date, minus those that ended before its start date.
    """
    window = Window.partitionBy(key).orderBy("day")
    running_totals = interval_edges(intervals, key).select(
        key,
        "day",
        F.sum("starts").over(window).alias("_started"),
        zero_if_null(F.sum("ends").over(preceding_rows_frame(window))).alias("_ended"),
    )
    by_end = running_totals.select(key, F.col("day").alias("end_date"), "_started")
    by_start = running_totals.select(key, F.col("day").alias("start_date"), "_ended")
    joined = intervals.join(by_end, [key, "end_date"]).join(
        by_start, [key, "start_date"]
    )
    overlap_count = F.col("_started") - F.col("_ended") - 1
    return joined.select(*intervals.columns, overlap_count.alias("overlap_count"))


def join_nearest_day(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    day_col: str,
    fact_day_col: str,
    forward: bool = False,
) -> DataFrame:
    """As-of join each row to its key's latest fact on or before ``day_col``.

    With ``forward``, use the earliest fact on or after it. Unmatched rows get nulls.
    ``facts`` must have at most one row per key and ``fact_day_col``.
    """
    fact = F.struct(*(column for column in facts.columns if column != key))
    timeline = union_by_name(
        [
            facts.select(key, F.col(fact_day_col).alias(day_col), fact.alias("_fact")),
            df.select(key, day_col).dropna().distinct(),
        ]
    )
    is_lookup_row = F.col("_fact").isNull()
    facts_first = Window.partitionBy(key).orderBy(
        F.desc(day_col) if forward else day_col, is_lookup_row
    )
    filled = timeline.withColumn(
        "_nearest", F.last("_fact", ignorenulls=True).over(facts_first)
    )
    nearest_facts = filled.filter(is_lookup_row).select(key, day_col, "_nearest.*")
    return df.join(nearest_facts, [key, day_col], "left")
