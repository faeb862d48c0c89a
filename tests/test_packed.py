"""Tests that operations on packed snapshots match their equivalents on unpacked daily rows."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pactline.operators.packed import (
    unpack_first_day,
    flag_by_day,
    max_by_day,
    join_by_day,
    left_join_by_day,
    lookup_on_day,
    pack_days,
    shift_days,
    unpack_days,
)
from tests.support.compare import to_multiset

# Blocks are indexed from 1970-01-01, so this range covers full blocks on both sides of the epoch.
DAYS = [date(1970, 1, 1) + timedelta(days=n) for n in range(-70, 70)]


def random_rows(seed: int, count: int, keys: list) -> list[tuple]:
    choice = random.Random(seed).choice
    return [(choice(keys), choice([1, 2, 3, None]), choice(DAYS)) for _ in range(count)]


ROWS = random_rows(1, 900, ["hot", "hot", "cold", "unmatched", None])
OTHER_ROWS = random_rows(2, 300, ["hot", "cold", "extra", None])


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame(ROWS, "key string, value int, snapshot_day date")


@pytest.fixture(scope="module")
def others(spark):
    return spark.createDataFrame(OTHER_ROWS, "key string, other int, snapshot_day date")


def test_pack_unpack_round_trip_returns_distinct_rows(snapshots):
    assert to_multiset(unpack_days(pack_days(snapshots))) == to_multiset(set(ROWS))


def test_unchanged_record_packs_to_one_row_per_block(spark):
    df = spark.createDataFrame(
        [("a", day) for day in DAYS] * 2, "id string, snapshot_day date"
    )
    assert pack_days(df).count() == 4
    assert to_multiset(unpack_days(pack_days(df))) == to_multiset(
        ("a", day) for day in DAYS
    )


@pytest.mark.parametrize(
    ("join", "unmatched"), [(join_by_day, []), (left_join_by_day, [None])]
)
def test_joins_match_on_key_and_day(snapshots, others, join, unmatched):
    expected = [
        (key, value, other, day)
        for key, value, day in set(ROWS)
        for other in {row[1] for row in OTHER_ROWS if (row[0], row[2]) == (key, day)}
        or unmatched
    ]
    assert to_multiset(
        unpack_days(join(pack_days(snapshots), pack_days(others), ["key"]))
    ) == to_multiset(expected)


def test_lookup_on_day_returns_all_versions_for_exact_date(spark, others):
    left_rows = [*ROWS, ("hot", 1, None)]
    right_rows = {row for row in OTHER_ROWS if row[0] is not None}
    expected = [
        (key, value, day, other)
        for key, value, day in left_rows
        for other in [row[1] for row in right_rows if (row[0], row[2]) == (key, day)]
        or [None]
    ]
    left_df = spark.createDataFrame(left_rows, "key string, value int, start date")
    packed_df = pack_days(others.withColumnRenamed("key", "id"))
    assert to_multiset(
        lookup_on_day(left_df, packed_df, "key", "start")
    ) == to_multiset(expected)


def test_unpack_first_day_handles_every_block_offset(spark):
    rows = [(first_day, day) for first_day in DAYS for day in DAYS if day >= first_day]
    packed_df = pack_days(spark.createDataFrame(rows, "first date, snapshot_day date"))
    earliest_df = (
        unpack_first_day(packed_df).groupBy("first").agg(F.min("snapshot_day"))
    )
    assert to_multiset(earliest_df) == to_multiset(zip(DAYS, DAYS))


def test_shift_days_handles_positive_and_negative_offsets(snapshots):
    offsets = [0, 1, -1, 63, 64, -64, -65, 400]
    packed_df = pack_days(snapshots).withColumn("by", F.explode(F.lit(offsets)))
    expected = [
        (*row, offset, day + timedelta(days=offset))
        for *row, day in set(ROWS)
        for offset in offsets
    ]
    assert to_multiset(unpack_days(shift_days(packed_df, F.col("by")))) == to_multiset(
        expected
    )


def test_max_by_day_returns_one_value_per_group_and_day(snapshots):
    df = snapshots.withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(5))))
    expected_df = snapshots.groupBy("key", "snapshot_day").agg(
        F.max("value").alias("value")
    )
    result_df = unpack_days(max_by_day(pack_days(df), ["key"], "value"))
    assert to_multiset(result_df) == to_multiset(expected_df.select(result_df.columns))


def test_flag_by_day_preserves_all_days(snapshots, others):
    right_keys = {(key, day) for key, _, day in OTHER_ROWS}
    flagged_df = flag_by_day(
        pack_days(snapshots), pack_days(others.drop("other")), "is_seen"
    )
    expected = [
        (key, value, (key, day) in right_keys, day) for key, value, day in set(ROWS)
    ]
    assert to_multiset(unpack_days(flagged_df)) == to_multiset(expected)
