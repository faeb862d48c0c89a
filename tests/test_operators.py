"""Tests comparing the operators with brute-force results on random data with one skewed key."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pactline.operators.components import connected_components, link_by_key
from pactline.operators.hierarchy import find_roots, sum_over_descendants
from pactline.operators.intervals import (
    join_nearest_day,
    merge_intervals,
    with_overlap_count,
)
from pactline.operators.joins import drop_matching, keep_matching, with_group_aggregates
from pactline.operators.multisets import row_differences
from pactline.operators.ordered import (
    DenseRank,
    MaxBefore,
    Lag,
    SumBefore,
    has_large_group,
    with_window_values,
)
from pactline.session import MAX_GROUP_ROWS
from tests.support.compare import to_multiset
from tests.support.settings import LARGE_SCALE_SETTINGS, session_with


def day(offset: int) -> date:
    return date(2021, 1, 1) + timedelta(days=offset)


def expected_components(edges) -> dict:
    """Map each node in the edge list to the minimum node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "slices", [None, 3, 50], ids=["whole", "long_slices", "tiny_slices"]
)
def test_window_values_do_not_depend_on_partitioning(spark, slices):
    choice = random.Random(1).choice
    keys = ["hot"] * 4 + ["a", "b", None]
    names = ["x", "y", "z", None]
    amounts = [1, 2, 5, None]
    rows = [(choice(keys), choice(names), n, choice(amounts)) for n in range(70)]
    rows.sort(key=lambda row: (row[1] is None, row[1] or "", row[2]))
    expected = []
    for index, row in enumerate(rows):
        preceding = [other for other in rows[:index] if other[0] == row[0]]
        padded = [None, None, *(other[3] for other in preceding)]
        non_null = [amount for amount in padded if amount is not None]
        rank = len({other[1] for other in [*preceding, row]})
        expected.append(
            (
                *row,
                padded[-1],
                padded[-2],
                rank,
                sum(non_null),
                max(non_null, default=None),
            )
        )

    session = session_with(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": str(slices or 4)}
    )
    name_order = F.asc_nulls_last("name")
    result_df = with_window_values(
        session.createDataFrame(rows, "key string, name string, n int, amount int"),
        ["key"],
        [name_order, "n"],
        slices is not None,
        one_back=Lag("amount"),
        two_back=Lag("amount", steps=2),
        rank=DenseRank("name", name_order),
        total=SumBefore("amount"),
        greatest=MaxBefore("amount"),
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_large_group_is_split_into_balanced_partitions(spark):
    session = session_with(spark, LARGE_SCALE_SETTINGS | {MAX_GROUP_ROWS: "1000"})
    df = session.range(4000).withColumn("key", F.lit("hot"))
    assert has_large_group(df, ["key"])
    assert not has_large_group(df, ["id"])
    files = with_window_values(df, ["key"], ["id"], True, back=Lag("id")).inputFiles()
    row_counts = [session.read.parquet(file).count() for file in files]
    assert sum(row_counts) == 4000
    assert max(row_counts) < 1500


def test_group_joins_are_null_safe_and_do_not_fan_out(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("", 4)], "key string, n int"
    )
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert to_multiset(keep_matching(df, keys_df)) == to_multiset(
        [("a", 1), ("a", 2), (None, 3)]
    )
    assert to_multiset(drop_matching(df, keys_df)) == to_multiset([("", 4)])
    totals_df = with_group_aggregates(df, ["key"], total=F.sum("n")).select(
        "n", "total"
    )
    assert to_multiset(totals_df) == to_multiset([(1, 3), (2, 3), (3, 3), (4, 4)])


def test_row_differences_counts_duplicates(spark):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "value string")

    diff_df = row_differences(
        make_df("a", "a", "a", None, "b"), make_df("a", None, "c")
    )
    assert to_multiset(diff_df) == to_multiset([("a", 2), ("b", 1), ("c", -1)])


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    rng = random.Random(2)
    starts = [(rng.choice("aaabcd"), rng.randrange(90)) for _ in range(80)]
    return [(key, start, start + rng.choice([0, 0, 1, 3, 12])) for key, start in starts]


def interval_table(spark, intervals):
    rows = [(key, day(start), day(end)) for key, start, end in intervals]
    return spark.createDataFrame(rows, "key string, start_date date, end_date date")


def test_merge_intervals_returns_contiguous_date_ranges(spark, intervals):
    covered_days = {
        (key, n) for key, start, end in intervals for n in range(start, end + 1)
    }
    range_starts = sorted(
        (key, n) for key, n in covered_days if (key, n - 1) not in covered_days
    )
    range_ends = sorted(
        (key, n) for key, n in covered_days if (key, n + 1) not in covered_days
    )
    expected = [
        (
            key,
            day(start),
            day(end),
            sum(k == key and start <= n <= end for k, n, _ in intervals),
        )
        for (key, start), (_, end) in zip(range_starts, range_ends)
    ]
    assert to_multiset(
        merge_intervals(interval_table(spark, intervals), "key")
    ) == to_multiset(expected)


def test_overlap_count_matches_pairwise_comparison(spark, intervals):
    expected = []
    for key, start, end in intervals:
        overlaps = sum(
            k == key and first <= end and start <= last for k, first, last in intervals
        )
        expected.append((key, day(start), day(end), overlaps - 1))
    assert to_multiset(
        with_overlap_count(interval_table(spark, intervals), "key")
    ) == to_multiset(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_join_nearest_day_includes_exact_matches(spark, forward):
    right_df = spark.createDataFrame(
        [("a", day(3)), ("a", day(6))], "key string, seen date"
    )
    left_rows = [("a", day(n)) for n in (2, 3, 4, 4, 7)] + [
        ("a", None),
        ("b", day(3)),
        (None, day(3)),
    ]
    nearest_offsets = [3, 3, 6, 6, None] if forward else [None, 3, 3, 3, 6]
    expected_matches = [n and day(n) for n in nearest_offsets] + [None] * 3
    left_df = spark.createDataFrame(left_rows, "key string, asked date")
    result_df = join_nearest_day(left_df, right_df, "key", "asked", "seen", forward)
    assert to_multiset(result_df) == to_multiset(
        (*row, match) for row, match in zip(left_rows, expected_matches)
    )


def _make_forest() -> dict:
    deep_chain = {f"deep{n:02d}": f"deep{n + 1:02d}" for n in range(40)}
    return (
        deep_chain
        | {f"leaf{n}": "deep07" for n in range(30)}
        | {"top": None, "blank": ""}
    )


def _make_cycles() -> dict:
    cycles = {
        f"ring{n}-{i}": f"ring{n}-{(i + 1) % n}"
        for n in (1, 2, 3, 8, 37)
        for i in range(n)
    }
    paths_into_cycles = {f"a{n}": f"a{n + 1}" for n in range(5)} | {
        "a5": "ring37-9",
        "b": "ring1-0",
    }
    return cycles | paths_into_cycles | {"top": None, "child": "top"}


def _get_ancestors(node: str, parents: dict) -> list[str]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


parametrize_hierarchies = pytest.mark.parametrize(
    "parents",
    [_make_forest(), _make_cycles(), {}],
    ids=["deep_forest", "loops", "empty"],
)


@parametrize_hierarchies
def test_find_roots_matches_parent_traversal(spark, parents):
    paths = [_get_ancestors(node, parents) for node in parents]
    expected = [
        (
            (path[0], None, None)
            if parents[path[-1]] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    nodes_df = spark.createDataFrame(
        list(parents.items()), "id string, parentid string"
    )
    assert to_multiset(find_roots(nodes_df)) == to_multiset(expected)


@parametrize_hierarchies
def test_sum_over_descendants_counts_each_node_once(spark, parents):
    amounts = {node: index % 7 for index, node in enumerate(parents)}
    totals = Counter()
    for node, amount in amounts.items():
        totals.update(dict.fromkeys(_get_ancestors(node, parents), amount))
    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "id string, parentid string, amount long")
    expected = [(node, amount, totals[node]) for node, amount in amounts.items()]
    assert to_multiset(sum_over_descendants(nodes_df, ["amount"])) == to_multiset(
        expected
    )


def test_connected_components_handles_long_paths_and_skewed_keys(spark):
    ids = random.Random(3).sample(range(1000), 120)
    path = [
        (id, f"step{index + offset}")
        for index, id in enumerate(ids[:70])
        for offset in (0, 1)
    ]
    rows = path + [(id, "hot") for id in ids[70:119]] * 2 + [(ids[119], "alone")]
    pairs = [
        (a, b)
        for (a, key_a), (b, key_b) in combinations(rows, 2)
        if key_a == key_b and a != b
    ]
    edges_df = link_by_key(spark.createDataFrame(rows, "id int, key string"))
    assert edges_df.count() == 69 + 48
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        expected_components(pairs).items()
    )
