"""Tests for top-k search against a brute-force reference using exact Python integers."""

import math
import random

import numpy as np
import pytest

from pactline.llm import queries, search
from pactline.llm.search import quantize, top_inner_products
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import to_multiset, get_physical_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def generate_vectors(kind: str, rng: random.Random) -> list[list[int]]:
    centroids = [[rng.randint(-500, 500) for _ in range(12)] for _ in range(20)]
    scales = [int(rng.lognormvariate(4, 2)) for _ in range(1500)]
    return {
        "clustered": [
            [x + rng.randint(-9, 9) for x in rng.choice(centroids)] for _ in scales
        ],
        "uneven": [[rng.randint(-scale, scale) for _ in range(12)] for scale in scales],
        "tied": [[rng.randint(-1, 1) for _ in range(rng.randrange(4))] for _ in scales],
        "huge": [[2**30 + rng.randrange(3) for _ in range(3)] for _ in range(200)],
        "opposed": [[-5, -5], [1, 2], [3, 1]],
    }[kind]


@pytest.mark.parametrize("kind", ["clustered", "uneven", "tied", "huge", "opposed"])
def test_search_matches_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind, random.Random(0))))
    queries_df = table(spark, rows[::30], VECTORS_SCHEMA)
    candidates_df = table(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(
        queries_df, candidates_df, 5, block_rows=30 if kind == "tied" else 9999
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::30], rows, 5))
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_prunes_both_queries_and_candidates():
    def make_vectors(values):
        values = np.array(values)
        return search._Vectors(
            np.arange(len(values)), values, np.linalg.norm(values, axis=1)
        )

    bucket = make_vectors([[10, 0], [0, 10], [2, 0]])
    query_vectors = make_vectors([[1, 0]] * 3)
    blocks = search._prune(query_vectors, np.array([5, 9, 11]), bucket)
    assert [(list(rows), list(candidates.ids)) for rows, candidates in blocks] == [
        ([0], [0, 1]),
        ([1], [0]),
    ]


def test_handles_null_non_finite_empty_and_duplicate_vectors(spark):
    rows = [
        (1, [1.0, -0.3]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    rows += [(6, []), (7, [0.5]), (7, [0.5]), (7, [0.1]), (None, [9.0])]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = with_clashing_columns(
        embeddings_df.withColumn("vector", quantize("embedding", 4))
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 6"), vectors_df, skip_own_id=False
    )
    expected = [(1, 1, 1, 20), (1, 2, 7, 8), (1, 3, 7, 8), (1, 4, 6, 0), (1, 5, 7, 0)]
    assert to_multiset(result_df) == to_multiset(expected)


def test_rows_with_duplicate_ids_are_ranked_independently(spark):
    rng = random.Random(1)
    rows = [(n % 400, [rng.randint(-9, 9) for _ in range(4)]) for n in range(600)]
    rows += [(0, [50, 50, 50, 50])] * 300
    result_df = top_inner_products(
        table(spark, rows[::3], VECTORS_SCHEMA), table(spark, rows, VECTORS_SCHEMA), 5
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::3], rows, 5))


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert (
        top_inner_products(empty_df, single_row_df).collect()
        == top_inner_products(single_row_df, empty_df).collect()
        == []
    )


def test_sample_embeddings_match_brute_force(spark, sample):
    embeddings = queries.read_table(spark, sample, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(1024 * x) for x in row.embedding])
        for row in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert to_multiset(queries.nearest_vectors(spark, sample)) == to_multiset(expected)
