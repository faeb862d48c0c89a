"""Test source mixing against hand-computed targets and the invariants of pivotal rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from pactline.llm import queries
from pactline.llm.mixing import mix_documents, plan_mix, pivotal_round
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import to_multiset
from tests.support.settings import session_with

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_round_preserves_weighted_total_and_means():
    rng = np.random.default_rng(0)
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 1, 0, 0.7])
    sizes = np.array([5, 90, 7, 7, 3, 4, 40])
    draws = np.array([pivotal_round(probabilities, sizes, rng) for _ in range(4000)])
    assert draws @ sizes == pytest.approx(probabilities @ sizes)
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() == 1
    assert draws.mean(axis=0) == pytest.approx(probabilities, abs=0.03)


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    sizes = {"a": 800, "b": 10, "c": 140, None: 50}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    weights = queries.rotating_weights(documents)
    assert dict(weights.collect()) == {"a": 1, "b": 2, "c": 3, None: 1}
    plan = plan_mix(documents, weights).select("source", "target", "copies")
    assert to_multiset(plan) == to_multiset(
        [("a", 400, 1), ("b", 30, 3), ("c", 420, 3), (None, 150, 3)]
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randrange(40), rng.choice("aaaabc")) for n in range(900)]
    plans = []
    for num_partitions in (2, 7):
        session = session_with(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        documents = table(session, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)
        weights = table(session, [("a", 3), ("b", 2), ("c", 1)], WEIGHTS_SCHEMA)
        plans.append(plan_mix(documents, weights, fan_in=10).collect())
    assert to_multiset(plans[0]) == to_multiset(plans[1])
    for source in "abc":
        source_rows = [row for row in plans[0] if row.source == source and row.size]
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
        assert {row.copies for row in source_rows} <= {int(rate), int(rate) + 1}


def test_mix_upsamples_whole_rows_including_edge_cases(spark):
    long_text = "w " * 100_000
    rows = [
        (1, long_text, "a"),
        *[(2, "x y", "a")] * 2,
        (None, "z", "a"),
        (3, None, "a"),
        (4, "v", "b"),
    ]
    documents = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    mixed = mix_documents(
        documents, table(spark, [("a", 1), ("b", None)], WEIGHTS_SCHEMA), share=9
    )
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 3, 2: 6, None: 3}


@pytest.mark.parametrize("share", [0.5, 1.37, 2.9])
def test_meets_target_with_heavily_duplicated_row(spark, share):
    rows = [(0, "w " * 10, "a")] * 101 + [(n, "w " * 10, "a") for n in range(1, 200)]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    weights = table(spark, [("a", 1)], WEIGHTS_SCHEMA)
    plan = plan_mix(documents, weights, share=share).collect()
    assert len(plan) == len(rows)
    assert {row.copies for row in plan} == {int(share), int(share) + 1}
    assert sum(row.copies for row in plan) == round(share * len(rows))
    mixed = mix_documents(documents, weights, share=share).collect()
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed) == planned_counts


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_yields_zero_copies(spark, rows):
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    plan = plan_mix(documents, queries.rotating_weights(documents))
    assert to_multiset(plan.select("size", "target", "copies")) == to_multiset(
        [(0, 0, 0)] * len(rows)
    )


def test_sample_corpus_meets_source_targets(spark, sample):
    mix = queries.source_mix(spark, sample).toPandas()
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert mix.doc_id.is_unique and (mix.taken <= 3 * mix["size"]).all()
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.03)
