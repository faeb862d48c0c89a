"""Tests for sharding against a sequential best-fit-decreasing bin packing reference."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pactline.llm import queries
from pactline.llm.balanced_tree import BalancedTree
from pactline.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_corpus, with_clashing_columns
from tests.support.compare import to_multiset


def shard_sizes(manifest) -> list[int]:
    sizes, row_counts = Counter(), Counter()
    for row in sorted(manifest, key=lambda row: row.slot):
        assert row.slot == row_counts[row.shard]
        sizes[row.shard] += row.size
        row_counts[row.shard] += 1
    assert sorted(sizes) == list(range(len(sizes)))
    return sorted(sizes.values())


def test_tree_matches_sorted_list_and_stays_balanced():
    rng, tree, keys = random.Random(0), BalancedTree(), []
    for key in [*range(1000), *rng.sample(range(1000, 9000), 3000)]:
        tree.add(key)
        keys.append(key)
        if rng.random() < 0.4:
            bound = rng.randrange(9500)
            expected = min((key for key in keys if key >= bound), default=None)
            assert tree.pop_at_least(bound) == expected
            keys = [key for key in keys if key != expected]
        assert tree.height <= 1.45 * (len(keys) + 1).bit_length()


def test_fixed_capacity_matches_best_fit_decreasing(spark):
    rng = random.Random(1)
    texts = [f"{n:05}" + "x" * rng.randrange(600) for n in range(300)]
    texts += [f"{n:05}" for n in range(1000, 10_000)]
    free_capacities = []
    for size in sorted((len(text) + 16 for text in texts), reverse=True):
        best_fit = min((free for free in free_capacities if free >= size), default=1000)
        if best_fit < 1000:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - size)
    manifest = assign_shards(
        make_corpus(spark, enumerate(texts)), capacity=1000
    ).collect()
    assert shard_sizes(manifest) == sorted(1000 - free for free in free_capacities)


def test_oversized_groups_are_not_split_and_other_shards_are_balanced(spark):
    rng = random.Random(2)
    texts = ["hot " * 50] * 500 + ["é" * 500_000, None, ""]
    rows = [
        *enumerate(texts + [f"{n}" + "x" * rng.randrange(200) for n in range(1000)])
    ]
    rows += [rows[-1], (None, "no id")]
    manifest = assign_shards(
        with_clashing_columns(make_corpus(spark, rows)), shards=8
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:3] for row in manifest) == to_multiset(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    *balanced_sizes, hot_key_size, long_doc_size = shard_sizes(manifest)
    assert (len(balanced_sizes), hot_key_size, long_doc_size) == (
        6,
        500 * 216,
        1_000_016,
    )
    assert balanced_sizes[-1] < 1.01 * balanced_sizes[0]
    assert len({(r.text_crc32, r.shard) for r in manifest}) == len(
        {r.text_crc32 for r in manifest}
    )


def test_writes_shards_with_custom_grouping_key(spark, tmp_path):
    documents_df = with_clashing_columns(
        make_corpus(spark, [(n, "x" * n) for n in range(30)])
    )
    write_shards(documents_df, f"{tmp_path}/out", shards=3, group=F.col("doc_id") % 6)
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_multiset(written_df.drop("shard")) == to_multiset(
        documents_df.drop("shard")
    )
    assignments = {(row.doc_id % 6, row.shard) for row in written_df.collect()}
    assert len(assignments) == 6 and {shard for _, shard in assignments} == {0, 1, 2}


@pytest.mark.parametrize("texts", [[], ["a", "bb"]])
def test_fewer_groups_than_shards(spark, texts):
    manifest = assign_shards(make_corpus(spark, enumerate(texts)), shards=40).collect()
    assert shard_sizes(manifest) == [16 + len(text) for text in texts]


def test_sample_corpus_shards_are_balanced(spark, sample):
    sizes = shard_sizes(queries.shard_manifest(spark, sample).collect())
    assert len(sizes) == 40 and sizes[-1] < 1.02 * sizes[0]
