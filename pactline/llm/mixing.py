"""Mix sources to target weights using pivotal dependent rounding.

A source's target implies a fractional number of copies for each of its documents. Rounding these
independently would miss the target by a random amount. The pivotal method (Deville and Tillé, 1998)
pairs two fractions and transfers size-weighted probability between them until one is 0 or 1, with
the direction drawn so that both expected values are preserved. This conserves each source's word
count, except for one residual fraction. Long documents are rounded first and short documents
absorb their residual, which keeps the final rounding error small.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns, sum_if, zero_if_null
from pactline.llm.tables import (
    ROW_KEY,
    keyed_rows,
    leaves_only_its_result,
    repeat_rows,
    row_key,
    text_or_empty,
)
from pactline.llm.words import extract_words
from pactline.operators.joins import join_groups
from pactline.sources.scratch import materialize

_UNIT_KEY = [*ROW_KEY, "source"]


@leaves_only_its_result
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute the integer number of copies of each document to include in the mix.

    The word budget, ``share`` times the corpus word count, is allocated to sources according to
    ``weights (source, weight)``. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed by weight. A source's sampled word count differs from its target by
    at most half of one document, usually a short one. The result is deterministic for the given
    rows and arguments, regardless of partitioning.

    Returns ``doc_id``, ``row_hash``, ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``copies`` for each input row. Null is treated as a regular source. Sources without a positive
    weight get zero copies, as do texts that are null or have no words. Duplicate rows (same id,
    including null, source and text) split their copies so that counts differ by at most one.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    sizes = documents.select(
        *row_key(), "source", F.size(extract_words(text_or_empty())).alias("size")
    )
    units = materialize(
        sizes.groupBy(*_UNIT_KEY).agg(
            *alias_columns(size=F.max("size").cast("long"), rows=F.count("*"))
        )
    )
    sources = _with_targets(_join_source_weights(units, weights), share, max_copies)
    n_leaves = F.ceil(F.col("units") / fan_in)
    sampling_rate = F.least(F.col("target") / F.col("source_size"), F.lit(max_copies))
    expected = F.when(F.col("size") > 0, sampling_rate * F.col("rows")).otherwise(0.0)
    unit_hash = F.xxhash64(F.lit(seed), *_UNIT_KEY)
    fractions = join_groups(units, sources, ["source"]).select(
        *units.columns,
        *("source_size", "target", "units", "unit_words"),
        *alias_columns(
            whole=F.floor(expected),
            chance=expected % 1,
            ticket=unit_hash,
            node=F.pmod(unit_hash, n_leaves),
        ),
    )
    rounded = _round_long_first(
        fractions, sources.agg(F.max(n_leaves)).first()[0] or 1, fan_in
    )
    total = F.least(
        F.col("whole") + F.round("chance").cast("long"), F.col("rows") * max_copies
    )
    return _distribute_copies(rounded, total).select(
        *_UNIT_KEY, "size", "source_size", "target", "copies"
    )


def mix_documents(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Build the mix by repeating each row, unchanged, as many times as ``plan_mix`` specifies.

    If copies don't divide evenly among duplicate rows, one representative supplies the remainder.
    """
    per_row = F.min("copies")
    aggregates = alias_columns(
        each=per_row, remainder=F.sum("copies") - per_row * F.count("*")
    )
    units = materialize(
        plan_mix(documents, weights, **options).groupBy(*_UNIT_KEY).agg(*aggregates)
    )
    rows = keyed_rows(documents, source="source")
    mix = repeat_rows(
        join_groups(rows, units.filter(F.col("each") > 0), _UNIT_KEY), "each"
    )
    if not (remainders := units.filter(F.col("remainder") > 0)).isEmpty():
        representatives = join_groups(rows, remainders, _UNIT_KEY).dropDuplicates(
            _UNIT_KEY
        )
        mix = mix.unionByName(repeat_rows(representatives, "remainder", spread=True))
    return mix.select("row.*")


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round probabilities to 0 or 1, leaving at most one fractional.

    Preserves ``probs @ sizes`` and the expected value of each entry.
    """
    probs = probs.copy()
    while len(fractional := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        left_mass = probs[left] * sizes[left]
        total = left_mass + probs[right] * sizes[right]
        lower = np.maximum(total - sizes[right], 0)
        upper = np.minimum(total, sizes[left])
        left_gains = rng.random(len(left)) * (upper - lower) < left_mass - lower
        receiver = np.where(left_gains, left, right)
        donor = np.where(left_gains, right, left)
        probs[receiver] = np.minimum(total / sizes[receiver], 1)
        probs[donor] = np.clip((total - sizes[receiver]) / sizes[donor], 0, 1)
    return probs


def _join_source_weights(units: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        *alias_columns(units=F.count("*"), unit_words=F.sum("size")),
    )
    positive_weights = weights.filter(F.col("weight") > 0).groupBy("source")
    source_weights = positive_weights.agg(
        F.max("weight").cast("double").alias("weight")
    )
    joined = join_groups(sizes, source_weights, ["source"], "left")
    return materialize(joined.withColumn("weight", zero_if_null("weight")))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add word targets by water-filling: uncapped sources absorb the excess of capped ones."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * words_per_weight >= cap)
        remaining_words = zero_if_null(F.sum("source_size")) * share - sum_if(
            is_capped, cap
        )
        words, weight = sources.agg(
            remaining_words, sum_if(~is_capped, "weight")
        ).first()
        if not weight or words / weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = words / weight


def _distribute_copies(units: DataFrame, total: Column) -> DataFrame:
    """Expand each unit into its duplicate ``rows``, splitting its total ``copies`` evenly."""
    per_row = F.call_function("div", total, F.col("rows"))
    remainder = total % F.col("rows")
    allocations = F.array(
        F.struct(
            *alias_columns(copies=per_row.cast("int"), takers=F.col("rows") - remainder)
        ),
        F.struct(*alias_columns(copies=per_row.cast("int") + 1, takers=remainder)),
    )
    return repeat_rows(
        units.select("*", F.inline(allocations)).filter(F.col("takers") > 0), "takers"
    )


def _round_long_first(fractions: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    words, prob = F.col("size"), F.col("chance")
    is_long = words > F.col("unit_words") / F.col("units")
    long_docs = materialize(_tree_round(fractions.filter(is_long), n_nodes, fan_in))
    short_doc_words = F.max("unit_words") - F.sum(words)
    shifts = long_docs.groupBy("source").agg(
        F.try_divide(F.sum((prob - F.round(prob)) * words), short_doc_words).alias(
            "shift"
        )
    )
    shift = zero_if_null(F.when(words > 0, F.col("shift")))
    short_docs = join_groups(fractions.filter(~is_long), shifts, ["source"], "left")
    shifted = short_docs.withColumn(
        "chance", F.least(F.greatest(prob + shift, F.lit(0)), F.lit(1))
    )
    return long_docs.unionByName(_tree_round(shifted.drop("shift"), n_nodes, fan_in))


def _tree_round(fractions: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Round about ``fan_in`` fractions per tree node, passing each residual to the parent node."""
    rounded_levels = []
    is_rounded = F.col("chance").isin(0.0, 1.0)
    while True:
        level = _round_within_nodes(fractions, len(rounded_levels))
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, rounded_levels, level)
        level = materialize(level)
        rounded_levels.append(level.filter(is_rounded))
        fractions = level.filter(~is_rounded).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        n_nodes = -(-n_nodes // fan_in)


def _round_within_nodes(fractions: DataFrame, height: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        # Pair documents of similar size so that long documents are rounded against each other.
        node = node.sort_by([("size", "descending"), ("ticket", "ascending")])
        rng = np.random.default_rng([height, node["ticket"][0].as_py() % 2**64])
        probs = pivotal_round(node["chance"].to_numpy(), node["size"].to_numpy(), rng)
        return node.set_column(
            node.column_names.index("chance"), "chance", pa.array(probs)
        )

    return fractions.groupBy("source", "node").applyInArrow(
        round_node, fractions.schema.toNullable()
    )
