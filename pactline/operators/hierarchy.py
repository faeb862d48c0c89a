"""Operators for parent-child hierarchies of any depth, which may contain cycles.

Both operators use pointer jumping: each iteration doubles the distance traversed from every node,
so a chain of a million nodes takes about twenty iterations. Each iteration keeps one row per node
rather than all node-ancestor pairs, and is materialized to scratch storage so that losing an
executor only requires recomputing that iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns, zero_if_null
from pactline.operators.joins import join_groups, lookup
from pactline.sources.scratch import materialize_with_counts


def find_roots(nodes: DataFrame) -> DataFrame:
    """Given nodes ``(id, parentid)``, return each node's ``root`` and ``depth``.

    A root is a node whose parent is not in ``nodes``. Both columns are null for nodes whose
    ancestor chain enters a cycle.
    """
    is_root = F.col("parent").isNull()
    initial_state = _with_parent(nodes).select(
        "id",
        *alias_columns(
            top=F.coalesce("parent", "id"),
            depth=(~is_root).cast("long"),
            arrived=is_root,
        ),
    )
    state, (num_unresolved,) = materialize_with_counts(initial_state, ~F.col("arrived"))
    while num_unresolved:
        state, (num_remaining,) = materialize_with_counts(
            _jump_pointers(state), ~F.col("arrived")
        )
        # The unresolved node nearest a root always resolves. Without progress, only cycles remain.
        num_unresolved = num_remaining if num_remaining < num_unresolved else 0
    is_resolved = F.col("arrived")
    return state.select(
        "id",
        *alias_columns(
            root=F.when(is_resolved, F.col("top")),
            depth=F.when(is_resolved, F.col("depth")),
        ),
    )


def sum_over_descendants(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Given nodes ``(id, parentid, *amount_cols)``, roll up each amount into ``total_<amount>``.

    A total covers the node and all of its descendants, each counted once.
    """
    totals = {f"total_{amount}": amount for amount in amount_cols}
    state = _with_parent(nodes).select(
        "id", *amount_cols, *alias_columns(**totals, ancestor="parent", least_seen="id")
    )
    prev_num_receivers = None
    while True:
        state, (num_active, num_receivers, num_relabelled) = materialize_with_counts(
            _propagate_totals(state, list(totals)),
            F.col("ancestor").isNotNull(),
            F.col("received"),
            F.col("received") & F.col("relabelled"),
        )
        if not num_active:
            return state.select("id", *amount_cols, *totals)
        # The set of nodes receiving totals shrinks until only nodes on cycles remain.
        if num_receivers == prev_num_receivers and not num_relabelled:
            return _resolve_cycle_totals(state, totals)
        prev_num_receivers = num_receivers


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Add ``parent``, which is null unless ``parentid`` references an existing node."""
    return lookup(nodes, nodes, "parentid", parent="id")


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its target's pointer, summing their depths."""
    is_resolved = F.col("arrived")
    with_next_hop = lookup(
        state.filter(~is_resolved),
        state,
        "top",
        "inner",
        new_top="top",
        steps="depth",
        there="arrived",
    )
    updated_cols = alias_columns(
        top="new_top", depth=F.col("depth") + F.col("steps"), arrived="there"
    )
    return state.filter(is_resolved).unionByName(
        with_next_hop.select("id", *updated_cols)
    )


def _propagate_totals(state: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Add each node's totals to its current ancestor and double the jump distance.

    At distance ``d``, a node's totals cover the nodes fewer than ``d`` levels below it.
    ``ancestor`` is exactly ``d`` levels above, and ``least_seen`` is the minimum id along the way.
    """
    contributions = state.filter(F.col("ancestor").isNotNull()).groupBy(
        F.col("ancestor").alias("id")
    )
    contributions = contributions.agg(
        F.struct(*(F.sum(total).alias(total) for total in total_cols)).alias("gift")
    )
    with_next_hop = lookup(
        state, state, "ancestor", next_ancestor="ancestor", least_above="least_seen"
    )
    next_state = with_next_hop.join(contributions, "id", "left").withColumns(
        {
            **{
                total: F.col(total) + zero_if_null(f"gift.{total}")
                for total in total_cols
            },
            "ancestor": F.col("next_ancestor"),
            "least_seen": F.least("least_seen", "least_above"),
            "received": F.col("gift").isNotNull(),
            "relabelled": F.col("least_above") < F.col("least_seen"),
        }
    )
    return next_state.drop("gift", "next_ancestor", "least_above")


def _resolve_cycle_totals(state: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Replace overcounted totals on each cycle with the sum over the cycle and its descendants."""
    labelled = lookup(state, state, "ancestor", "inner", loop="least_seen")
    sums = F.struct(*(F.sum(amount).alias(total) for total, amount in totals.items()))
    cycle_totals = labelled.groupBy("loop").agg(sums.alias("of_loop"))
    nodes = state.withColumn("loop", F.when(F.col("received"), F.col("least_seen")))
    final_totals = (
        F.coalesce(f"of_loop.{total}", total).alias(total) for total in totals
    )
    return join_groups(nodes, cycle_totals, ["loop"], "left").select(
        "id", *totals.values(), *final_totals
    )
