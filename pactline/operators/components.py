"""Connected components of records linked transitively by shared keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.operators.joins import join_groups, with_group_aggregates
from pactline.sources.scratch import materialize, materialize_with_counts


def link_by_key(df: DataFrame) -> DataFrame:
    """Given ``(id, key)`` rows, link each ``id`` to its ``hub``, the minimum id with the same key.

    This gives the same connectivity as linking all pairs, with at most one edge per row.
    """
    with_hubs = with_group_aggregates(df, ["key"], hub=F.min("id"))
    return with_hubs.filter(F.col("id") != F.col("hub")).select("id", "hub").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with the minimum id in its connected component.

    Each edge must point from an ``id`` to a smaller ``hub``. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    edge count never grows, and long paths shrink geometrically. Returns the columns ``id`` and
    ``component``.
    """
    edges, changed = materialize(edges), True
    while changed:
        edges, (changed,) = materialize_with_counts(
            _small_star(_large_star(edges)), F.col("moved")
        )
    members = edges.select(
        F.explode(F.array("id", "hub")).alias("id"), *alias_columns(component="hub")
    )
    return members.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its hub's own minimum hub, if there is one."""
    min_hubs = edges.groupBy(F.col("id").alias("via")).agg(F.min("hub").alias("onward"))
    with_next_hub = join_groups(
        edges.withColumnRenamed("hub", "via"), min_hubs, ["via"], "left"
    )
    return with_next_hub.select(
        "id",
        *alias_columns(
            hub=F.coalesce("onward", "via"), moved=F.col("onward").isNotNull()
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each id's edge to its minimum hub, and link its other hubs to that hub."""
    is_min_hub = F.col("hub") == F.col("least")
    relinked = with_group_aggregates(edges, ["id"], least=F.min("hub")).select(
        *alias_columns(
            id=F.when(is_min_hub, F.col("id")).otherwise(F.col("hub")),
            hub="least",
            moved=F.col("moved") | ~is_min_hub,
        )
    )
    return relinked.groupBy("id", "hub").agg(F.max("moved").alias("moved"))
