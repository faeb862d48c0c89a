"""Clustering of similar documents in bounded-size tiles, without materializing all pairs.

Two documents can be similar only if they share a size band and a blocking key. A key's hub is the
document with the smallest node id, and all documents with a key of that hub form its neighbourhood.
Near-duplicates are therefore compared once rather than once per key. Large neighbourhoods are split
into blocks, and a pair of blocks forms a tile. Each tile is prefiltered on compact signatures, so
full texts are joined only to the remaining candidates.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns, sum_if, zero_if_null
from pactline.llm.batches import map_groups
from pactline.llm.tables import ROW_KEY, repeat_rows
from pactline.operators.components import connected_components
from pactline.operators.joins import join_groups, with_group_aggregates
from pactline.sources.scratch import materialize

# Per-document output of a similarity measure. Equal digests mark duplicates, and a document with a
# null digest is never linked. The first band is its own; the rest cover larger potential matches.
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "signature": pa.binary(),
        "bands": pa.list_(pa.int32()),
        "keys": pa.list_(pa.int64()),
    }
)

Verifier = Callable[[int, np.ndarray], np.ndarray]

_NEIGHBOURHOOD_KEY = ["band", "hub"]
_TILE_KEY = [*_NEIGHBOURHOOD_KEY, "low", "high"]
_BLOCK_SIZE = 1_000_000


class Comparison(Protocol):
    """A two-stage similarity check. Each stage tests one document against others in its tile."""

    def screen(self, sizes: np.ndarray, signatures: list[bytes]) -> Verifier:
        """Return a cheap prefilter that rejects most dissimilar documents."""

    def verify(self, texts: list[str]) -> Verifier:
        """Return the exact similarity check."""


def cluster_documents(
    texts: DataFrame,
    profiles: DataFrame,
    comparison: Comparison,
    count_links: bool,
    block_rows: int,
) -> DataFrame:
    """Return each row's ``size``, ``component_id``, ``is_first`` and, optionally, ``n_links``.

    ``count_links`` requires comparing every pair in a group of near-duplicates. Clustering alone
    does not: blocks are first compared along a binary tree, and only documents still outside their
    neighbourhood's largest component are then compared with the whole neighbourhood.
    """
    profiles = materialize(profiles)
    documents = materialize(_with_representatives(_build_nodes(profiles)))
    memberships = materialize(_assign_neighbourhoods(profiles, documents, block_rows))
    compare = partial(_compare_in_tiles, texts, comparison, count_links)
    blocked_df = memberships.withColumns(
        {"block": _hash_to_block("blocks"), "component": F.col("node")}
    )
    if count_links:
        links = compare(blocked_df, _block_range(F.col("blocks")))
        link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        n_links = zero_if_null("n_links") + F.col("copies") - 1
        documents = documents.join(materialize(link_counts), "id", "left").withColumn(
            "n_links", n_links
        )
        components = _compute_components(links)
    else:
        components = _compute_components(compare(blocked_df, _tree_neighbours()))
        if not (
            unresolved_df := _find_unresolved_neighbourhoods(memberships, components)
        ).isEmpty():
            components = _merge_components(
                components,
                _compute_components(compare(unresolved_df, F.col("partners"))),
            )
    clustered_df = documents.join(components, "id", "left")
    clustered_df = _with_min_doc_ids(
        clustered_df.withColumn("component", F.coalesce("component", "id"))
    )
    output_cols = ["size", "component_id", "is_first", *["n_links"] * count_links]
    return repeat_rows(clustered_df, "rows").select(*ROW_KEY, *output_cols)


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Deduplicate rows with the same id and text into one ``node``, counting them in ``rows``.

    The node id is ``doc_id``, or the row hash if ``doc_id`` is null or used by another node.
    """
    digest = F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")
    distinct_df = profiles.groupBy(*ROW_KEY, digest, "size").agg(
        F.count("*").alias("rows")
    )
    with_min_hash = with_group_aggregates(
        distinct_df, ["doc_id"], holder=F.min("row_hash")
    )
    unique_doc_id = F.when(F.col("row_hash") == F.col("holder"), F.col("doc_id"))
    return with_min_hash.withColumn("node", F.coalesce(unique_doc_id, "row_hash")).drop(
        "holder"
    )


def _with_representatives(nodes: DataFrame) -> DataFrame:
    """Add each duplicate group's representative ``id`` (its minimum node) and ``copies`` count."""
    fallback_key = F.col("node").cast("string").cast("binary")
    keyed_df = nodes.withColumn("kind", F.coalesce("digest", fallback_key))
    copies = F.sum(F.when(F.col("digest").isNull(), 1).otherwise(F.col("rows")))
    grouped_df = with_group_aggregates(
        keyed_df, ["kind"], id=F.min("node"), copies=copies
    )
    return grouped_df.drop("digest", "kind")


def _with_min_doc_ids(clustered_df: DataFrame) -> DataFrame:
    """Label each component with its minimum ``doc_id`` and flag its first row."""
    key = F.struct(*ROW_KEY)
    return with_group_aggregates(
        clustered_df, ["component"], first=F.min(key)
    ).withColumns(
        {"component_id": F.col("first.doc_id"), "is_first": key == F.col("first")}
    )


def _assign_neighbourhoods(
    profiles: DataFrame, documents: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per representative and neighbourhood, with the number of ``blocks`` needed."""
    representatives = documents.filter(F.col("node") == F.col("id"))
    node_profiles = profiles.join(
        representatives.select(*ROW_KEY, "node", "copies"), ROW_KEY
    )
    node_bands = node_profiles.select("node", "keys", F.explode("bands").alias("band"))
    postings = node_bands.select("node", "band", F.explode("keys").alias("key"))
    node_ranges = postings.groupBy("band", "key").agg(
        *alias_columns(hub=F.min("node"), last=F.max("node"))
    )
    shared_postings = join_groups(
        postings, node_ranges.filter(F.col("hub") < F.col("last")), ["band", "key"]
    )
    members = materialize(
        shared_postings.groupBy("node", "band").agg(F.collect_set("hub").alias("hubs"))
    )

    node_attributes = node_profiles.select(
        *ROW_KEY,
        "node",
        "size",
        "signature",
        "copies",
        F.get("bands", 0).alias("own_band"),
    )
    block_share = F.greatest(
        F.lit(1 / block_rows), F.least(F.col("size") / _BLOCK_SIZE, F.lit(1))
    )
    enriched_df = members.join(node_attributes.distinct(), "node").withColumn(
        "block_share", block_share
    )
    memberships = enriched_df.withColumn("hub", F.explode("hubs"))
    return with_group_aggregates(
        memberships, _NEIGHBOURHOOD_KEY, blocks=F.ceil(F.sum("block_share"))
    )


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks_col)


def _block_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _tree_neighbours() -> Column:
    block = F.col("block")
    neighbours = F.array(F.floor((block - 1) / 2), block, 2 * block + 1, 2 * block + 2)
    return F.filter(neighbours, lambda other: (other >= 0) & (other < F.col("blocks")))


def _find_unresolved_neighbourhoods(
    seats: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-block neighbourhoods that still span several components.

    ``seats`` holds the neighbourhood memberships. Blocks are reassigned so that the largest
    component is never compared with itself.
    """
    clustered_df = seats.filter(F.col("blocks") > 1).join(
        components.withColumnRenamed("id", "node"), "node", "left"
    )
    clustered_df = clustered_df.withColumn("component", F.coalesce("component", "node"))
    clustered_df = with_group_aggregates(
        clustered_df, _NEIGHBOURHOOD_KEY, largest=F.mode("component", True)
    )
    outside_largest = F.col("component") != F.col("largest")
    with_block_counts = with_group_aggregates(
        materialize(clustered_df),
        _NEIGHBOURHOOD_KEY,
        outer=F.ceil(sum_if(outside_largest, "block_share")),
        inner=F.ceil(sum_if(~outside_largest, "block_share")),
    )
    block = F.when(outside_largest, _hash_to_block("outer")).otherwise(
        F.col("outer") + _hash_to_block("inner")
    )
    partners = _block_range(
        F.col("outer") + F.when(outside_largest, F.col("inner")).otherwise(0)
    )
    return with_block_counts.filter(F.col("outer") > 0).withColumns(
        {"block": block, "partners": partners}
    )


def _compare_in_tiles(
    texts: DataFrame,
    comparison: Comparison,
    count_links: bool,
    seats: DataFrame,
    partners: Column,
) -> DataFrame:
    """Compare each block with its ``partners``, emitting at most one link per document and tile."""
    tiles = seats.withColumn("other", F.explode(partners)).select(
        *ROW_KEY,
        *_NEIGHBOURHOOD_KEY,
        *alias_columns(
            low=F.least("block", "other"), high=F.greatest("block", "other")
        ),
        *("block", "hubs", "own_band", "size", "signature", "copies", "component"),
    )
    candidates = map_groups(
        tiles, _TILE_KEY, partial(_prefilter_tile, comparison), tiles.schema
    )
    with_texts = candidates.join(texts.dropDuplicates(ROW_KEY), ROW_KEY)
    link_tile = partial(_link_tile, comparison, count_links)
    return materialize(
        map_groups(with_texts, _TILE_KEY, link_tile, "id long, hub long, n_links long")
    )


def _compute_components(links: DataFrame) -> DataFrame:
    edges = links.filter(F.col("hub") < F.col("id")).select("id", "hub").distinct()
    return materialize(connected_components(edges))


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel nodes using ``merges``, which maps existing component ids to merged ones."""
    id_mapping = merges.select(*alias_columns(component="id", onward="component"))
    relabelled_df = components.join(id_mapping, "component", "left").select(
        "id", F.coalesce("onward", "component").alias("component")
    )
    return materialize(relabelled_df.unionByName(merges).distinct())


def _find_candidate_pairs(comparison: Comparison, tile: list[tuple]) -> np.ndarray:
    """Return a boolean matrix of the pairs that belong to this tile and pass the prefilter.

    A pair belongs to its larger document's band and, within that band, to its smallest common hub.
    """
    first_row = tile[0]
    blocks = np.array([row.block for row in tile])
    in_own_band = np.array([row.own_band == first_row.band for row in tile])
    pairs = np.triu(in_own_band[:, None] | in_own_band, 1)
    if first_row.low != first_row.high:
        pairs &= blocks[:, None] != blocks
    indices_by_hub = defaultdict(list)
    for i, row in enumerate(tile):
        for hub in row.hubs:
            indices_by_hub[hub].append(i)
    for hub, indices in indices_by_hub.items():
        if hub < first_row.hub and len(indices) > 1:
            pairs[np.ix_(indices, indices)] = False
    if pairs.any():
        sizes = np.array([row.size for row in tile])
        prefilter = comparison.screen(sizes, [row.signature for row in tile])
        for i in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[i])
            pairs[i, candidates] = prefilter(i, candidates)
    return pairs


def _prefilter_tile(comparison: Comparison, tile: list[tuple]) -> list[tuple]:
    pairs = _find_candidate_pairs(comparison, tile)
    return [tile[i] for i in np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))]


def _link_tile(
    comparison: Comparison, count_links: bool, tile: list[tuple]
) -> Iterator[tuple]:
    pairs = _find_candidate_pairs(comparison, tile)
    is_similar = comparison.verify([row.text for row in tile])
    components = np.array([row.component for row in tile])
    copies = np.array([row.copies for row in tile])
    link_counts = np.zeros(len(tile), np.int64)
    for i, is_candidate in enumerate(pairs):
        candidates = np.flatnonzero(
            is_candidate
            if count_links
            else is_candidate & (components != components[i])
        )
        if len(candidates) and len(matches := candidates[is_similar(i, candidates)]):
            link_counts[i] += copies[matches].sum()
            link_counts[matches] += copies[i]
            to_merge = np.append(components[matches], components[i])
            components[np.isin(components, to_merge)] = to_merge.min()
    for row, min_component, count in zip(
        tile, components.tolist(), link_counts.tolist()
    ):
        if count:
            yield row.component, min_component, count
