"""Connected components by iterative graph contraction.

Each node is mapped to the lowest-ranked node among itself and its neighbours, edges are relabelled with these
representatives, and the process repeats until no edges remain. Random ranks shrink any graph by a constant
factor per iteration, so a chain of n nodes takes O(log n) iterations and total work is linear in the edge count
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import release, stage, stage_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (``node``, ``other``; both bigint) with a ``component``.

    The label is the ID of one of the component's nodes. Nodes with only self-loops are omitted.
    The result is a staged table.
    """
    edges, edge_count = _stage_links(edges)
    mappings = []
    while edge_count:
        representatives = stage(_choose_representatives(edges, len(mappings)))
        mappings.append(representatives)
        contracted_edges = _relabel(
            _relabel(edges, "node", representatives), "other", representatives
        )
        previous_edges, (edges, edge_count) = edges, _stage_links(contracted_edges)
        release(previous_edges)
    if not mappings:
        return edges.withColumnRenamed("other", "component")
    labels = mappings[-1]
    for representatives in reversed(mappings[:-1]):
        labels = _relabel(representatives, "component", labels)
    labels = stage(labels)
    release(edges, *mappings)
    return labels


def _stage_links(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return stage_and_measure(
        canonical_edges.where(col("node") != col("other")).distinct(), count("*")
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_node(node: str) -> Column:
        # Ranking by ID contracts a star in one iteration but barely shortens a sorted chain; hashing does the opposite.
        return xxhash64(lit(iteration), node) if iteration % 2 else col(node)

    min_endpoint = when(rank_node("node") < rank_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint.alias("component")
    )
    return candidates.groupBy("node").agg(
        min_by("component", rank_node("component")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(*df.columns)
    )
