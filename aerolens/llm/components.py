"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of rounds is polylogarithmic even for long chains. Each step uses a pre-aggregated minimum and a salted
join, so no task has to hold a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.hot_groups import with_group_aggregates
from aerolens.runtime.scratch import materialized, scratch_tables


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the root (the smallest reachable node id).

    ``raw_edges`` has two columns of node ids and is treated as undirected. Duplicate edges and self-loops are ignored.
    """
    with scratch_tables(raw_edges.sparkSession) as checkpoint:
        ordered = raw_edges.select(
            F.greatest(*raw_edges.columns).alias("high"),
            F.least(*raw_edges.columns).alias("low"),
        )
        edges = checkpoint(ordered.filter("high > low").distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialized(edges.toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", smallest=(F.min, "other")
    )
    return with_min.filter("other > node").select(
        F.col("other").alias("high"), F.least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min = with_group_aggregates(edges, "high", "low", smallest=(F.min, "low"))
    source_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(
        source_node.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes.filter("smallest < node and degree > 1").count() == 0
