"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, ifnull, least, lit

from placewise.operators.skew import join_materialized
from placewise.runtime import scratch_table


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own. Each iteration reconnects nodes to smaller neighbours of
    their neighbours, and the iteration count grows logarithmically with graph size. Adjacency
    lists are never collected: only each node's minimum neighbour is aggregated and joined back.
    """
    node = col("node")
    root = col("root")
    min_root = col("lowest")
    edges = df.select(greatest(*df.columns), least(*df.columns)).toDF("node", "root")
    edges = scratch_table(edges.where(node != root).distinct())
    while not _is_star_forest(edges):
        grandparents = _find_min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = join_materialized(edges, grandparents, ["root"])
        large_star = scratch_table(
            large_star.select(node, ifnull(min_root, root).alias("root"))
        )
        min_neighbours = _find_min_neighbours(large_star)
        rewired = (
            join_materialized(large_star, min_neighbours, ["node"])
            .where(root != min_root)
            .select(root, min_root)
        )
        edges = scratch_table(
            min_neighbours.union(rewired).toDF("node", "root").distinct()
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return scratch_table(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select("node", lit(True).alias("points"))
    endpoints = endpoints.union(edges.select("root", lit(False)))
    is_unconverged = bool_or("points") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unconverged.alias("busy"))
        .where("busy")
        .count()
    )
