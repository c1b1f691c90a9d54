"""Connected components of graphs of any shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_spark_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _starred(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link the given neighbours of every node ``a`` to the lowest node around it."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return neighbours.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``(a, b)`` with the lowest node it is connected to.

    Rounds alternate two steps that keep components intact: every node's higher
    neighbours are linked to its lowest neighbour, then its lower neighbours
    and itself are.  Paths shorten by a factor each round, so long chains take
    few rounds; the loop ends when a round changes no edge.  Lowest neighbours
    are combined before the shuffle, so a node with very many edges is no
    burden, and every round is checkpointed.

    Returns ``node, component_id``; nodes without an edge are not listed.
    """
    ensure_spark_checkpoint_dir(edges.sparkSession)
    nodes = _both_ways(edges).select(F.col("a").alias("node")).distinct().checkpoint()
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        around = _both_ways(edges)
        large = _starred(around, around.where("b > a")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        itself = down.select("a", F.col("a").alias("b")).distinct()
        edges = _starred(down, down.unionByName(itself)).where("a <> b").distinct().checkpoint()
        reached = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if reached == state:
            break
        state = reached
    return nodes.join(edges.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component_id"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``right`` node with the smallest ``right`` id in its component.

    Two ``right`` nodes are connected when a path of edges through ``left``
    nodes joins them.  The edges are read once: each left node links its
    neighbours to the lowest of them, which leaves a small graph of right nodes.

    Returns ``right``, ``component_id``.
    """
    linked = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).groupBy(left).agg(
        F.min(right).alias("b"), F.collect_set(right).alias("all"))
    links = linked.select(F.explode("all").alias("a"), "b").distinct()
    return connected_components(links).withColumnRenamed("node", right)


def with_component_size(components: DataFrame, node: str) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_movies"))
    return components.join(sizes, "component_id").select(node, "component_id", "n_movies")
