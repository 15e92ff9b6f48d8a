"""Connected components by alternating large-star and small-star rounds.

The method of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): each round is a grouped ``min`` and a join, the number of rounds
grows with the logarithm of the graph's size rather than its diameter, and the
result is a star per component centred on its smallest node. Edges are
written out after every step to keep lineage and recovery short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosakata.sources.store import materialize

HUBS = 500


def _normalize(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _with_least(sym: DataFrame, total: int) -> DataFrame:
    """``sym`` with ``m``, the smallest neighbour of its ``x``.

    A node that very many edges meet in would bring them all to one task. There are at
    most 2 * HUBS nodes with more than ``total / HUBS`` of the edges; they are sent to
    the tasks, so only the edges of other nodes are shuffled for the join.
    """
    low = sym.groupBy("x").agg(F.min("y").alias("m"), F.count("*").alias("n"))
    is_hub = F.col("n") * HUBS > total
    hubs = low.where(is_hub).select("x", F.col("m").alias("hub_m"))
    marked = sym.join(F.broadcast(hubs), "x", "left")
    others = marked.where("hub_m is null").select("x", "y").join(low.where(~is_hub).select("x", "m"), "x")
    return marked.where("hub_m is not null").select("x", "y", F.col("hub_m").alias("m")).unionByName(others)


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its closed neighbourhood.
    out = _with_least(_both_ways(edges), total).where(F.col("y") > F.col("x"))
    return _normalize(out.select(F.col("y").alias("u"), F.least("m", "x").alias("v")))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    out = _with_least(_both_ways(edges).where(F.col("y") < F.col("x")), total)
    return _normalize(out.select(F.explode(F.array("x", "y")).alias("u"), F.col("m").alias("v")))


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when every node that is the larger end of an edge has exactly
    # one edge and is never the smaller end of another.
    roles = edges.select(F.col("v").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("u").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    bad = roles.groupBy("n").agg(F.sum("leaf").alias("l"), F.sum("centre").alias("c")).where(
        (F.col("l") > 1) | ((F.col("l") == 1) & (F.col("c") > 0))
    )
    return bad.isEmpty()


def connected_components(pairs: DataFrame, a: str = "word_a", b: str = "word_b") -> DataFrame:
    """``(node, component)`` for every node of the pairs; component is the smallest node reached.

    Rounds go on until nothing changes, however long the paths are.
    """
    pairs = materialize(pairs.select(F.col(a).alias("u"), F.col(b).alias("v")).distinct())
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges = materialize(_normalize(pairs))
    while not _is_star_forest(edges):
        larger = materialize(_large_star(edges, edges.count()))
        edges = materialize(_small_star(larger, larger.count()))
    centre = edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return nodes.join(centre, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
