"""Connected components of a graph by alternating large-star and small-star steps.

Every step gives each node the smallest node among itself and its neighbours
and rewires the node's edges to it, using only grouped minimums (which
combine before the shuffle) and equi-joins. The number of steps grows with
the logarithm of the number of nodes, not with the longest chain, and no pair
of nodes is made that was not linked through a common neighbour. The loop
ends when a step changes nothing. Edges are cut from their lineage with a
reliable checkpoint after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component_id): the smallest node reachable from each node that has an edge to another.

    Nulls and self-links are ignored; nodes without links do not appear.
    """
    shared_dir(edges.sparkSession)
    x, y = F.col(a), F.col(b)
    now = edges.filter(x.isNotNull() & y.isNotNull() & (x != y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    now = now.distinct().checkpoint(eager=True)
    before = _digest(now)
    while before[0]:
        now = _small_star(_large_star(now)).checkpoint(eager=True)
        after = _digest(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component_id): the smallest left id reachable through nodes on the right.

    All left nodes of one right node are linked through the smallest of them,
    so pairs of left nodes are never enumerated.
    """
    pairs = edges.select(left, right).distinct()
    firsts = pairs.groupBy(right).agg(F.min(left).alias("_first"))
    linked = connected_components(pairs.join(firsts, right), left, "_first")
    return (
        pairs.select(left)
        .distinct()
        .join(linked, F.col(left) == F.col("node"), "left")
        .select(left, F.coalesce("component_id", left).alias("component_id"))
    )


def component_sizes(components: DataFrame, node: str) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    return components.join(sizes, "component_id").select(node, "component_id", "component_size")
