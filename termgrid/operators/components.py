"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.session import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with its smallest neighbour ``b``. Needs a > b."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour, or on the node. Needs a > b.

    The smallest neighbours are stored, so that Spark can split the many edges of
    a single node over several tasks when it looks them up.
    """
    low = stored(_lowest(edges), "smallest-neighbours").withColumnRenamed("a", "node")
    return edges.join(low, F.col("b") == F.col("node"), "left").select("a", F.coalesce("low", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them. Needs a > b."""
    low = _lowest(edges)
    moved = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the (a, b) edges.

    The component is its smallest node. Each round pulls nodes towards the
    smallest one they can see (alternating large and small stars), which takes
    a number of rounds that grows with the logarithm of the longest chain. No
    node's neighbours are gathered in one task: only minima are, and they
    combine before the shuffle. Edges with a null end are ignored; a self-loop
    makes a component of one.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionAll(roots).unionAll(alone).groupBy("node").agg(F.min("component").alias("component"))
