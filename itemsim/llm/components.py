"""Connected components of a graph given as edges, by Spark joins only.

The graph is rewritten in rounds until every node points at the smallest node
of its component: first each node's larger neighbours are linked to its
smallest neighbour, then its smaller ones (the "large star, small star" scheme,
which needs a number of rounds that grows with the logarithm of the longest
path).  A round never gathers a node's neighbours, only their minimum, so a
node with any number of neighbours is fine.  Every round's edges are
checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.sources.tables import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)`` other than the roots; ``root`` is its component's smallest node."""
    shared_dir(edges.sparkSession)
    now = _distinct(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        now, before = _distinct(_small_star(_large_star(now))), state
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("m"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges lead from ``a`` to a smaller ``b``."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    others = edges.join(least, F.col("a") == F.col("node")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least)
