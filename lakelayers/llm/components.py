"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. The result has ``node`` and
    ``component``, one row for each node of a link between two different nodes.

    Large-star and small-star steps alternate: each hangs a node's neighbours
    on the smallest of them, until every component is a star around its
    smallest node. That takes a number of steps logarithmic in the size of a
    component. No step gathers a node's neighbours: the smallest comes from an
    aggregation, and the join that follows can be split where a node is hot.
    """
    edges = _ordered(links)
    before = None
    while True:
        edges = _star(edges, larger_only=True)
        edges = stored(_star(edges, larger_only=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours on the smallest of a node's neighbours and itself.

    With ``larger_only`` each node passes on its larger neighbours; otherwise
    it passes on its smaller ones and itself.
    """
    if larger_only:
        sides = edges.union(edges.select("b", "a"))
        smallest = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a").select("b", "least")
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(smallest, "a").select("b", "least").union(smallest.select("a", "least"))
    return _ordered(moved.toDF("a", "b"))
