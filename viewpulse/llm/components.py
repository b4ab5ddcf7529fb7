"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.session import cut_lineage


def _attach_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Attach the neighbours of each node to the least node around it.

    ``edges`` holds (a, b).  With ``larger_only`` each node moves its larger neighbours,
    else it moves itself and its smaller neighbours.  The least neighbour is an aggregate
    joined back, so that a node with very many neighbours is never gathered in one task.
    """
    if larger_only:
        near = edges.union(edges.select("b", "a"))
        least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("low"))
        moved = near.join(least, "a").select("b", "low").union(least.select("a", "low")).toDF("a", "b")
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots, the least nodes of their components.

    Repeated edges and loops are allowed; an edge with a null end is ignored.
    """
    edges = edges.toDF("a", "b").where("a <> b").distinct()
    before = None
    while True:
        edges = cut_lineage(_attach_to_least(_attach_to_least(edges, True), False))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
