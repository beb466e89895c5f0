"""Connected components of a graph given as a table of edges.

Alternates the "large star" and "small star" steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Every step replaces
edges by as many or fewer edges that point to smaller nodes, so the table
never grows, and the number of rounds is logarithmic in practice. Only a count
and a checksum of each round's edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.sources.storage import saved


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other): the smallest of each node and its others."""
    return pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "other").unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )
    return (
        both.join(_to_smallest(both), "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges point from the larger node (``node``) to the smaller (``other``)."""
    smallest = _to_smallest(edges)
    hung = edges.join(smallest, "node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
    return (
        hung.unionByName(smallest.select("node", F.col("smallest").alias("other")))
        .where(F.col("node") != F.col("other"))
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per node that has an edge to another node;
    ``component`` is the smallest node it can reach.

    Repeated edges, edges in either direction and loops are allowed; an edge
    with a null end is ignored; no edges give an empty table.
    """
    a, b = F.col(left), F.col(right)
    current = saved(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "edges"
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return current.select("node", F.col("other").alias("component"))
        seen = state
        current = saved(_small_star(_large_star(current)), "edges")
