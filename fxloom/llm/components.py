"""Connected components of a graph given as pairs, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each node with links (from ``node`` to ``other``), its smallest neighbour or itself."""
    return edges.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def components(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable; only nodes with a link.

    Each step links a node's larger neighbours, then its smaller ones, to the smallest
    node known nearby, so long chains shorten by a constant factor. Only aggregates and joins
    on node ids are used; no component is gathered in one place.
    """
    edges = stored(pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "component-links")
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.where("other > node").join(_to_smallest(both), "node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        low = _to_smallest(larger)
        smaller = larger.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).where("node != other")
        edges = stored(smaller.unionByName(low.select("node", F.col("low").alias("other"))).distinct(), "component-links")
        parents = edges.groupBy("node").agg(F.count("*").alias("n"))
        tops = edges.select(F.col("other").alias("node")).distinct()
        if parents.where("n > 1").isEmpty() and edges.join(tops, "node", "left_semi").isEmpty():
            roots = tops.select("node", F.col("node").alias("component"))
            return edges.select("node", F.col("other").alias("component")).unionByName(roots)
