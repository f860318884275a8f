"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinyard.llm.corpus import keep
from vinyard.sources.tables import StageStore


def connected_components(edges: DataFrame, store: StageStore, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root the smallest node
    reachable from it.

    Each round ties the neighbours of a node to its smallest one, first the
    larger neighbours and then the smaller ones, until only stars are left;
    rounds grow with the logarithm of the longest path. Minimums are taken by
    aggregation, so no task holds the neighbours of a busy node together.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges = keep(store, f"{name}-0", edges)
    state, k = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        k += 1
        edges = keep(store, f"{name}-{k}", small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = now
