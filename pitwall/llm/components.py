"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import store


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the least of them and itself: the larger ones, or the smaller ones and itself."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    if large:  # a stored side lets Spark split the partition of a node with very many neighbours
        least = store.stored(least, "least")
    linked = edges.join(least, "a").withColumn("least", F.least("least", "a"))
    out = linked.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"), F.col("a").alias("of"))
    if large:
        out = out.filter(F.col("a") > F.col("of")).drop("of")
    else:
        out = out.drop("of").unionByName(least.select("a", F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) of any orderable type: each node that has an edge, with the least node of its component.

    Alternates two ways of linking neighbours to their least one until nothing changes, which takes
    about as many rounds as the logarithm of the number of nodes. Returns node and root.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    now, before = store.stored(ordered, "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = store.stored(star(star(now, large=True), large=False), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
