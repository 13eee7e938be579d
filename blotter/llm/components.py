"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); the component is its
    smallest node.

    Two steps alternate until nothing changes: every node passes its larger neighbours on to
    its smallest one, then its smaller ones. Links never outgrow their first number, and the
    number of rounds grows with the logarithm of the nodes. Links from each node to its
    component, as an earlier call returned them, need a single round."""
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "component-links")
    before = _digest(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = stored(moved.where("e.v != e.m").select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).distinct(), "component-links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def _digest(edges: DataFrame) -> tuple:
    """The number of links and a sum that changes with any of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
