"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of node ids.  Every round first ties the larger
    neighbours of each node to its smallest neighbour, then the smaller ones,
    until only stars around the smallest nodes are left.  That takes about as
    many rounds as the logarithm of the longest path.  A node's neighbours are
    never gathered, only their minimum, so a node may have any number of them.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges = stored(edges.filter("node != component").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy(F.col("node").alias("centre")).agg(
            F.least(F.min("component"), F.first("node")).alias("least"))
        larger = both.join(smallest, F.col("node") == F.col("centre")).filter("component > node")
        edges = larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        smallest = edges.groupBy(F.col("node").alias("centre")).agg(F.min("component").alias("least"))
        smaller = edges.join(smallest, F.col("node") == F.col("centre")).select(
            F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        edges = stored(smaller.filter("node != component").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
        if now == before:
            return edges
        before = now
