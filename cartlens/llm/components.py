"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), component being its least node.

    ``links`` has two long columns, the ends of each link, in either order and repeated at will;
    a null end or a loop links nothing. Each step hangs every node's neighbours on the least of
    them, which turns components into stars in a number of steps that grows with the logarithm
    of their size. Only links travel, combined before each shuffle, so a node with very many links
    is no burden to one task, and nothing but two totals per step reaches the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    graph = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(a != b).distinct(), "links")
    before = None
    while True:
        now = graph.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            roots = graph.select("low", F.col("low").alias("component")).distinct()
            return graph.select("node", F.col("low").alias("component")).union(roots)
        before = now
        # Higher neighbours of each node go to the least node among it and its neighbours, ...
        both = graph.union(graph.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        high = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        # ... then lower neighbours too.
        least = high.groupBy("node").agg(F.min("low").alias("least"))
        joined = high.join(least, "node")
        lower = joined.where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        graph = stored(lower.union(least.select("node", "least")).distinct(), "links")
