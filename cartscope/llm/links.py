"""Groups from links: connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartscope.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """Smallest node (``root``) of the connected component of each linked node.

    ``links`` has the columns ``node`` and ``pivot``. Alternates two steps that
    hang every node below the smallest neighbour of its larger and its smaller
    neighbours, until nothing moves.
    """
    edges = links.select(F.greatest("node", "pivot").alias("high"), F.least("node", "pivot").alias("low")).where("high != low").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        edges = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("root"))
        hung = edges.join(least, "high")
        edges = written(hung.select(F.col("low").alias("high"), F.col("root").alias("low")).where("high != low").unionByName(least.select("high", F.col("root").alias("low"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
