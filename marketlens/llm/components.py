"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest of them, until every component is a star. The rounds grow with the
    logarithm of the longest chain, and each is saved, so a lost executor costs
    no more than its share of one round. Links with a null end and links of a
    node with itself say nothing and are left out.
    """
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                pairs.select("b", "b").distinct())
        seen = state
        both = pairs.unionAll(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = cut_lineage(pairs.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
            .select("p.*").where("a != b").distinct())
