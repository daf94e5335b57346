"""Connected components of a graph given by its links, without gathering any component in one task.

Alternates the "large star" and "small star" steps of Kiveris et al.
(Connected Components in MapReduce and Beyond, 2014): every node moves its
neighbours to the smallest one it knows, until all links point at the smallest
node of their component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to its smallest neighbour or itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct())


def _chain_to_least(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node of its component, for every node but those smallest ones.

    ``links`` has two columns of one comparable type; direction, repeats, self-links and NULLs do not matter.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    before = None
    while True:
        links = saved(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before, links = now, _chain_to_least(_towards_least(links))
