"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import stored


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round hangs every node's larger neighbours, and then its smaller ones, on the
    smallest node in sight, until nothing changes. Rounds grow with the logarithm
    of the longest path, and a node with many neighbours is never held in one task.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars, before = stored(links.where("a <> b").select(*pair("a", "b")).distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )
        before = state
        both = stars.select(F.col("high").alias("u"), F.col("low").alias("v")).union(stars.select("low", "high"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        stars = stored(small.union(least).distinct(), "links")
