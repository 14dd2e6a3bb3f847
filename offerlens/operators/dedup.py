"""Within-page deduplication of extracted offers.

Both operators are single aggregations keyed by page and offer identity, so
they shuffle once on those keys with map-side partial aggregation; a page that
repeats one card many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first(offers: DataFrame, keys: list[str], order_col: str = "obs_id") -> DataFrame:
    """The first row (smallest ``order_col``) per key; ``dropped`` counts the others.

    Group keys treat nulls as equal.
    """
    return offers.groupBy(*keys).agg(
        F.min(order_col).alias(order_col),
        (F.count(F.lit(1)) - 1).alias("dropped"),
    )


def dedup_best(offers: DataFrame, keys: list[str], speed_col: str = "download_speed",
               order_col: str = "obs_id") -> DataFrame:
    """The fastest row per key (null speed as 0), ties to the first; ``position``
    is the key's first position."""
    rank = F.struct(F.coalesce(F.col(speed_col), F.lit(0)).alias("s"), (-F.col(order_col)).alias("o"))
    return offers.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(order_col).alias("id"), F.col(speed_col).alias("speed")), rank).alias("_best"),
        F.min(order_col).alias("position"),
    ).select(*keys, F.col("_best.id").alias(order_col), F.col("_best.speed").alias(speed_col), "position")
