"""Value-for-money (ROI) ranking: Mbps per dollar for every plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.pricing import tier_of, value_score


def roi_table(priced: DataFrame) -> DataFrame:
    """Plans with speed and effective price above 0, with value at both prices,
    annual cost and tier."""
    rows = priced.filter((F.col("speed_mbps") > 0) & (F.col("effective_price") > 0))
    return rows.select(
        "obs_id", "provider", "plan_name", "network_type", F.col("speed_mbps").alias("speed"),
        F.coalesce(F.col("upload_speed"), F.lit(0)).alias("upload_speed"),
        "effective_price", F.col("price").alias("regular_price"), "promo_price", "promo_period", "contract",
        value_score(F.col("speed_mbps"), F.col("effective_price")).alias("roi_effective"),
        value_score(F.col("speed_mbps"), F.col("price")).alias("roi_regular"),
        "annual_cost", tier_of(F.col("speed_mbps")).alias("tier"),
    )


def rank_roi(roi: DataFrame, k: int | None = None) -> DataFrame:
    """Stable ranking by value, highest first (ties keep row order).

    With ``k`` this is a top-k (``TakeOrderedAndProject``). Without it, ranks
    come from a range-partitioned sort and per-partition offsets, never a
    single-partition window.
    """
    from offerlens.operators.ordering import with_global_row_number

    if k is not None:
        w = roi.orderBy(F.col("roi_effective").desc(), F.col("obs_id")).limit(k)
        return w.withColumn("rank", F.row_number().over(Window.orderBy(F.col("roi_effective").desc(), "obs_id")))
    keyed = roi.withColumn("_neg", -F.col("roi_effective"))
    return with_global_row_number(keyed, ["_neg", "obs_id"], "rank").drop("_neg")


def best_value_per_provider(roi: DataFrame) -> DataFrame:
    """Each provider's top plan by value (ties to the first row)."""
    return roi.groupBy("provider").agg(
        F.min_by(F.struct(*[F.col(c) for c in roi.columns if c != "provider"]),
                 F.struct((-F.col("roi_effective")).alias("r"), F.col("obs_id"))).alias("_b")
    ).select("provider", "_b.*")


def relative_roi(roi: DataFrame) -> DataFrame:
    """Each score as a percentage of the best (1 place); 0 when the best is 0."""
    top = roi.agg(F.max("roi_effective").alias("_max")).withColumn("_k", F.lit(1))
    j = roi.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k").drop("_k")
    return j.withColumn(
        "relative_pct",
        F.when(F.col("_max") > 0, F.bround(F.col("roi_effective") / F.col("_max") * 100, 1)).otherwise(F.lit(0.0)),
    ).drop("_max")


def roi_summary(roi: DataFrame, focal: str) -> DataFrame:
    """Count, number of providers, best overall and best focal plan, mean and
    maximum score. Providers are counted rather than listed, so no task has to
    hold every provider's name."""
    order = F.struct((-F.col("roi_effective")).alias("r"), F.col("obs_id"))
    plan = F.struct("provider", "plan_name", "speed", "effective_price", "roi_effective")
    return roi.agg(
        F.count(F.lit(1)).alias("total_plans"),
        F.count_distinct("provider").alias("providers"),
        F.min_by(plan, order).alias("best_overall"),
        F.min_by(F.when(F.col("provider") == focal, plan), F.when(F.col("provider") == focal, order)).alias("best_focal"),
        F.bround(F.avg(F.col("roi_effective").cast("decimal(20,2)")), 2).cast("double").alias("avg_roi"),
        F.max("roi_effective").alias("max_roi"),
    )
