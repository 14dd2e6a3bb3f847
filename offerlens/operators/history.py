"""Price history of plans across runs.

A plan is known by provider, name and speed. The timeline is one aggregation
keyed by plan and run; the lifecycle windows over each plan's runs (at most
one row per run, so partitions stay small however hot a provider is) and
aggregates on the same key, which reuses the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.pricing import UNKNOWN_TIER, tier_label, tier_of
from offerlens.session import stored

PLAN_KEY = ["provider", "plan_name", "speed_mbps"]


def plan_price_timeline(priced: DataFrame) -> DataFrame:
    """Per plan and run: offers, lowest and highest price, lowest effective price."""
    return priced.groupBy(*PLAN_KEY, "run_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("effective_price").alias("min_effective"),
    )


def plan_lifecycle(timeline: DataFrame) -> DataFrame:
    """Per plan: first and last run, runs seen, price moves between seen runs,
    and the lowest and highest price."""
    w = Window.partitionBy(*PLAN_KEY).orderBy("run_id")
    prev = F.lag("min_price").over(w)
    moved = timeline.withColumn(
        "_moved", F.when(prev.isNotNull() & ~F.col("min_price").eqNullSafe(prev), 1).otherwise(0)
    )
    return moved.groupBy(*PLAN_KEY).agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("runs_seen"),
        F.sum("_moved").cast("bigint").alias("price_moves"),
        F.min("min_price").alias("lowest_price"),
        F.max("max_price").alias("highest_price"),
    )


def market_price_index(timeline: DataFrame) -> DataFrame:
    """How prices moved in each speed tier, over plans on sale both in a run and in the tier's run before.

    A plan's change is found in a window over its own runs. All later steps see one row for each tier and run.
    The prices are stored first, so that they are gathered from the offers only once.
    """
    tiered = timeline.withColumn("tier", tier_of(F.col("speed_mbps"))).where(F.col("tier") != UNKNOWN_TIER)
    plans = stored(tiered.select(*PLAN_KEY, "run_id", "tier", "min_effective"), "plan-prices")
    of_plan = Window.partitionBy(*PLAN_KEY).orderBy("run_id")
    moved = plans.withColumns({
        "seen_before": F.lag("run_id").over(of_plan), "change": F.ln(F.col("min_effective") / F.lag("min_effective").over(of_plan))})
    runs = plans.groupBy("tier", "run_id").agg(F.count(F.lit(1)).alias("plans"))
    by_run = Window.partitionBy("tier").orderBy("run_id")
    matched = moved.join(runs.withColumn("before", F.lag("run_id").over(by_run)).drop("plans"), ["tier", "run_id"]).where(
        F.col("seen_before") == F.col("before")).groupBy("tier", "run_id").agg(F.count(F.lit(1)).alias("matched"), F.avg("change").alias("change"))
    return runs.join(matched, ["tier", "run_id"], "left").select(
        tier_label(F.col("tier")).alias("tier"), "run_id", "plans", F.coalesce("matched", F.lit(0)).alias("matched"), F.exp("change").alias("price_change"),
        (100 * F.exp(F.coalesce(F.sum("change").over(by_run), F.lit(0.0)))).alias("price_index"))


def quarantine_report(ingested: DataFrame) -> DataFrame:
    """Per run, provider and validation error: rows lost, and their share of all
    distinct rows of that run and provider (valid ones included).

    One aggregation to (run, provider, error) with partial aggregation, then a
    window over that small result; a null provider forms its own group.
    """
    per_error = ingested.groupBy("run_id", "provider", "validation_error").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("run_id", "provider"))
    return (
        per_error.withColumn("share", F.col("rows") / total)
        .filter(F.col("validation_error").isNotNull())
        .select("run_id", "provider", "validation_error", "rows", "share")
    )
