"""Streaming jobs run to completion over the offer table (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.plans.analysis import DEFAULT_FOCAL, alert_plans
from offerlens.session import fresh_dir
from offerlens.sources.tables import RUNS, read_table, table_path
from offerlens.streaming.alerts import AlertStream
from offerlens.streaming.common import table_stream
from offerlens.streaming.current import CurrentPlanStream
from offerlens.streaming.tier_prices import TierPriceStream


def stream_current_plans(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The current-plan table after streaming every offer row through the merge."""
    work = work or fresh_dir(spark, "stream_current_plans")
    job = CurrentPlanStream(
        spark, read_table(spark, root, "current_plans"), read_table(spark, root, "provider_registry"), work
    )
    job.start(table_stream(spark, table_path(root, "offer_observations")), f"{work}/checkpoint").awaitTermination()
    return job.current()


def stream_daily_tier_prices(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily lowest effective price per tier after streaming every offer row."""
    work = work or fresh_dir(spark, "stream_daily_tier_prices")
    job = TierPriceStream(spark, work)
    job.start(table_stream(spark, table_path(root, "offer_observations")), f"{work}/checkpoint").awaitTermination()
    return job.result()


def stream_alerts(spark: SparkSession, root: str, work: str | None = None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """The alerts of every completed run, after streaming the run table.

    Old and new price are those that changed: regular, promotional, or for an undercut the focal
    provider's and the cheaper one's.
    """
    work = work or fresh_dir(spark, "stream_alerts")
    job = AlertStream(spark, alert_plans(spark, root), work, focal)
    job.start(table_stream(spark, table_path(root, RUNS)), f"{work}/checkpoint").awaitTermination()
    old = F.coalesce("old_price", "old_promo", "focal_price", F.when(F.col("type") == "removed_plan", F.col("price")))
    new = F.coalesce("new_price", "new_promo", "competitor_price", F.when(F.col("type") == "new_plan", F.col("price")))
    return job.latest().select(
        "run_id", F.col("type").alias("alert_type"), "obs_id", "severity", "provider", "plan_name",
        F.col("speed").alias("speed_mbps"), old.alias("old_price"), new.alias("new_price"),
        F.bround(new - old, 2).alias("difference"))
