"""Daily lowest effective price per speed tier, as a stream.

Windows are calendar days of the observation time (UTC). A row counts only if it
was ingested at most three days after its window's end, a test of the row alone,
so neither the cut into batches nor the order of files changes which rows count.

Each micro-batch adds its counted rows, narrowed to five columns, to a table.
Prices are computed from that table, where copies of a row are recognised by
``obs_id`` however far apart they came. A window is emitted once, in the batch
in which the ingestion clock passes its last day of grace; the stretches of
the clock that batches cover do not overlap, so no window comes twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators import ingest, pricing
from offerlens.sources.store import BatchTable, VersionedTable
from offerlens.streaming.common import run_batches

ALLOWED_LATENESS_DAYS = 3
PRICES = "window_start timestamp, tier string, offers bigint, min_effective double, cheapest_provider string"


def closes_at(lateness_days: int) -> Column:
    """The last moment at which a row of ``window_start`` may arrive."""
    return F.col("window_start") + F.expr(f"INTERVAL {1 + lateness_days} DAYS")


def counted_offers(batch: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """The valid offers of known tiers that came in time, with their window."""
    priced = pricing.assign_tier(pricing.with_offer_pricing(ingest.valid_offers(ingest.ingest_offers(batch))))
    return (
        priced.withColumn("window_start", F.date_trunc("day", "scraped_at"))
        .where((F.col("tier") != pricing.UNKNOWN_TIER) & (F.col("ingested_at") <= closes_at(lateness_days)))
        .select("window_start", "tier", "obs_id", "effective_price", "provider")
    )


def daily_prices(counted: DataFrame) -> DataFrame:
    """One row per window and tier; rows with equal ``obs_id`` count once."""
    return counted.dropDuplicates(["obs_id"]).groupBy("window_start", "tier").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min("effective_price").alias("min_effective"),
        F.min_by("provider", F.struct("effective_price", "obs_id")).alias("cheapest_provider"),
    )


def _passes_midnight(before: datetime | None, now: datetime) -> bool:
    """Whether some window may have closed, as windows close at midnight."""
    day = 24 * 60 * 60
    return before is None or -(-before.timestamp() // day) * day < now.timestamp()


class TierPriceStream:
    def __init__(self, spark: SparkSession, work: str, lateness_days: int = ALLOWED_LATENESS_DAYS):
        self.spark = spark
        self.lateness_days = lateness_days
        self.counted = BatchTable(spark, f"{work}/counted")
        self.closed = BatchTable(spark, f"{work}/closed")
        self.clock = VersionedTable(spark, f"{work}/clock")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if self.clock.has_tag(tag):
            return
        self.counted.add(counted_offers(batch, self.lateness_days), batch_id)
        clock = self.clock.read()
        before = None if clock is None else clock.first()[0]
        times = [t for t in (before, batch.agg(F.max("ingested_at")).first()[0]) if t is not None]
        now = max(times, default=None)
        if now is not None and _passes_midnight(before, now):
            closes = closes_at(self.lateness_days)
            due = closes < F.lit(now) if before is None else (closes >= F.lit(before)) & (closes < F.lit(now))
            self.closed.add(daily_prices(self.counted.read().where(due)), batch_id)
        self.clock.commit(self.spark.createDataFrame([(now,)], "clock timestamp"), tag)

    def emitted(self) -> DataFrame:
        """The windows closed so far, each as it stood when it closed."""
        closed = self.closed.read()
        return self.spark.createDataFrame([], PRICES) if closed is None else closed

    def result(self) -> DataFrame:
        """Every window, open ones included, over all rows that came so far."""
        counted = self.counted.read()
        return self.spark.createDataFrame([], PRICES) if counted is None else daily_prices(counted)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_batches(stream, self.process, checkpoint, available_now)
