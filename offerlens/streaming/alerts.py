"""Alerts for each run as it completes, kept as a history.

The run table is the stream. A completed run is compared with the completed run that
has the next lower id among those known. A run that arrives late also changes what
the run after it is compared with, so that run's alerts are made anew; readers see
each run's latest alerts. So the history does not depend on the order of runs.

A run's offers are stored when the run arrives and serve as its baseline later. Every
run has a row in the log, with 0 alerts after a quiet run. All tables record their
batches, so a batch that is delivered again after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators import alerts
from offerlens.plans.analysis import DEFAULT_FOCAL, undercuts
from offerlens.sources.store import BatchTable
from offerlens.streaming.common import run_batches


class AlertStream:
    def __init__(self, spark: SparkSession, offers: DataFrame, work: str, focal: str = DEFAULT_FOCAL):
        self.offers = offers
        self.focal = focal
        self.runs = BatchTable(spark, f"{work}/runs")
        self.baselines = BatchTable(spark, f"{work}/baselines")
        self.history = BatchTable(spark, f"{work}/alerts")
        self.log = BatchTable(spark, f"{work}/log")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.has_tag(str(batch_id)):
            return
        completed = batch.where(F.col("status") == "completed").select("run_id", F.lit(batch_id).alias("batch_id"))
        self.runs.add(completed.distinct(), batch_id)
        # One row per run, so one task can put all runs in order.
        known = self.runs.read().groupBy("run_id").agg(F.min("batch_id").alias("since"))
        by_id = Window.orderBy("run_id")
        pairs = known.select("run_id", "since", F.lag("run_id").over(by_id).alias("before"),
                             F.lag("since").over(by_id).alias("before_since"))
        new = pairs.where(F.col("since") == batch_id)
        self.baselines.add(self.offers.join(new, "run_id", "left_semi"), batch_id)
        due = pairs.where((F.col("since") == batch_id) | (F.col("before_since") == batch_id)).select("run_id", "before")
        self.history.add(self._alerts(due).withColumn("batch_id", F.lit(batch_id)), batch_id)
        found = self.history.read().where(F.col("batch_id") == batch_id).groupBy("run_id").agg(F.count(F.lit(1)).alias("alerts"))
        self.log.add(due.join(found, "run_id", "left").na.fill(0, ["alerts"]).withColumn("batch_id", F.lit(batch_id)), batch_id)

    def _alerts(self, due: DataFrame) -> DataFrame:
        offers = self.baselines.read()
        current = offers.join(due, "run_id", "left_semi")
        compared = offers.join(due.where("before is not null"), "run_id", "left_semi")
        baseline = offers.withColumnRenamed("run_id", "before").join(due, "before").drop("before")
        changes = alerts.run_alerts(compared, baseline, None, self.focal, alerts.RUN_KEY)
        return changes.unionByName(alerts.undercut_alerts(undercuts(current, self.focal), self.focal))

    def latest(self) -> DataFrame | None:
        """The alerts of every run, as last made."""
        log = self.log.read()
        if log is None:
            return None
        valid = log.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
        return self.history.read().join(valid, ["run_id", "batch_id"], "left_semi").drop("batch_id")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_batches(stream, self.process, checkpoint, available_now)
