"""What is kept of every run: a log of lost offers, its offers as a baseline, and its alerts for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.text import provider_key
from offerlens.operators import current as cur
from offerlens.operators import ingest
from offerlens.plans.streams import stream_alerts
from offerlens.session import fresh_dir
from offerlens.sources.store import RunTable
from offerlens.sources.tables import RUNS, read_table


def _completed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUNS).where(F.col("status") == "completed")


def _ids(runs: DataFrame) -> list[int]:
    return [r[0] for r in runs.select("run_id").distinct().collect()]


def offer_counts(offers: DataFrame, providers: DataFrame) -> DataFrame:
    """Per run and provider: rows received, different offers, valid ones and those that win their plan.

    Copies and then plans are counted before the shuffle to providers, so a large provider is no large task.
    """
    named = offers.withColumn("provider", provider_key(F.col("provider")))
    resolved = cur.resolve_provider_ids(named, providers)
    columns = ("obs_id", "run_id", "provider_id", "plan_name", *ingest.SPEED_FIELDS, *ingest.PRICE_FIELDS)
    counted = resolved.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    text = [F.lit("").alias(c) for c in {*ingest.TEXT_FIELDS, *ingest.EVENING_FIELDS, "provider"} - {"plan_name"}]
    cleaned = ingest.clean_offers(counted.select("*", *text))
    valid = ingest.validation_error(cleaned).isNull()
    label = F.coalesce("speed", "download_speed").try_cast("int")
    plans = cleaned.select("run_id", "provider_id", cur.name_key(F.col("plan_name")).alias("name"), label.alias("label"), "rows", valid.alias("valid")).groupBy(
        "run_id", "provider_id", "name", "label").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("offers"), F.count_if("valid").alias("valid"))
    return plans.groupBy("run_id", "provider_id").agg(
        F.sum("rows").alias("rows"), F.sum("offers").alias("offers"), F.sum("valid").alias("valid"), F.count_if(F.col("valid") > 0).alias("plans"))


def run_log(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Log what each completed run did with each provider's offers, and return the log as stored.

    Three rows tell how many offers came in and went out: 'receive' drops copies, 'validate' unusable offers
    and 'merge' those that another offer for the same plan replaces. Enabled providers without offers have rows as well.
    Logging a run again replaces its rows.
    """
    completed, providers = _completed(spark, root), read_table(spark, root, "provider_registry")
    counts = offer_counts(read_table(spark, root, "offer_observations").join(completed, "run_id", "left_semi"), providers)
    grid = completed.select("run_id").crossJoin(providers.where("enabled").select("provider_id"))
    every = grid.join(counts, ["run_id", "provider_id"], "full").na.fill(0)
    stage = lambda name, before, after: F.struct(F.lit(name).alias("stage"), F.col(before).alias("rows_in"), F.col(after).alias("rows_out"))
    stages = F.array(stage("receive", "rows", "offers"), stage("validate", "offers", "valid"), stage("merge", "valid", "plans"))
    rows = every.select("run_id", "provider_id", F.inline(stages))
    log = RunTable(spark, store_root or fresh_dir(spark, "run_log"))
    log.save(rows.withColumn("status", F.when(F.col("rows_out") > 0, "success").otherwise("warning")), _ids(completed))
    return log.read()


def snapshot_rows(offers: DataFrame) -> DataFrame:
    """Valid offers as a snapshot keeps them, with the number of offers in their run."""
    rows = offers.select("run_id", "obs_id", "provider", "plan_name", "speed_mbps", "price", "promo_price")
    return rows.join(rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("total_plans")), "run_id")


def write_snapshot(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Keep each completed run's valid offers, first as they stood when it finished and then with those that came late.

    A run's snapshot replaces its earlier one and leaves all others alone. Runs without valid offers have an empty one.
    """
    completed = _completed(spark, root)
    offers = ingest.valid_offers(ingest.ingest_offers(read_table(spark, root, "offer_observations"))).join(
        completed.select("run_id", "finished_at"), "run_id")
    snapshots = RunTable(spark, store_root or fresh_dir(spark, "snapshots"))
    runs = _ids(completed)
    for known in (offers.where(F.col("ingested_at") <= F.col("finished_at")), offers):
        snapshots.save(snapshot_rows(known), runs)
    return snapshots.read()


def retain_alert_runs(spark: SparkSession, root: str, n: int = 100, store_root: str | None = None) -> DataFrame:
    """Add every completed run's alerts to the stored history, keep the latest ``n`` runs and count their alerts.

    Runs without alerts take a place like any other. ``newer_runs`` is 0 for the latest run.
    """
    history = RunTable(spark, store_root or fresh_dir(spark, "alert_history"))
    history.save(stream_alerts(spark, root), _ids(_completed(spark, root)))
    history.keep_latest(n)
    return alert_counts(spark, history)


def alert_counts(spark: SparkSession, history: RunTable) -> DataFrame:
    """One row for each run in the history, quiet ones included."""
    kept = history.runs()
    schema = "run_id long, newer_runs long"
    if not kept:
        return spark.createDataFrame([], "run_id long, total long, high long, medium long, low long, newer_runs long")
    runs = spark.createDataFrame([(run, len(kept) - 1 - i) for i, run in enumerate(kept)], schema)
    level = lambda name: F.count_if(F.col("severity") == name).alias(name)
    counts = history.read().groupBy("run_id").agg(F.count(F.lit(1)).alias("total"), *map(level, ("high", "medium", "low")))
    return runs.join(counts, "run_id", "left").na.fill(0).select("run_id", "total", "high", "medium", "low", "newer_runs")


def latest_alerts(spark: SparkSession, history: RunTable) -> DataFrame | None:
    """The alerts of the latest run in the history."""
    rows, runs = history.read(), history.runs()
    return None if rows is None else rows.where(F.col("run_id") == runs[-1])
