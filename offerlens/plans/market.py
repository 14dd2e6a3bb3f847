"""One run from captured offers to everything an analyst needs.

All results of a run are written first and shown together by one commit. A job that stops half-way leaves the
market as it was, and a run that is already there is not worked on again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import alerts, compare, pricing, roi
from offerlens.operators import current as cur
from offerlens.plans.analysis import DEFAULT_FOCAL
from offerlens.plans.current import latest_completed_run, run_time
from offerlens.plans.sources import preferred_offers
from offerlens.session import fresh_dir, stored
from offerlens.sources.store import TableSet
from offerlens.sources.tables import read_table

COMPARISON = ("tier string, provider_id bigint, provider_key string, plan_name string, speed_mbps double, effective_price double, "
              "regular_price double, annual_cost double, value_score double, is_cheapest string, is_best_value string")


def compared(offers: DataFrame, providers: DataFrame) -> DataFrame:
    """The cheapest offer of each provider in each speed tier, providers told apart by their id."""
    best = compare.cheapest_plans(offers.withColumn("provider", F.col("provider_id")))
    table = compare.comparison_table(best, compare.tier_comparison(best)).withColumnRenamed("provider", "provider_id")
    names = [x.split()[0] for x in COMPARISON.split(", ")]
    return table.join(providers, "provider_id", "left").select(*names)


def run_changes(offers: DataFrame, baseline: DataFrame | None, focal: str) -> DataFrame:
    """Alerts of a run against the offers kept of the run before, and where ``focal`` is undercut."""
    plain = lambda rows: rows.withColumns({"seq": F.col("obs_id"), "obs_id": F.col("obs_id.source_id")})
    offers = plain(offers)
    best = compare.cheapest_plans(offers, seq="seq")
    gaps = compare.focal_gaps(best, compare.tier_comparison(best), focal).withColumn("focal_obs_id", F.col("focal_obs_id.source_id"))
    before = None if baseline is None else plain(baseline).drop("run_id")
    return alerts.run_alerts(offers.drop("run_id"), before, gaps, focal, seq="seq")


def provider_log(offers: DataFrame, providers: DataFrame, run_id) -> DataFrame:
    """What the run got from each enabled provider and from any other with offers; 'warning' without a valid one."""
    counts = offers.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(F.col("validation_error").isNull()).alias("valid_offers"))
    enabled = providers.where("enabled").select("provider_id")
    return enabled.join(counts, "provider_id", "full").na.fill(0).select(
        F.lit(run_id).cast("long").alias("run_id"), "provider_id", "offers", "valid_offers",
        F.when(F.col("valid_offers") > 0, "success").otherwise("warning").alias("status"))


def refresh_market(spark: SparkSession, root: str, run_id=None, store_root: str | None = None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Bring the market in ``store_root`` up to a run (default the latest completed one) and return its tier comparison.

    The store is a ``TableSet`` with ``current``, ``comparison``, ``ranking``, ``alerts``, ``baseline``, ``quarantine`` and ``log``.
    A run without a valid offer only adds to the last two. New plans are merged into the store's current table, at first into
    that of ``root``.
    """
    run_id = latest_completed_run(spark, root)[0] if run_id is None else run_id
    market = TableSet(spark, store_root or fresh_dir(spark, "market"))
    tag = f"run={run_id}"
    if not market.has_tag(tag):
        market.commit(_results(spark, root, run_id, market, focal), tag)
    found = market.read("comparison", tag)
    return spark.createDataFrame([], COMPARISON) if found is None else found


def _results(spark: SparkSession, root: str, run_id, market: TableSet, focal: str) -> dict[str, DataFrame]:
    """The tables that change with a run."""
    registry = read_table(spark, root, "provider_registry")
    offers = stored(preferred_offers(spark, root, run_id), "run-offers")
    results = {"quarantine": offers.where("validation_error is not null"), "log": provider_log(offers, registry, run_id)}
    valid = offers.where("validation_error is null")
    if valid.isEmpty():
        return results
    keys = registry.select("provider_id", "provider_key")
    plans = pricing.assign_tier(pricing.with_offer_pricing(valid.join(keys, "provider_id", "left").withColumn(
        "provider", F.coalesce("provider_key", F.col("provider_id").cast("string"))).drop("provider_key")))
    plans = stored(plans, "run-plans")
    finished = run_time(spark, root, run_id)
    current = market.read("current")
    current = read_table(spark, root, "current_plans") if current is None else current
    return results | {
        "current": cur.upsert_current(current, cur.to_current_rows(valid, F.lit(finished))),
        "comparison": compared(plans, keys), "ranking": roi.relative_roi(roi.rank_roi(roi.roi_table(plans))),
        "alerts": run_changes(plans, market.read("baseline"), focal).withColumn("run_id", F.lit(run_id).cast("long")), "baseline": plans}
