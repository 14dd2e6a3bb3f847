"""Analysis jobs over one run's valid offers: tier comparison, value ranking, alerts.

The run defaults to the latest completed run; the focal provider (the one
under analysis) is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import alerts, compare, ingest, pricing, roi
from offerlens.operators.ordering import with_global_row_number
from offerlens.session import stored
from offerlens.sources.tables import RUNS, read_table

DEFAULT_FOCAL = "korvanet"


def completed_runs(spark: SparkSession, root: str, n: int = 2) -> list:
    """The latest ``n`` completed run ids, newest first."""
    rows = (
        read_table(spark, root, RUNS).filter(F.col("status") == "completed")
        .orderBy(F.col("run_id").desc()).select("run_id").limit(n).collect()
    )
    return [r[0] for r in rows]


def run_plans(spark: SparkSession, root: str, run_id) -> DataFrame:
    """Valid, priced and tiered offers of one run."""
    raw = read_table(spark, root, "offer_observations").filter(F.col("run_id") == F.lit(run_id))
    return pricing.assign_tier(pricing.with_offer_pricing(ingest.valid_offers(ingest.ingest_offers(raw))))


def _latest(spark, root, run_id):
    return run_id if run_id is not None else completed_runs(spark, root, 1)[0]


def _comparison(spark, root, run_id):
    plans = run_plans(spark, root, _latest(spark, root, run_id))
    best = compare.cheapest_plans(plans)
    return plans, best, compare.tier_comparison(best)


def cheapest_plans(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    return _comparison(spark, root, run_id)[1]


def tier_comparison(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    return _comparison(spark, root, run_id)[2].orderBy("tier_order")


def comparison_table(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    _, best, tiers = _comparison(spark, root, run_id)
    return compare.comparison_table(best, tiers).orderBy("tier_order", "first_seq").drop("tier_order", "first_seq")


def value_rankings(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    _, best, _ = _comparison(spark, root, run_id)
    return compare.value_rankings(best)


def focal_advantages(spark: SparkSession, root: str, run_id=None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    _, best, tiers = _comparison(spark, root, run_id)
    return compare.focal_advantages(best, tiers, focal).orderBy("tier_order").drop("tier_order")


def focal_gaps(spark: SparkSession, root: str, run_id=None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    _, best, tiers = _comparison(spark, root, run_id)
    return compare.focal_gaps(best, tiers, focal).orderBy("tier_order").drop("tier_order", "focal_obs_id")


def comparison_summary(spark: SparkSession, root: str, run_id=None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    plans, _, tiers = _comparison(spark, root, run_id)
    return compare.comparison_summary(compare.tier_groups(plans), tiers, focal)


def roi_ranking(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    """Every plan of the run ranked by Mbps per dollar, with its share of the best."""
    plans = run_plans(spark, root, _latest(spark, root, run_id))
    return roi.relative_roi(roi.rank_roi(roi.roi_table(plans)))


def best_value_per_provider(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    return roi.best_value_per_provider(roi.roi_table(run_plans(spark, root, _latest(spark, root, run_id))))


def roi_summary(spark: SparkSession, root: str, run_id=None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    return roi.roi_summary(roi.roi_table(run_plans(spark, root, _latest(spark, root, run_id))), focal)


def run_alerts(spark: SparkSession, root: str, run_id=None, previous_run=None,
               focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Alerts of a run against the completed run before it: price, promo, new,
    removed, and undercuts of the focal provider."""
    run_id = _latest(spark, root, run_id)
    if previous_run is None:
        earlier = (F.col("status") == "completed") & (F.col("run_id") < run_id)
        previous_run = read_table(spark, root, RUNS).where(earlier).agg(F.max("run_id")).first()[0]
    plans = stored(alert_plans(spark, root).where(F.col("run_id").isin([r for r in (run_id, previous_run) if r is not None])), "run-plans")
    cur = plans.where(F.col("run_id") == run_id)
    prev = None if previous_run is None else plans.where(F.col("run_id") == previous_run).withColumn("run_id", F.lit(run_id))
    return alerts.run_alerts(cur, prev, undercuts(cur, focal), focal, alerts.RUN_KEY)


def alert_plans(spark: SparkSession, root: str) -> DataFrame:
    """Valid, priced and tiered offers of all runs, with the columns that alerts and comparisons read."""
    raw = read_table(spark, root, "offer_observations")
    plans = pricing.assign_tier(pricing.with_offer_pricing(ingest.valid_offers(ingest.ingest_offers(raw))))
    return plans.select(*dict.fromkeys([*alerts.OFFER_COLUMNS, "tier", *compare.BEST_FIELDS]))


def undercuts(plans: DataFrame, focal: str) -> DataFrame:
    """Per run, the tiers in which another provider is cheaper than ``focal``."""
    # Both sides of the comparison read these few rows.
    best = stored(compare.cheapest_plans(plans, per=("run_id",)), "cheapest-plans")
    return compare.focal_gaps(best, compare.tier_comparison(best, per=("run_id",)), focal, per=("run_id",))


def alert_summary(spark: SparkSession, root: str, run_id=None, focal: str = DEFAULT_FOCAL) -> DataFrame:
    return alerts.alert_summary(run_alerts(spark, root, run_id, focal=focal))


def facets(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    """Filter values of the latest run's plans: networks, providers and tiers."""
    return compare.facets(run_plans(spark, root, _latest(spark, root, run_id)))


def filter_plans(spark: SparkSession, root: str, run_id=None, network: str | None = "NBN",
                 min_price: float | None = 50, max_price: float | None = 100, min_speed: float | None = 25,
                 max_speed: float | None = 250, sort: str = "price", ascending: bool = True) -> DataFrame:
    """The run's valid offers on one network within price and download bounds, numbered in sort order.

    Bounds are inclusive and None leaves a filter out. A missing speed counts as 0, in
    sorting as well; offers equal in the sort column follow their ``obs_id``.
    """
    raw = read_table(spark, root, "offer_observations").where(F.col("run_id") == _latest(spark, root, run_id))
    plans = ingest.valid_offers(ingest.ingest_offers(raw))
    speed = F.coalesce("download_speed", F.lit(0))
    tests = [(network, F.col("network_type") == network), (min_price, F.col("price") >= min_price),
             (max_price, F.col("price") <= max_price), (min_speed, speed >= min_speed), (max_speed, speed <= max_speed)]
    for bound, kept in tests:
        plans = plans if bound is None else plans.where(kept)
    is_text = dict(plans.dtypes)[sort] == "string"
    order = F.coalesce(sort, F.lit("" if is_text else 0))
    order_by = [F.col("_order") if ascending else F.desc("_order"), F.col("obs_id")]
    numbered = with_global_row_number(plans.withColumn("_order", order), order_by, "position")
    return numbered.select("obs_id", "position", "provider", "plan_name", "network_type", "download_speed", "price", "promo_price")


def filter_roi(spark: SparkSession, root: str, run_id=None, providers: list[str] | None = None,
               tiers: list[str] | None = ("Fast", "Superfast", "Ultrafast"), max_budget: float = 90,
               min_speed: float = 100) -> DataFrame:
    """The value ranking for one customer, numbered anew and with each plan's place in the whole ranking.

    None leaves providers or tiers open, an empty list matches nothing, and a budget of 0 is no limit.
    """
    ranked = roi_ranking(spark, root, run_id).select(
        "obs_id", F.col("rank").alias("overall_position"), "provider", "plan_name",
        pricing.tier_label(F.col("tier")).alias("tier"), F.col("speed").alias("speed_mbps"), "effective_price",
        F.col("roi_effective").alias("value_score"),
    ).where(F.col("speed_mbps") >= min_speed)
    for column, chosen in (("provider", providers), ("tier", tiers)):
        ranked = ranked if chosen is None else ranked.where(F.col(column).isin(list(chosen)))
    ranked = ranked.where(F.col("effective_price") <= max_budget) if max_budget else ranked
    return with_global_row_number(ranked, ["overall_position"], "position").select(
        "obs_id", "position", "overall_position", "provider", "plan_name", "tier", "speed_mbps", "effective_price", "value_score")


def tier_leader_history(spark: SparkSession, root: str, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """The cheapest provider of each tier in every completed run, and where ``focal`` stood."""
    completed = read_table(spark, root, RUNS).where(F.col("status") == "completed").select("run_id")
    plans = alert_plans(spark, root).join(completed, "run_id", "left_semi")
    return compare.tier_leaders(compare.cheapest_plans(plans, per=("run_id",)), focal)
