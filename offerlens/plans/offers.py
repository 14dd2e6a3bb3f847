"""Jobs over the raw offer observations: ingest, history, quality, parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import periods, prices, speeds
from offerlens.operators import catalog, dedup, history, ingest, pricing
from offerlens.operators.ordering import with_global_row_number
from offerlens.sources.api import offers_from_api
from offerlens.sources.tables import RUNS, read_table


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_offers(read_table(spark, root, "offer_observations"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ingest.valid_offers(_ingested(spark, root))


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return pricing.with_offer_pricing(_valid(spark, root))


def ingest_offer_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct offer row, cleaned, with ``speed_mbps`` and ``validation_error``."""
    return _ingested(spark, root)


def offer_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Valid offers with effective price, value score and annual cost."""
    return _priced(spark, root)


def assign_tier(spark: SparkSession, root: str) -> DataFrame:
    """Valid priced offers with their speed tier ('unknown' outside every band)."""
    return pricing.assign_tier(_priced(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return history.quarantine_report(_ingested(spark, root))


def plan_price_timeline(spark: SparkSession, root: str) -> DataFrame:
    return history.plan_price_timeline(_priced(spark, root))


def plan_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return history.plan_lifecycle(history.plan_price_timeline(_priced(spark, root)))


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How much dearer or cheaper each speed tier became from one completed run to the next."""
    completed = read_table(spark, root, RUNS).where(F.col("status") == "completed")
    return history.market_price_index(history.plan_price_timeline(_priced(spark, root).join(completed, "run_id", "left_semi")))


def sort_plans(spark: SparkSession, root: str, focal: str = "korvanet") -> DataFrame:
    """Every plan ever listed, numbered: those of ``focal`` first, then by provider and by name as readers expect.

    Names follow the Unicode collation in which case doesn't matter; equal ones follow their code points, then the speed.
    """
    order = [F.col("_others"), F.col("provider").asc_nulls_last(), F.collate("plan_name", "UNICODE_CI"), F.col("plan_name"), F.col("speed_mbps")]
    plans = plan_lifecycle(spark, root).withColumn("_others", ~F.col("provider").eqNullSafe(F.lit(focal)))
    return with_global_row_number(plans, order, "position").select(
        "position", "provider", "plan_name", "speed_mbps", "first_run", "last_run", "lowest_price")


def approx_tier_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of effective price per run and tier.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across the shuffle, so a hot tier costs no more than memory for
    its sketch; accuracy 10,000 bounds the rank error at 0.01% of the group.
    """
    tiered = pricing.assign_tier(_priced(spark, root))
    q = F.percentile_approx("effective_price", [0.5, 0.9], 10000)
    return (
        tiered.groupBy("run_id", "tier")
        .agg(F.count(F.lit(1)).alias("offers"), q.alias("_q"))
        .select("run_id", "tier", "offers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_plans(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct plans (name, speed) per run and provider, with exact rows.

    A sketch of a few plans takes a few bytes and one of very many 16 KB, with a relative standard error
    below 1%. So memory and shuffle follow the offers, also with very many providers.
    """
    key = F.xxhash64("plan_name", "speed_mbps")
    return _valid(spark, root).groupBy("run_id", "provider").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(F.hll_sketch_agg(key, F.lit(14))).cast("double").alias("distinct_plans"))


def dedup_first_offers(spark: SparkSession, root: str) -> DataFrame:
    keys = ["run_id", "page_key", "plan_name", "price", "download_speed"]
    return dedup.dedup_first(_valid(spark, root), keys).select(
        "obs_id", *keys, "dropped"
    )


def dedup_best_offers(spark: SparkSession, root: str) -> DataFrame:
    keys = ["run_id", "page_key", "plan_name", "price"]
    return dedup.dedup_best(_valid(spark, root), keys)


def _distinct_raw(spark: SparkSession, root: str) -> DataFrame:
    return ingest.distinct_offers(read_table(spark, root, "offer_observations"))


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw price and promo texts under every price format, one row per field."""
    raw = _distinct_raw(spark, root).select(
        "obs_id",
        F.explode(F.array(
            F.struct(F.lit("price").alias("field"), F.col("price").alias("raw")),
            F.struct(F.lit("promo_price").alias("field"), F.col("promo_price").alias("raw")),
        )).alias("f"),
    ).select("obs_id", "f.field", "f.raw")
    text = F.col("raw")
    return raw.select(
        "obs_id", "field", "raw",
        *[fn(text).alias(name) for name, fn in prices.PRICE_FORMATS.items()],
    )


def parse_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Raw speed texts and plan names under every speed format, one row per field."""
    fields = ["speed", "download_speed", "upload_speed", "plan_name"]
    raw = _distinct_raw(spark, root).select(
        "obs_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields])).alias("f"),
    ).select("obs_id", "f.field", "f.raw")
    text = F.col("raw")
    return raw.select(
        "obs_id", "field", "raw",
        speeds.first_int(text).alias("first_int"),
        speeds.range_top(text).alias("range_top"),
        speeds.mbps(text).alias("mbps"),
        speeds.pair_down(text).alias("pair_down"),
        speeds.pair_up(text).alias("pair_up"),
    )


def parse_promo_periods(spark: SparkSession, root: str) -> DataFrame:
    raw = _distinct_raw(spark, root).select("obs_id", F.col("promo_period").alias("raw"))
    text = F.col("raw")
    return raw.select(
        "obs_id", "raw",
        *[fn(text).alias(name) for name, fn in periods.PERIOD_FORMATS.items()],
    )


def resolve_promos(spark: SparkSession, root: str) -> DataFrame:
    """Regular and promo price settled from the regular and the shown price."""
    from offerlens.functions.promos import resolve_price, resolve_promo

    raw = _distinct_raw(spark, root).select(
        "obs_id",
        prices.digits(F.col("price")).alias("regular"),
        prices.digits(F.col("promo_price")).alias("shown"),
    )
    return raw.select(
        "obs_id",
        resolve_price(F.col("regular"), F.col("shown")).alias("price"),
        resolve_promo(F.col("regular"), F.col("shown")).alias("promo_price"),
    )


def attach_provider(spark: SparkSession, root: str) -> DataFrame:
    offers = _distinct_raw(spark, root).select("obs_id", "provider", "provider_id")
    return catalog.attach_provider(offers, read_table(spark, root, "provider_registry")).select(
        "obs_id", "key", "resolved_id", "provider_name", "id_mismatch"
    )


def assign_page_key(spark: SparkSession, root: str) -> DataFrame:
    offers = _distinct_raw(spark, root).select("obs_id", "source_url", "page_key")
    return catalog.assign_page_key(offers, read_table(spark, root, "page_registry")).select(
        "obs_id", "source_url", "registry_key", "matches_own"
    )


def extract_api_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers_from_api(read_table(spark, root, "api_payloads"))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """API offers, then valid page offers, in one table numbered in source order."""
    api = offers_from_api(read_table(spark, root, "api_payloads")).select(
        F.lit("api").alias("source"), F.lit(0).alias("_src"),
        F.col("payload_id").alias("source_id"), F.col("pos").cast("bigint").alias("_pos"),
        "run_id", "provider_id", "plan_name", "price", "promo_price", "download_speed",
    )
    pages = _valid(spark, root).select(
        F.lit("page").alias("source"), F.lit(1).alias("_src"),
        F.col("obs_id").alias("source_id"), F.lit(0).cast("bigint").alias("_pos"),
        "run_id", "provider_id", "plan_name", "price", "promo_price", "download_speed", "page_key",
    )
    both = api.unionByName(pages, allowMissingColumns=True)
    numbered = with_global_row_number(both, ["_src", "source_id", "_pos"], "seq")
    return numbered.select(
        "seq", "source", "source_id", "run_id", "provider_id", "plan_name",
        "price", "promo_price", "download_speed", "page_key",
    )




def catalog_stats(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    """Plan counts and price and speed ranges of one run (default the latest
    completed run) per page, per provider and overall; zeros left out."""
    from offerlens.plans.current import latest_completed_run

    if run_id is None:
        run_id, _ = latest_completed_run(spark, root)
    raw = read_table(spark, root, "offer_observations").filter(F.col("run_id") == F.lit(run_id))
    return catalog.catalog_stats(ingest.valid_offers(ingest.ingest_offers(raw)))
