"""Jobs that hold offers of the plan API against those read from pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import prices
from offerlens.functions.text import strip_ws
from offerlens.operators import catalog, ingest
from offerlens.sources.api import offers_from_api
from offerlens.sources.tables import RUNS, read_table

NEGATIVE_SPEED = "Negative speed"


def _run_rows(table: DataFrame, run_id) -> DataFrame:
    return table if run_id is None else table.where(F.col("run_id") == F.lit(run_id))


def _page_offers(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    """Distinct raw page offers, each with its own provider id or that of its provider key."""
    offers = ingest.distinct_offers(_run_rows(read_table(spark, root, "offer_observations"), run_id))
    named = catalog.attach_provider(offers, read_table(spark, root, "provider_registry"))
    return named.withColumn("provider_id", F.coalesce("provider_id", "resolved_id")).select(*offers.columns)


def _api_offers(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    return offers_from_api(_run_rows(read_table(spark, root, "api_payloads"), run_id))


def prefer_source(spark: SparkSession, root: str) -> DataFrame:
    """Per run and provider the offers of the plan API, or where it gave none, those read from pages."""
    api = _api_offers(spark, root).select(
        F.lit("api").alias("source"), F.col("payload_id").alias("source_id"), "pos", "run_id", "provider_id", "plan_name", "price")
    pages = _page_offers(spark, root).select(
        F.lit("page").alias("source"), F.col("obs_id").alias("source_id"), F.lit(0).alias("pos"), "run_id", "provider_id",
        "plan_name", prices.digits(F.col("price")).alias("price"))
    answered = api.select("run_id", "provider_id").distinct()
    return api.unionByName(pages.join(answered, ["run_id", "provider_id"], "left_anti").select(*api.columns))


def preferred_offers(spark: SparkSession, root: str, run_id) -> DataFrame:
    """One run's offers of the preferred source, cleaned and checked, with all that later steps need.

    ``obs_id`` puts them in order: offers of the plan API first, then by payload or observation, then by position.
    The API's numbers are taken as they are.
    """
    order = lambda source, number, pos: F.struct(F.lit(source).alias("source"), F.col(number).alias("source_id"), pos.cast("int").alias("pos"))
    api = _api_offers(spark, root, run_id).withColumns({c: strip_ws(F.col(c)) for c in ingest.TEXT_FIELDS})
    negative = (F.col("speed") < 0) | (F.col("download_speed") < 0)
    api = api.withColumns({
        "obs_id": order("api", "payload_id", F.col("pos")), "speed_mbps": ingest.speed_mbps(F.col("download_speed"), F.col("speed")),
        "validation_error": F.coalesce(ingest.validation_error(api), F.when(F.col("price") < 0, ingest.MISSING_PRICE), F.when(negative, NEGATIVE_SPEED))})
    pages = ingest.ingest_offers(_page_offers(spark, root, run_id)).withColumn("obs_id", order("page", "obs_id", F.lit(0)))
    columns = ["obs_id", "run_id", "provider_id", *ingest.TEXT_FIELDS, *ingest.PRICE_FIELDS, *ingest.SPEED_FIELDS, "speed_mbps", "validation_error"]
    return api.select(*columns).unionByName(pages.join(api.select("provider_id").distinct(), "provider_id", "left_anti").select(*columns))


def source_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Plans that both sources list in a run, with the lowest regular price of each and their difference."""
    key = ["run_id", "provider_id", "plan_name", "speed_mbps"]
    down = F.col("download_speed")
    api = _api_offers(spark, root).where(F.col("price") > 0).select(
        "run_id", "provider_id", strip_ws(F.col("plan_name")).alias("plan_name"),
        F.when(down > 0, down).otherwise(F.col("speed")).cast("double").alias("speed_mbps"), "price")
    pages = ingest.valid_offers(ingest.ingest_offers(_page_offers(spark, root)))
    lowest = lambda offers, name: offers.where(F.col("plan_name") != "").groupBy(*key).agg(F.min("price").alias(name))
    difference = F.round(F.col("page_price") - F.col("api_price"), 2)
    return lowest(api, "api_price").join(lowest(pages, "page_price"), key).select(
        *key, "api_price", "page_price", difference.alias("difference"), (difference == 0).alias("agrees"))


def provider_run_status(spark: SparkSession, root: str) -> DataFrame:
    """What every run got from every enabled provider: pages, failures, offers and a status.

    'success' with any offer, else 'error' with any failed page, else 'warning'. The result is the
    whole grid of runs and providers, so that a provider nobody captured shows as well.
    """
    key = ["run_id", "provider_id"]
    counted = lambda rows, **counts: rows.groupBy(*key).agg(*(c.alias(n) for n, c in counts.items()))
    one = F.count(F.lit(1))
    pages = counted(read_table(spark, root, "captured_pages"), pages=one, failed_pages=F.count_if(F.col("status") != 200))
    offers = counted(ingest.ingest_offers(_page_offers(spark, root)),
                     page_offers=one, valid_offers=F.count_if(F.col("validation_error").isNull()))
    api = counted(_api_offers(spark, root), api_offers=one)
    enabled = read_table(spark, root, "provider_registry").where("enabled").select("provider_id", "provider_key")
    grid = read_table(spark, root, RUNS).select("run_id").crossJoin(enabled)
    status = F.when((F.col("page_offers") > 0) | (F.col("api_offers") > 0), "success").when(F.col("failed_pages") > 0, "error")
    return (
        grid.join(pages, key, "left").join(offers, key, "left").join(api, key, "left").na.fill(0)
        .select(*key, "provider_key", "pages", "failed_pages", "page_offers", "valid_offers", "api_offers",
                status.otherwise("warning").alias("status"))
    )
