"""Lookups against the provider and page registries.

Registries are small dimensions; the joins carry no hint, so Catalyst
broadcasts them only while their measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import provider_key


def attach_provider(offers: DataFrame, providers: DataFrame) -> DataFrame:
    """Resolve each row's provider key to an id (0 when unregistered) and name."""
    reg = providers.select(
        F.col("provider_key").alias("_reg_key"),
        F.col("provider_id").alias("_reg_id"),
        F.col("provider_name").alias("_reg_name"),
    )
    keyed = offers.withColumn("key", provider_key(F.col("provider")))
    joined = keyed.join(reg, keyed["key"] == reg["_reg_key"], "left")
    resolved = F.coalesce(F.col("_reg_id"), F.lit(0)).cast("bigint")
    return joined.withColumns(
        {
            "resolved_id": resolved,
            "provider_name": F.col("_reg_name"),
            "id_mismatch": F.coalesce(F.col("provider_id").isNotNull() & (F.col("provider_id") != resolved), F.lit(False)),
        }
    ).drop("_reg_key", "_reg_id", "_reg_name")


def assign_page_key(offers: DataFrame, pages: DataFrame) -> DataFrame:
    """The registered page whose URL equals ``source_url`` exactly, else null."""
    reg = pages.groupBy(F.col("url").alias("_reg_url")).agg(F.min("page_key").alias("registry_key"))
    joined = offers.join(reg, offers["source_url"] == reg["_reg_url"], "left").drop("_reg_url")
    return joined.withColumn(
        "matches_own", F.coalesce(F.col("registry_key") == F.col("page_key"), F.lit(False))
    )


def endpoint_catalog(probes: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider and URL: probe count, whether any probe answered JSON, last status.

    Any status counts; a null ``has_json`` (unreachable) counts as false. The
    last status is that of the latest probe, ties to the highest probe id.
    """
    agg = probes.groupBy("provider_id", "url").agg(
        F.count(F.lit(1)).alias("probes"),
        F.max(F.coalesce(F.col("has_json"), F.lit(False))).alias("answered_json"),
        F.max_by("status", F.struct("probed_at", "probe_id")).alias("last_status"),
    )
    reg = providers.select("provider_id", "provider_key")
    return agg.join(reg, "provider_id", "left").select(
        "provider_id", "provider_key", "url", "probes", "answered_json", F.col("last_status").cast("int")
    )


def catalog_stats(plans: DataFrame, skip_zero: bool = True) -> DataFrame:
    """Counts with price and speed ranges per page, per provider and overall.

    One ``rollup`` over (provider, page_key): partial aggregates are combined
    map-side, so a provider with a third of all rows costs no single task
    more than its share. ``level`` is 'page', 'provider' or 'all'. With
    ``skip_zero`` the ranges ignore zero prices and speeds, as a dashboard
    shows them; without it zeros count, as a console listing shows them.
    """
    def ranged(c: str):
        v = F.col(c)
        return F.when(v != 0, v) if skip_zero else v

    agg = plans.rollup("provider", "page_key").agg(
        F.count(F.lit(1)).alias("plans"),
        F.min(ranged("price")).alias("min_price"),
        F.max(ranged("price")).alias("max_price"),
        F.min(ranged("speed_mbps")).alias("min_speed"),
        F.max(ranged("speed_mbps")).alias("max_speed"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, F.lit("page")).when(F.col("_g") == 1, F.lit("provider")).otherwise(F.lit("all"))
    return agg.withColumn("level", level).drop("_g")
