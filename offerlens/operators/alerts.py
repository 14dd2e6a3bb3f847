"""Change alerts between two snapshots of the offer catalog.

A plan is keyed by provider, name and speed (optionally network). Each
current row is compared with the last previous row of its key (greatest
``seq``). Price changes, promo changes and new plans come from one left join,
removed plans from an anti-join; both shuffle on the key, with no per-key
collection. Alerts from all rules share one wide nullable schema.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_KEY = ["provider", "plan_name", "speed_mbps"]
#: Key of alerts for many runs at once; each baseline row carries the run it is compared with.
RUN_KEY = ["run_id", *DEFAULT_KEY]
#: What alerts need of an offer.
OFFER_COLUMNS = ["obs_id", *RUN_KEY, "price", "promo_price"]
HIGH_PRICE_CHANGE = 10

ALERT_COLUMNS = (
    "run_id", "obs_id", "type", "severity", "provider", "plan_name", "speed", "old_price", "new_price", "difference", "direction",
    "old_promo", "new_promo", "price", "tier", "focal_price", "competitor", "competitor_price", "gap_amount",
    "gap_pct", "message",
)
_TYPES = {
    "run_id": "bigint", "obs_id": "bigint",
    "speed": "double", "old_price": "double", "new_price": "double", "difference": "double",
    "old_promo": "double", "new_promo": "double", "price": "double", "focal_price": "double",
    "competitor_price": "double", "gap_amount": "double", "gap_pct": "double",
}


def _dollars(c: Column) -> Column:
    """Whole dollars, rounding half to even as Python's format does."""
    return F.format_string("%.0f", F.rint(c))


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("?"))


def _plan() -> Column:
    return F.concat(_text("provider"), F.lit(", "), _text("plan_name"))


def _wide(df: DataFrame) -> DataFrame:
    return df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast(_TYPES.get(c, "string")).alias(c) for c in ALERT_COLUMNS
    ])


def _where(rows: DataFrame) -> list[str]:
    """The columns that tell which run and which offer an alert is about."""
    return [c for c in ("run_id", "obs_id") if c in rows.columns]


def last_previous(prev: DataFrame, key: list[str], seq: str = "obs_id") -> DataFrame:
    """The last previous row per key."""
    return prev.groupBy(*key).agg(
        F.max_by(F.struct(F.col("price").alias("old_price"), F.col("promo_price").alias("old_promo_raw")),
                 F.col(seq)).alias("_p")
    ).select(*key, "_p.*")


def matched(rows: DataFrame, other: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``other`` on ``key``, where null equals null."""
    there = other.select(*(F.col(k).alias(f"_{k}") for k in key), *(c for c in other.columns if c not in key))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key))
    return rows.join(there, same, how).drop(*(f"_{k}" for k in key))


def current_alerts(cur: DataFrame, prev: DataFrame, key: list[str] = DEFAULT_KEY, seq: str = "obs_id") -> DataFrame:
    """Price changes, promo changes and new plans, all from one join of the current offers with
    the last previous row of their plan."""
    j = matched(cur, last_previous(prev, key, seq).withColumn("_listed", F.lit(True)), key, "left")
    listed = F.col("_listed").isNotNull()
    old, new = F.coalesce(F.col("old_price"), F.lit(0.0)), F.coalesce(F.col("price"), F.lit(0.0))
    old_promo, new_promo = F.coalesce(F.col("old_promo_raw"), F.lit(0.0)), F.coalesce(F.col("promo_price"), F.lit(0.0))
    types = F.array_compact(F.array(
        F.when(listed & (old != new), F.lit("price_change")),
        F.when(listed & (old_promo != new_promo), F.lit("promo_change")),
        F.when(~listed, F.lit("new_plan")),
    ))
    diff = new - old
    of_price, of_promo, is_new = (F.col("type") == t for t in ("price_change", "promo_change", "new_plan"))
    was_and_is = lambda what, a, b: F.concat(F.lit(f": {what} was $"), _dollars(a), F.lit(", is now $"), _dollars(b))
    return _wide(j.withColumn("type", F.explode(types)).select(
        *_where(cur), "type",
        F.when(of_price & (F.abs(diff) >= HIGH_PRICE_CHANGE), F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        "provider", "plan_name", F.when(~of_promo, F.col("speed_mbps")).alias("speed"),
        F.when(of_price, old).alias("old_price"), F.when(of_price, new).alias("new_price"),
        F.when(of_price, F.bround(diff, 2)).alias("difference"),
        F.when(of_price, F.when(diff > 0, F.lit("increase")).otherwise(F.lit("decrease"))).alias("direction"),
        F.when(of_promo, old_promo).alias("old_promo"), F.when(of_promo, new_promo).alias("new_promo"),
        F.when(is_new, new).alias("price"),
        F.concat(_plan(), F.when(of_price, was_and_is("price", old, new)).when(of_promo, was_and_is("promotional price", old_promo, new_promo))
                 .otherwise(F.concat(F.lit(": first listed in this run, for $"), _dollars(new)))).alias("message"),
    ))


def price_changes(cur: DataFrame, prev: DataFrame, key: list[str] = DEFAULT_KEY, seq: str = "obs_id") -> DataFrame:
    return current_alerts(cur, prev, key, seq).where(F.col("type") == "price_change")


def promo_changes(cur: DataFrame, prev: DataFrame, key: list[str] = DEFAULT_KEY, seq: str = "obs_id") -> DataFrame:
    return current_alerts(cur, prev, key, seq).where(F.col("type") == "promo_change")


def new_plans(cur: DataFrame, prev: DataFrame, key: list[str] = DEFAULT_KEY, seq: str = "obs_id") -> DataFrame:
    return current_alerts(cur, prev, key, seq).where(F.col("type") == "new_plan")


def removed_plans(cur: DataFrame, prev: DataFrame, key: list[str] = DEFAULT_KEY) -> DataFrame:
    gone = matched(prev, cur.select(*key), key, "left_anti")
    price = F.coalesce(F.col("price"), F.lit(0.0))
    return _wide(gone.select(
        *_where(prev),
        F.lit("removed_plan").alias("type"), F.lit("low").alias("severity"), "provider", "plan_name",
        F.col("speed_mbps").alias("speed"), price.alias("price"),
        F.concat(_plan(), F.lit(": no longer listed, last for $"), _dollars(price)).alias("message"),
    ))


def undercut_alerts(gaps: DataFrame, focal: str) -> DataFrame:
    """One high-severity alert per tier where a competitor undercuts ``focal``."""
    return _wide(gaps.select(
        *(c for c in ("run_id",) if c in gaps.columns), F.col("focal_obs_id").alias("obs_id"),
        F.lit("focal_undercut").alias("type"), F.lit("high").alias("severity"),
        F.col("tier_label").alias("tier"), "focal_price",
        F.col("cheapest_competitor").alias("competitor"),
        F.col("cheapest_competitor_price").alias("competitor_price"), "gap_amount", "gap_pct",
        F.concat(F.col("tier_label"), F.lit(": "), _text("cheapest_competitor"), F.lit(" asks $"),
                 _dollars(F.col("cheapest_competitor_price")), F.lit(f", {focal} $"), _dollars(F.col("focal_price"))).alias("message"),
    ))


def run_alerts(cur: DataFrame, prev: DataFrame | None, gaps: DataFrame | None, focal: str,
               key: list[str] = DEFAULT_KEY, seq: str = "obs_id") -> DataFrame:
    """All alerts of one run. Without a previous snapshot only undercut alerts fire."""
    parts = []
    if prev is not None:
        parts += [current_alerts(cur, prev, key, seq), removed_plans(cur, prev, key)]
    if gaps is not None:
        parts.append(undercut_alerts(gaps, focal))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_summary(alerts: DataFrame) -> DataFrame:
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"),
    )
