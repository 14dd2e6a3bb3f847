"""Competitive comparison by speed tier.

Plans are first reduced to one row per (tier, provider): the cheapest plan by
effective price, ties to the earliest row, plus the provider's first position
in the tier. That is one aggregation with map-side partial ``min_by``, so a
provider holding a third of all rows collapses before the shuffle. Every
later step (winners, flags, rankings, focal wins and gaps) works on that
result, at most eight tiers times the number of providers.

``seq`` orders rows (first seen wins ties); ``focal`` is the provider under
analysis; ``per`` names further columns, such as the run, that keep comparisons apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.pricing import UNKNOWN_TIER, speed_range, tier_label, tier_order

BEST_FIELDS = (
    "plan_name", "speed_mbps", "effective_price", "price", "promo_price", "promo_period",
    "annual_cost", "value_score", "network_type", "contract",
)


def cheapest_plans(tiered: DataFrame, seq: str = "obs_id", per: tuple[str, ...] = ()) -> DataFrame:
    """The whole cheapest row per tier and provider, and the provider's first position.

    Rows in the 'unknown' tier leave the comparison.
    """
    rows = tiered.filter(F.col("tier") != UNKNOWN_TIER)
    return rows.groupBy(*per, "tier", "provider").agg(
        F.min_by(F.struct(*[F.col(c) for c in BEST_FIELDS], F.col(seq).alias("row_seq")),
                 F.struct(F.col("effective_price"), F.col(seq))).alias("_b"),
        F.min(seq).alias("first_seq"),
        F.count(F.lit(1)).alias("plans"),
    ).select(*per, "tier", "provider", "_b.*", "first_seq", "plans")


def _rank_in_tier(best: DataFrame, *order) -> F.Column:
    return F.row_number().over(Window.partitionBy("tier").orderBy(*order))


def tier_comparison(best: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Per tier: cheapest, dearest and best-value provider among the cheapest rows."""
    cheap = F.struct(F.col("effective_price"), F.col("first_seq"))
    dear = F.struct((-F.col("effective_price")).alias("p"), F.col("first_seq"))
    value = F.struct((-F.col("value_score")).alias("v"), F.col("first_seq"))
    agg = best.groupBy(*per, "tier").agg(
        F.min_by("provider", cheap).alias("cheapest"),
        F.min("effective_price").alias("cheapest_price"),
        F.min_by("provider", dear).alias("most_expensive"),
        F.max("effective_price").alias("most_expensive_price"),
        F.min_by("provider", value).alias("best_value"),
        F.max("value_score").alias("best_value_score"),
        F.count(F.lit(1)).alias("providers"),
    )
    t = F.col("tier")
    return agg.select(
        *per, "tier", tier_label(t).alias("tier_label"), speed_range(t).alias("speed_range"),
        tier_order(t).alias("tier_order"), "cheapest", "cheapest_price", "most_expensive",
        "most_expensive_price", "best_value", "best_value_score", "providers",
    )


def comparison_table(best: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per tier and provider with cheapest and best-value flags ('Yes' or '')."""
    j = best.join(tiers.select("tier", "tier_label", "speed_range", "tier_order", "cheapest", "best_value"), "tier")
    flag = lambda c: F.when(c, F.lit("Yes")).otherwise(F.lit(""))
    return j.select(
        F.col("tier_label").alias("tier"), "speed_range", "provider", "plan_name", "speed_mbps",
        "effective_price", F.col("price").alias("regular_price"),
        F.when(F.col("promo_price") != 0, F.col("promo_price")).alias("promo_price"),
        F.when(F.col("promo_period") != "", F.col("promo_period")).alias("promo_period"),
        "annual_cost", "value_score",
        flag(F.col("cheapest") == F.col("provider")).alias("is_cheapest"),
        flag(F.col("best_value") == F.col("provider")).alias("is_best_value"),
        "tier_order", "first_seq",
    )


def value_rankings(best: DataFrame) -> DataFrame:
    """Providers numbered 1..n per tier by value score, highest first, ties first seen."""
    rank = _rank_in_tier(best, F.col("value_score").desc(), F.col("first_seq"))
    return best.select(
        "tier", rank.alias("rank"), "provider", "value_score", "speed_mbps",
        F.col("effective_price").alias("price"),
    )


def focal_advantages(best: DataFrame, tiers: DataFrame, focal: str) -> DataFrame:
    """Tiers where ``focal`` is cheapest, with the saving against the runner-up
    (null when alone) and its percentage of the runner-up's price (1 place)."""
    others = best.filter(F.col("provider") != focal).groupBy("tier").agg(
        F.min_by("provider", F.struct("effective_price", "first_seq")).alias("next_cheapest"),
        F.min("effective_price").alias("next_price"),
    )
    mine = best.filter(F.col("provider") == focal)
    wins = mine.join(tiers.filter(F.col("cheapest") == focal).select("tier", "tier_label", "tier_order"), "tier")
    j = wins.join(others, "tier", "left")
    saving = F.col("next_price") - F.col("effective_price")
    return j.select(
        "tier", "tier_label", F.col("effective_price").alias("focal_price"),
        F.col("plan_name").alias("focal_plan"), F.col("speed_mbps").alias("focal_speed"),
        F.col("value_score").alias("focal_value_score"),
        F.bround(saving, 2).alias("savings_vs_next"),
        F.bround(F.try_divide(saving, F.col("next_price")) * 100, 1).alias("savings_pct"),
        "next_cheapest", "tier_order",
    )


def focal_gaps(best: DataFrame, tiers: DataFrame, focal: str, per: tuple[str, ...] = ()) -> DataFrame:
    """Tiers where ``focal`` is present but not cheapest, with the gap to the winner
    and its percentage of the winner's price (null when the winner is free)."""
    mine = best.filter(F.col("provider") == focal)
    lost = tiers.filter(F.col("cheapest") != focal).select(
        *per, "tier", "tier_label", "tier_order", "cheapest", "cheapest_price"
    )
    j = mine.join(lost, [*per, "tier"])
    gap = F.col("effective_price") - F.col("cheapest_price")
    return j.select(
        *per, "tier", "tier_label", F.col("effective_price").alias("focal_price"),
        F.col("plan_name").alias("focal_plan"), F.col("speed_mbps").alias("focal_speed"),
        F.col("value_score").alias("focal_value_score"),
        F.col("cheapest").alias("cheapest_competitor"),
        F.col("cheapest_price").alias("cheapest_competitor_price"),
        F.bround(gap, 2).alias("gap_amount"),
        F.bround(F.try_divide(gap, F.col("cheapest_price")) * 100, 1).alias("gap_pct"),
        "tier_order", F.col("row_seq").alias("focal_obs_id"),
    )


def tier_groups(tiered: DataFrame, seq: str = "obs_id") -> DataFrame:
    """Plans grouped by tier and provider (the 'unknown' tier included): size and
    first position."""
    return tiered.groupBy("tier", "provider").agg(
        F.count(F.lit(1)).alias("plans"), F.min(seq).alias("first_seq")
    )


def comparison_summary(groups: DataFrame, tiers: DataFrame, focal: str) -> DataFrame:
    """One row: plans analysed (unknown tier included), providers compared,
    populated tiers, focal wins, focal gaps and the win rate in percent.

    Providers are counted, not listed: the number of providers grows with the
    data, and a list would gather them all in one task. ``facets`` lists them
    as rows.
    """
    j = groups.join(tiers.select("tier", "cheapest"), "tier", "left")
    known = F.col("tier") != UNKNOWN_TIER
    mine = F.col("provider") == focal
    agg = j.agg(
        F.sum("plans").alias("total_plans_analyzed"),
        F.count_distinct(F.when(known, F.col("provider"))).alias("total_providers"),
        F.count_distinct(F.when(known, F.col("tier"))).alias("total_speed_tiers"),
        F.count_if(mine & known & (F.col("cheapest") == focal)).alias("focal_cheapest_tiers"),
        F.count_if(mine & known & (F.col("cheapest") != focal)).alias("focal_gap_tiers"),
    )
    return agg.select(
        F.coalesce(F.col("total_plans_analyzed"), F.lit(0)).alias("total_plans_analyzed"),
        "total_providers",
        "total_speed_tiers", "focal_cheapest_tiers", "focal_gap_tiers",
        F.when(F.col("total_speed_tiers") > 0,
               F.bround(F.col("focal_cheapest_tiers") / F.col("total_speed_tiers") * 100, 1))
        .otherwise(F.lit(0.0)).alias("focal_win_rate"),
    )


def facets(tiered: DataFrame) -> DataFrame:
    """The filter values of a plan table as rows: distinct non-empty networks,
    providers, and tiers present (with their band order)."""
    networks = tiered.select(F.lit("network").alias("facet"), F.col("network_type").alias("value"), F.lit(None).cast("int").alias("order"))
    providers = tiered.select(F.lit("provider").alias("facet"), F.col("provider").alias("value"), F.lit(None).cast("int").alias("order"))
    tiers = tiered.select(F.lit("tier").alias("facet"), F.col("tier").alias("value"), tier_order(F.col("tier")).alias("order"))
    both = networks.unionByName(providers).unionByName(tiers)
    return both.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def tier_leaders(best: DataFrame, focal: str) -> DataFrame:
    """Per run and tier: the cheapest provider, whether it changed since the tier's
    run before, and the price and place of ``focal``. Equal prices share a place.

    ``best`` has one row per run, tier and provider; the second window sees one
    row per run and tier.
    """
    place = F.rank().over(Window.partitionBy("run_id", "tier").orderBy("effective_price"))
    mine = F.col("provider") == focal
    leaders = best.withColumn("place", place).groupBy("run_id", "tier").agg(
        F.count(F.lit(1)).alias("providers"),
        F.min_by("provider", F.struct("effective_price", "first_seq")).alias("leader"),
        F.min("effective_price").alias("leader_price"),
        F.max(F.when(mine, F.col("effective_price"))).alias("focal_price"),
        F.max(F.when(mine, F.col("place"))).cast("bigint").alias("focal_position"),
    )
    runs = Window.partitionBy("tier").orderBy("run_id")
    changed = F.when(F.row_number().over(runs) > 1, ~F.col("leader").eqNullSafe(F.lag("leader").over(runs)))
    return leaders.withColumn("leader_changed", changed).select(
        "run_id", tier_label(F.col("tier")).alias("tier"), "providers", "leader", "leader_price", "leader_changed",
        "focal_price", "focal_position",
    )
