"""Effective price, value score, annual cost and speed tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Speed tiers: key, label, inclusive minimum and maximum Mbps, in band order.
SPEED_TIERS = (
    ("basic", "Basic", 0, 15),
    ("standard", "Standard", 16, 30),
    ("boost", "Boost", 31, 60),
    ("fast", "Fast", 61, 150),
    ("superfast", "Superfast", 151, 300),
    ("ultrafast", "Ultrafast", 301, 600),
    ("hyper", "Hyper", 601, 1000),
    ("mega", "Mega", 1001, 99999),
)
UNKNOWN_TIER = "unknown"


def tier_of(speed: Column, tiers=SPEED_TIERS) -> Column:
    """The first band holding ``speed`` (bounds inclusive), else 'unknown'.

    Bands are few and fixed, so this is a generated CASE, not a join.
    """
    expr = None
    for key, _label, lo, hi in tiers:
        cond = (speed >= lo) & (speed <= hi)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.otherwise(F.lit(UNKNOWN_TIER))


def tier_order(tier: Column, tiers=SPEED_TIERS) -> Column:
    expr = None
    for i, (key, *_rest) in enumerate(tiers):
        expr = F.when(tier == key, F.lit(i)) if expr is None else expr.when(tier == key, F.lit(i))
    return expr.otherwise(F.lit(len(tiers)))


def tier_label(tier: Column, tiers=SPEED_TIERS) -> Column:
    expr = None
    for key, label, lo, hi in tiers:
        expr = F.when(tier == key, F.lit(label)) if expr is None else expr.when(tier == key, F.lit(label))
    return expr.otherwise(F.lit("Unknown"))


def speed_range(tier: Column, tiers=SPEED_TIERS) -> Column:
    expr = None
    for key, _label, lo, hi in tiers:
        text = F.lit(f"{lo}-{hi} Mbps")
        expr = F.when(tier == key, text) if expr is None else expr.when(tier == key, text)
    return expr


def assign_tier(df: DataFrame, speed_col: str = "speed_mbps") -> DataFrame:
    return df.withColumn("tier", tier_of(F.col(speed_col)))


def effective_price(price: Column, promo: Column) -> Column:
    """The promo price if it is above 0, else the regular price (null as 0)."""
    return F.when(promo > 0, promo).otherwise(F.coalesce(price, F.lit(0.0))).cast("double")


def value_score(speed: Column, price: Column) -> Column:
    """Mbps per dollar to 2 places (half to even); 0 when the price is not above 0."""
    return F.when(price > 0, F.bround(F.try_divide(speed, price), 2)).otherwise(F.lit(0.0))


def promo_months(promo: Column, period: Column) -> Column:
    """Months at the promo price: the period's first integer capped at 12, 0 without a promo."""
    n = F.regexp_extract(period, r"(\d+)", 1).try_cast("int")
    return F.when((promo > 0) & (F.coalesce(n, F.lit(0)) > 0), F.least(n, F.lit(12))).otherwise(F.lit(0))


def annual_cost(price: Column, promo: Column, period: Column) -> Column:
    """First-year cost: promo months at the promo price, the rest at the regular price."""
    regular = F.coalesce(price, F.lit(0.0))
    m = promo_months(promo, period)
    return F.bround(
        F.when(m > 0, promo * m + regular * (F.lit(12) - m)).otherwise(regular * 12), 2
    ).cast("double")


def with_offer_pricing(df: DataFrame) -> DataFrame:
    """Adds ``effective_price``, ``value_score`` and ``annual_cost``."""
    eff = effective_price(F.col("price"), F.col("promo_price"))
    return df.withColumn("effective_price", eff).withColumns(
        {
            "value_score": value_score(F.col("speed_mbps"), F.col("effective_price")),
            "annual_cost": annual_cost(F.col("price"), F.col("promo_price"), F.col("promo_period")),
        }
    )
