"""Settling regular and promotional price when a card shows one price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_price(regular: Column, shown: Column) -> Column:
    """The regular price if above 0, else the shown price."""
    return F.when(regular > 0, regular).otherwise(shown)


def resolve_promo(regular: Column, shown: Column) -> Column:
    """The shown price stays a promo only beside a positive regular price,
    when it is above 0 and differs from it."""
    keep = (regular > 0) & (shown > 0) & (shown != regular)
    return F.when(keep, shown)
