"""Price, speed, period and promo formats on hand-picked texts, odd ones included."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from offerlens.functions import caps, periods, prices, promos, speeds
from offerlens.functions.text import strip_ws


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


@pytest.mark.parametrize("fmt,text,want", [
    ("digits", "$1,299.00", 1299.0), ("digits", "-5", 5.0), ("digits", "$89 for 6 months", 896.0),
    ("digits", "1.2.3", None), ("digits", "free", None), ("digits", "", None), ("digits", None, None),
    ("loose", "AUD 79.95/mth", 79.95), ("loose", "Price: .", None), ("loose", "$ 1,299.00", 1.0),
    ("number", "$ 89.50 now", 89.5), ("dollar", "$ 49 /month", 49.0), ("dollar", "49", None),
    ("per_month", "only $64/mth", 64.0), ("then", "then $75/month", 75.0),
    ("then", "then 88.99 /mth", 88.99), ("split_cents", "$64/mth.99", 64.99),
    ("split_cents", "$64.99/mth", 64.99), ("split_cents", "$64/mth", 64.0),
    ("split_cents", "from $ 64 /mth .99 only", 64.99), ("then", "then $75.50", 75.5), ("then", "then 75", None),
])
def test_price_formats(spark, fmt, text, want):
    assert _eval(spark, [text], prices.PRICE_FORMATS[fmt]) == [want]


@pytest.mark.parametrize("fn,text,want", [
    (speeds.first_int, "1 Gbps", 1), (speeds.first_int, "1,000", 1), (speeds.first_int, "5G Home 100", 5),
    (speeds.first_int, "fast", None), (speeds.range_top, "2-23", 23), (speeds.range_top, " 8-20 Mbps", 20),
    (speeds.range_top, "300", 300), (speeds.mbps, "0.8Mbps", 0.8), (speeds.mbps, "50 mbps", 50.0),
    (speeds.pair_down, "NBN 100/20 Mbps", 100), (speeds.pair_up, "NBN 100/20 Mbps", 20),
])
def test_speed_formats(spark, fn, text, want):
    assert _eval(spark, [text], fn) == [want]


@pytest.mark.parametrize("fmt,text,want", [
    ("any", "6 Mths", "6 months"), ("any", "First 3 mths", "3 months"), ("any", "", ""), ("any", None, None),
    ("for", "For 12 months", "12 months"), ("for", "for 1 month", "1 months"), ("for", "FOR 6 months", ""),
    ("first_or_for", "First 3 months", "3 months"), ("first_or_for", "6 months", ""),
])
def test_period_formats(spark, fmt, text, want):
    assert _eval(spark, [text], periods.PERIOD_FORMATS[fmt]) == [want]


def test_resolve_promos(spark):
    df = spark.createDataFrame(
        [(89.0, 69.0), (0.0, 69.0), (None, 69.0), (89.0, 89.0), (89.0, None), (None, None), (89.0, 0.0)],
        "regular double, shown double",
    )
    got = [tuple(r) for r in df.select(
        promos.resolve_price(F.col("regular"), F.col("shown")), promos.resolve_promo(F.col("regular"), F.col("shown"))
    ).collect()]
    assert got == [(89.0, 69.0), (69.0, None), (69.0, None), (89.0, None), (89.0, None), (None, None), (89.0, None)]


@pytest.mark.parametrize("text,cap,gb", [
    ("500 GB DATA included", "500 GB DATA", 500.0), ("1.5tb data", "1.5TB DATA", 1500.0),
    ("Includes modem, unlimited data", "UNLIMITED", None), ("no allowance", None, None),
])
def test_data_caps(spark, text, cap, gb):
    df = spark.createDataFrame([(text,)], "t string").select(caps.data_cap(F.col("t")).alias("c"))
    row = df.select("c", caps.data_cap_gb(F.col("c"))).first()
    assert (row[0], row[1]) == (cap, gb)


def test_stripping_takes_no_longer_with_wide_gaps(spark):
    """White space goes at both ends as in Python; the gap in a made-up text costs nothing."""
    spaces = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
    gap = "a" + " " * 400_000 + "b"
    start = time.monotonic()
    assert _eval(spark, [f"{spaces}x{spaces}y{spaces}", gap, spaces, "", None], strip_ws) == [f"x{spaces}y", gap, "", "", None]
    assert time.monotonic() - start < 20
