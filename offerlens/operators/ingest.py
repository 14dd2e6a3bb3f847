"""Conform, clean and validate raw offer rows.

Raw offers arrive as text exactly as the extractors emitted them. This module
turns them into the typed offer table every analysis reads:

* copies (rows equal in ``obs_id``) are kept once;
* five text fields are stripped of Unicode white space, the provider key is
  stripped and lower-cased;
* prices are read with the lossy ``digits`` rule, speeds with ``first_int``;
* ``speed_mbps``, the speed every analysis uses, is the first non-zero of
  download speed and speed, else 0;
* ``validation_error`` names the first failing check (name, then price, then
  speed), null for a valid row.

Everything is built-in expressions, evaluated after the dedup shuffle on ``obs_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import prices, speeds
from offerlens.functions.text import provider_key, strip_ws

TEXT_FIELDS = ("plan_name", "network_type", "promo_period", "contract", "source_url")
PRICE_FIELDS = ("price", "promo_price")
SPEED_FIELDS = ("speed", "download_speed", "upload_speed")
EVENING_FIELDS = ("typical_evening_dl", "typical_evening_ul")

# Validation messages, in the order the checks run.
MISSING_NAME = "Missing or empty plan_name"
MISSING_PRICE = "Missing price or monthly_price"
MISSING_SPEED = "Missing speed, speed_label, or download_speed"


def distinct_offers(raw: DataFrame) -> DataFrame:
    """Keep one copy of rows delivered twice (copies share ``obs_id``)."""
    return raw.dropDuplicates(["obs_id"])


def clean_offers(df: DataFrame) -> DataFrame:
    """Strip text, lower-case the provider key, parse prices and speeds.

    Each field is read inside a ``transform``, which keeps its code out of the method that
    Spark generates for the whole step. With all fields in it, that method is too long for
    the JVM to compile, and every row is interpreted.
    """
    cols: dict[str, Column] = {"provider": provider_key(F.col("provider"))}
    readers = ((TEXT_FIELDS, strip_ws), (PRICE_FIELDS, prices.digits), (SPEED_FIELDS, speeds.first_int), (EVENING_FIELDS, prices.number))
    for fields, read in readers:
        for c in fields:
            cols[c] = F.transform(F.array(c), read)[0]
    return df.withColumns(cols)


def speed_mbps(download: Column, speed: Column) -> Column:
    """First non-zero of download speed and speed, else 0."""
    return F.coalesce(F.nullif(download, F.lit(0)), F.nullif(speed, F.lit(0)), F.lit(0)).cast("double")


def validation_error(df: DataFrame) -> Column:
    """The first failing check, or null.

    A zero price counts as missing. For speed, a zero ``speed`` falls through
    to ``download_speed``, whose zero is accepted. Every field is named once, as
    a filter on the result reads it from its text again wherever it is named.
    """
    name_missing = F.coalesce("plan_name", F.lit("")) == ""
    price_missing = F.coalesce("price", F.lit(0.0)) == 0
    speed_missing = (F.coalesce("speed", F.lit(0)) == 0) & F.col("download_speed").isNull()
    return (
        F.when(name_missing, F.lit(MISSING_NAME))
        .when(price_missing, F.lit(MISSING_PRICE))
        .when(speed_missing, F.lit(MISSING_SPEED))
    )


def ingest_offers(raw: DataFrame) -> DataFrame:
    """Distinct, cleaned offers with ``speed_mbps`` and ``validation_error``."""
    cleaned = clean_offers(distinct_offers(raw))
    return cleaned.withColumns(
        {
            "speed_mbps": speed_mbps(F.col("download_speed"), F.col("speed")),
            "validation_error": validation_error(cleaned),
        }
    )


def valid_offers(ingested: DataFrame) -> DataFrame:
    return ingested.filter(F.col("validation_error").isNull())


def quarantined_offers(ingested: DataFrame) -> DataFrame:
    return ingested.filter(F.col("validation_error").isNotNull())
