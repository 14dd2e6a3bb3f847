"""Offer rows from captured plan API payloads.

A payload body is JSON. Only an object with a ``plans`` array yields rows; a
bare array, broken JSON or an error object yields none. Bodies are parsed once
into VARIANT, so numbers and strings stay distinguishable (a numeric zero
promo means "no promo", a text "0" does not) without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import written_number

INT_TEXT = r"^\s*[+-]?\d+\s*$"


def _field(e: Column, name: str) -> Column:
    return F.try_variant_get(e, f"$.{name}", "string")


def _field_type(e: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(e, f"$.{name}", "variant"))


def _as_int(text: Column) -> Column:
    return F.when(text.rlike(INT_TEXT), F.trim(text).try_cast("bigint"))


def offers_from_api(payloads: DataFrame) -> DataFrame:
    """One offer row per element of ``plans``, in array order, defaults applied.

    Defaults for absent or null fields: name '', networkType 'NBN', speed 0,
    downloadSpeed the speed, uploadSpeed 0, monthlyPrice 0, promoPeriod '',
    contractTerm 'No Contract'. Speeds must read as integers and the price as
    a number, else the element is dropped. The promo is null when absent,
    null, empty or a numeric zero; an unreadable promo drops the element.
    """
    parsed = payloads.select(
        "payload_id",
        "provider_id",
        "run_id",
        F.col("url").alias("source_url"),
        F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$.plans", "array<variant>")).alias("pos", "e"),
    ).filter(F.schema_of_variant("e").startswith("OBJECT"))

    e = F.col("e")
    speed_text = F.coalesce(_field(e, "speed"), F.lit("0"))
    down_text = F.coalesce(_field(e, "downloadSpeed"), speed_text)
    up_text = F.coalesce(_field(e, "uploadSpeed"), F.lit("0"))
    price_text = F.coalesce(_field(e, "monthlyPrice"), F.lit("0"))
    promo_text = _field(e, "promoPrice")
    promo_type = _field_type(e, "promoPrice")
    promo_num = written_number(promo_text)
    promo_absent = promo_text.isNull() | (promo_text == "") | ((promo_type != "STRING") & (promo_num == 0))

    rows = parsed.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "provider_id",
        "run_id",
        F.coalesce(_field(e, "name"), F.lit("")).alias("plan_name"),
        F.coalesce(_field(e, "networkType"), F.lit("NBN")).alias("network_type"),
        _as_int(speed_text).alias("speed"),
        _as_int(down_text).alias("download_speed"),
        _as_int(up_text).alias("upload_speed"),
        written_number(price_text).alias("price"),
        F.when(promo_absent, F.lit(None).cast("double")).otherwise(promo_num).alias("promo_price"),
        promo_absent.alias("_promo_absent"),
        F.coalesce(_field(e, "promoPeriod"), F.lit("")).alias("promo_period"),
        F.coalesce(_field(e, "contractTerm"), F.lit("No Contract")).alias("contract"),
        "source_url",
    )
    readable = (
        F.col("speed").isNotNull()
        & F.col("download_speed").isNotNull()
        & F.col("upload_speed").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("_promo_absent") | F.col("promo_price").isNotNull())
    )
    return rows.filter(readable).drop("_promo_absent")
