"""Links of captured pages, made absolute against the page URL."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from offerlens.functions.shipping import ship_package
from offerlens.operators.elements import attr, has_attr

ABSOLUTE = r"(?i)^https?://"


@pandas_udf(StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """Standard relative-reference resolution (Arrow-batched); a malformed reference stays as it is."""

    def resolved(b, r):
        try:
            return r if r is None or b is None else urljoin(b, r)
        except ValueError:
            return r

    return pd.Series([resolved(b, r) for b, r in zip(base, ref)])


def extract_links(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Every ``a[href]`` in document order (``pos`` from 0), duplicates kept."""
    ship_package()
    links = elements.filter((F.col("tag") == "a") & has_attr("href")).select(
        "capture_id", "node_id", attr("href").alias("href")
    )
    with_base = links.join(pages.select("capture_id", F.col("url").alias("_base")), "capture_id")
    pos = F.row_number().over(Window.partitionBy("capture_id").orderBy("node_id")) - 1
    url = F.when(F.col("href").rlike(ABSOLUTE), F.col("href")).otherwise(resolve_url(F.col("_base"), F.col("href")))
    return with_base.select("capture_id", pos.cast("int").alias("pos"), "href", url.alias("url"))
