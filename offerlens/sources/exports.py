"""Catalog exports: fixed twelve-column files per provider and page, plus a
combined set per provider, in JSON and CSV.

Rows are first dealt over the tasks by ranges of provider, page and offer. So a folder
is written by one task or by a few neighbours, and the number of files follows that of the
folders, while a provider holding a large share of the rows is still written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from offerlens.session import stored

# The export layout, in column order.
EXPORT_COLUMNS = (
    ("provider", StringType()),
    ("network_type", StringType()),
    ("plan_name", StringType()),
    ("download_speed", DoubleType()),
    ("upload_speed", DoubleType()),
    ("price", DoubleType()),
    ("promo_price", DoubleType()),
    ("promo_period", StringType()),
    ("contract", StringType()),
    ("typical_evening_dl", DoubleType()),
    ("typical_evening_ul", DoubleType()),
    ("source_url", StringType()),
)
EXPORT_SCHEMA = StructType([StructField(n, t) for n, t in EXPORT_COLUMNS] + [StructField("page_key", StringType())])
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Written: an empty string as "" and a null as a blank field. Read: a quoted
# empty field comes back as this marker, then as an empty string again.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "nullValue": ""}
EMPTY_MARKER = "\u0000empty\u0000"


def export_view(offers: DataFrame) -> DataFrame:
    """The twelve export columns in order (missing ones null) plus ``page_key``."""
    cols = []
    for name, dtype in EXPORT_COLUMNS:
        src = F.col(name) if name in offers.columns else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    return offers.select(*cols, F.col("page_key").cast("string"))


def write_catalog(offers: DataFrame, root: str) -> dict[str, str]:
    """Write per-page and combined exports under ``root``; returns the folders.

    Folders are named by copies of the provider and page, so that every file holds all export columns itself.
    Combined sets also tell each offer's page, in a last column.
    """
    view = stored(export_view(offers), "export-view").withColumns({"of": F.col("provider"), "page": F.col("page_key")})
    view = view.repartitionByRange("of", "page", F.xxhash64(*view.columns))
    out = {
        "json_pages": f"{root}/json/pages",
        "csv_pages": f"{root}/csv/pages",
        "json_combined": f"{root}/json/combined",
        "csv_combined": f"{root}/csv/combined",
    }
    pages, combined = view.drop("page_key"), view.drop("page")
    pages.write.partitionBy("of", "page").option("ignoreNullFields", "false").json(out["json_pages"])
    pages.write.partitionBy("of", "page").options(**CSV_WRITE_OPTIONS).csv(out["csv_pages"])
    combined.write.partitionBy("of").option("ignoreNullFields", "false").json(out["json_combined"])
    combined.write.partitionBy("of").options(**CSV_WRITE_OPTIONS).csv(out["csv_combined"])
    return out


def read_combined_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a combined CSV export back with the export schema."""
    df = (
        spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS)
        .option("multiLine", "true").option("emptyValue", EMPTY_MARKER).csv(folder)
    )
    cols = []
    for f in EXPORT_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == EMPTY_MARKER, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
