"""Reading the monitoring tables.

Every table is one Parquet dataset under a root folder, named after the table.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The run table.
RUNS = "scrape_runs"
TABLES = (
    "provider_registry",
    "page_registry",
    RUNS,
    "offer_observations",
    "current_plans",
    "captured_pages",
    "api_payloads",
    "endpoint_probes",
    "detail_pages",
    "script_assets",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One monitoring table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))
