"""An archive of captured pages: a record for every capture, and every different page once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.sources.store import TableSet

CAPTURE = ["source", "capture_id"]


class PageArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableSet(spark, root)

    def add(self, captures: DataFrame, fields) -> None:
        """Archive captures that aren't there yet. ``fields`` makes a column of extracted fields from one of HTML.

        ``captures`` has ``source``, ``capture_id``, ``html`` and what else a record tells. Pages are compared by hash,
        so only one capture's page of each new hash is moved.
        """
        html = F.coalesce("html", F.lit(""))
        rows = captures.withColumns({"body_id": F.when(html != "", F.sha2(html, 256)), "body_bytes": F.octet_length(html).cast("long")})
        records, bodies = self.tables.history("records"), self.tables.history("bodies")
        if records is not None:
            rows = rows.join(records.select(*CAPTURE), CAPTURE, "left_anti")
        first = rows.where("body_id is not null").groupBy("body_id").agg(F.min(F.struct(*CAPTURE)).alias("_first"))
        if bodies is not None:
            first = first.join(bodies.select("body_id"), "body_id", "left_anti")
        if rows.isEmpty():
            return
        new = rows.join(first.select("_first.*"), CAPTURE, "left_semi").select("body_id", "html", fields(F.col("html")).alias("fields"))
        self.tables.commit({"records": rows.drop("html"), "bodies": new}, tag="captures")

    def bodies(self) -> DataFrame | None:
        """Every different page with its hash and fields."""
        return self.tables.history("bodies")

    def records(self) -> DataFrame | None:
        """Every capture with the fields of its page and the number of captures that show the same page."""
        records = self.tables.history("records")
        if records is None:
            return None
        shared = records.where("body_id is not null").groupBy("body_id").agg(F.count(F.lit(1)).alias("captures_of_body"))
        return records.join(shared.join(self.bodies().select("body_id", "fields"), "body_id"), "body_id", "left")
