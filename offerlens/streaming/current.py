"""Keep the current-plan table up to date as offer rows land.

Each micro-batch is cleaned and validated; invalid rows go to a quarantine
table, valid rows are reduced to one winner per plan key (latest
observation, ties to the highest ``obs_id``) and merged into the current table,
in which plans keep their ids. Each row there remembers the observation it comes
from, so the merge is a maximum: rows that come late or twice, the order of files
and the cut into batches make no difference.

The table is split into buckets by provider and speed. A batch reads and writes
only the buckets of its own plans, however large the table is. Every step is recorded under
its batch id, so a batch that is delivered again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators import current as cur
from offerlens.operators import ingest
from offerlens.session import stored
from offerlens.sources.store import BatchTable, BucketTable
from offerlens.streaming.common import run_batches


#: Up to this many folders, Spark lists a table's files without a job of its own.
BUCKETS = 32


class CurrentPlanStream:
    def __init__(self, spark: SparkSession, base: DataFrame, providers: DataFrame, work: str, buckets: int = BUCKETS):
        self.base = base
        self.providers = providers
        self.buckets = buckets
        self.published = BucketTable(spark, f"{work}/current")
        self.quarantine = BatchTable(spark, f"{work}/quarantine")

    def bucket(self) -> Column:
        """Rows of one plan key always share a bucket."""
        key = F.xxhash64(F.col("provider_id").cast("long"), F.col("speed_label").cast("long"))
        return F.pmod(key, F.lit(self.buckets)).cast("long")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if self.published.has_tag(tag):
            return
        if not self.published.has_tag("base"):
            base = self.base.select(*cur.CURRENT_COLUMNS, F.lit(None).cast("long").alias("obs_id"))
            self.published.commit(base.withColumn("bucket", self.bucket()), "base")
        cleaned = ingest.ingest_offers(batch).persist()
        try:
            self.quarantine.add(ingest.quarantined_offers(cleaned), batch_id)
            valid = cur.resolve_provider_ids(ingest.valid_offers(cleaned), self.providers)
            newest = ["last_checked", "obs_id"]
            rows = stored(cur.latest_per_key(cur.to_current_rows(valid, F.col("scraped_at")), newest), "batch-plans")
            touched = [r[0] for r in rows.select(self.bucket()).distinct().collect()]
            before = self.published.read(touched)
            before = self.base.limit(0).withColumn("obs_id", F.lit(None).cast("long")) if before is None else before
            observed = before.where("obs_id is not null").select(*rows.columns)
            winners = cur.latest_per_key(rows.unionByName(observed), newest)
            merged = cur.merge_part(before, winners, self._highest_id())
            self.published.commit(merged.withColumn("bucket", self.bucket()), tag)
        finally:
            cleaned.unpersist()

    def _highest_id(self) -> int:
        table = self.published.read()
        return 0 if table is None else table.agg(F.max("plan_id")).first()[0] or 0

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_batches(stream, self.process, checkpoint, available_now)

    def current(self) -> DataFrame:
        """The last published version, at first the table as it was stored."""
        published = self.published.read()
        return self.base if published is None else published.select(*cur.CURRENT_COLUMNS)
