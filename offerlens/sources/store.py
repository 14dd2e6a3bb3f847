"""Parquet tables that grow by whole folders, without a table format.

Every write goes to a folder of its own and becomes visible with one small JSON
record in a manifest. Readers never see a half-written folder, a writer never
overwrites what it reads, and a write that was stopped half-way leaves a folder
that nothing refers to, so the next attempt is free to go on.

``VersionedTable`` reads as its newest version, ``BatchTable`` as all its batches
together. A ``TableSet`` holds several tables, of which one record shows new versions at the same moment.
A ``RunTable`` holds the rows of many runs, each of which can be replaced or retired alone.
A ``BucketTable`` is split by a bucket number, and a new version writes only the buckets that change.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

from offerlens.session import path_kind

MANIFEST_SCHEMA = StructType([
    StructField("version", LongType()),
    StructField("path", StringType()),
    StructField("tag", StringType()),
])
SET_SCHEMA = StructType([MANIFEST_SCHEMA["version"], MANIFEST_SCHEMA["tag"], StructField("tables", MapType(StringType(), StringType()))])
BUCKETS_SCHEMA = StructType([*MANIFEST_SCHEMA.fields, StructField("buckets", ArrayType(LongType()))])
RUNS_SCHEMA = StructType([*MANIFEST_SCHEMA.fields[:2], StructField("runs", ArrayType(LongType()))])


class _Recorded:
    schema = MANIFEST_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        if path_kind(self.spark, self.manifest_path) is None:
            return None
        return self.spark.read.schema(self.schema).json(self.manifest_path)

    def has_tag(self, tag: str) -> bool:
        m = self._manifest()
        return m is not None and not m.filter(F.col("tag") == tag).isEmpty()

    def _write(self, df: DataFrame, version: int, tag: str) -> str:
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self._record((version, path, tag))
        return path

    def _record(self, record: tuple) -> None:
        self.spark.createDataFrame([record], self.schema).coalesce(1).write.mode("append").json(self.manifest_path)


class VersionedTable(_Recorded):
    def latest(self) -> tuple[int, str] | None:
        m = self._manifest()
        row = None if m is None else m.orderBy(F.col("version").desc()).select("version", "path").first()
        return None if row is None else (int(row[0]), row[1])

    def read(self) -> DataFrame | None:
        cur = self.latest()
        return None if cur is None else self.spark.read.parquet(cur[1])

    def commit(self, df: DataFrame, tag: str = "") -> str:
        """Write ``df`` as the next version and record it; returns the version path."""
        cur = self.latest()
        return self._write(df, 1 if cur is None else cur[0] + 1, tag)


class BatchTable(_Recorded):
    """Rows added batch by batch; a batch that is delivered again adds nothing."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        if not self.has_tag(str(batch_id)):
            self._write(df, batch_id, str(batch_id))

    def _batches(self) -> list[Row]:
        m = self._manifest()
        return [] if m is None else m.collect()

    def read(self) -> DataFrame | None:
        paths = [r.path for r in self._batches()]
        return self.spark.read.parquet(*paths) if paths else None


class TableSet(_Recorded):
    """Tables that change together: readers see all tables of a commit or none."""

    schema = SET_SCHEMA

    def _records(self) -> list[Row]:
        m = self._manifest()
        return [] if m is None else sorted(m.collect(), key=lambda r: r.version)

    def commit(self, tables: dict[str, DataFrame], tag: str) -> None:
        """Write new versions of some tables; the others stay as they are."""
        version = max((r.version for r in self._records()), default=0) + 1
        paths = {name: f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:12]}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(paths[name])
        self._record((version, tag, paths))

    def read(self, name: str, tag: str | None = None) -> DataFrame | None:
        """The newest version of a table, or the one that was committed with ``tag``."""
        paths = [r.tables[name] for r in self._records() if name in r.tables and tag in (None, r.tag)]
        return self.spark.read.parquet(paths[-1]) if paths else None

    def history(self, name: str) -> DataFrame | None:
        """All versions of a table together, for tables that get the rows of one run at a time."""
        paths = [r.tables[name] for r in self._records() if name in r.tables]
        return self.spark.read.parquet(*paths) if paths else None


class BucketTable(_Recorded):
    """Rows with a ``bucket`` number. A commit replaces all rows of the buckets that it has rows of."""

    schema = BUCKETS_SCHEMA

    def _records(self) -> list[Row]:
        m = self._manifest()
        return [] if m is None else sorted(m.collect(), key=lambda r: r.version)

    def commit(self, df: DataFrame, tag: str) -> None:
        self._write(df, max((r.version for r in self._records()), default=0) + 1, tag)

    def _write(self, df: DataFrame, version: int, tag: str) -> str:
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        # Rebalanced rather than repartitioned, so that a large bucket is written by several tasks.
        df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        buckets = self.spark.read.schema(df.schema).parquet(path).select("bucket").distinct().collect()
        self._record((version, path, tag, sorted(r[0] for r in buckets)))
        return path

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The newest rows of some buckets or of all, without the bucket number; None if there are none."""
        last = {bucket: r.path for r in self._records() for bucket in r.buckets}
        paths = [f"{path}/bucket={b}" for b, path in sorted(last.items()) if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None


class RunTable(_Recorded):
    """Rows with a ``run_id``. For each run, the last save that names it counts, even if it has no rows.

    Replaced and retired rows are no longer read. Their folders stay, as readers may still be at work on them;
    ``unused`` names those that can be deleted later.
    """

    schema = RUNS_SCHEMA

    def _records(self) -> list[Row]:
        m = self._manifest()
        return [] if m is None else sorted(m.collect(), key=lambda r: r.version)

    def _live(self) -> dict[int, Row]:
        """The record that counts for each run."""
        last = {run: record for record in self._records() for run in record.runs}
        return {run: record for run, record in last.items() if record.path}

    def runs(self) -> list[int]:
        return sorted(self._live())

    def save(self, df: DataFrame, runs: list[int]) -> None:
        """Replace the rows of ``runs`` by those in ``df``."""
        version = max((r.version for r in self._records()), default=0) + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        df.where(F.col("run_id").isin(runs)).write.parquet(path)
        self._record((version, path, runs))

    def read(self) -> DataFrame | None:
        live = self._live()
        if not live:
            return None
        paths: dict[str, list[int]] = {}
        for run, record in live.items():
            paths.setdefault(record.path, []).append(run)
        parts = [self.spark.read.parquet(path).where(F.col("run_id").isin(runs)) for path, runs in paths.items()]
        return reduce(DataFrame.unionByName, parts)

    def keep_latest(self, n: int, most_folders: int = 16) -> None:
        """Retire all but the ``n`` highest runs. Rows that are spread over many folders are written anew together."""
        gone = self.runs()[: max(0, len(self.runs()) - n)]
        if gone:
            self._record((max(r.version for r in self._records()) + 1, None, gone))
        if len({r.path for r in self._live().values()}) > most_folders:
            self.save(self.read(), self.runs())

    def unused(self) -> list[str]:
        """Folders of which no row counts any more."""
        used = {r.path for r in self._live().values()}
        return sorted({r.path for r in self._records() if r.path} - used)
