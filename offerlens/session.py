"""Session helpers: a tuned builder for local runs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "offerlens", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with AQE on, UTC time and the UI off; used by the CLI and tests.

    On a cluster, pass no master and size ``partitions`` to the data (about
    128 MB of shuffle data per partition); AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, table versions and exports.

    Reads ``spark.checkpoint.dir`` from the session (the cluster names a shared
    folder there). Only when it is unset in a local run, a fresh temporary
    folder is made and registered as the checkpoint folder; on a cluster the
    setting is required, because executors cannot see each other's local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="offerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared work folder and read it back.

    Cuts the lineage, so neither later steps nor a lost executor repeat the work.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work root for one job run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'folder', 'file' or None if nothing is there, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return None
    return "folder" if store.getFileStatus(where).isDirectory() else "file"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by local file APIs."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
