"""The offer table as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerlens.session import path_kind


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` as a stream of its files, be it one file or a folder
    to which files are added."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Give every micro-batch to ``process``: all that is there, or a new batch each minute."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
