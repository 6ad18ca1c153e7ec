"""The log as a stream.

A log table is a folder of Parquet files that grows by appended files.  Spark's
file source tracks which files each micro-batch consumed in the query's
checkpoint, so a restarted query resumes exactly where it stopped.  With a
Kafka connector installed, :mod:`lakeferry.sources.kafka` gives the matching
``readStream.format("kafka")`` options instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sinks import fs
from lakeferry.sources.tables import LOG, table_path

LOG_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
              "timestamp timestamp")


def log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log table of a folder of tables.

    The table is normally a folder of Parquet files that grows by appended
    files, and that folder is streamed.  A table stored as one file is
    streamed from its parent folder filtered to that file name.  With
    ``file_glob``, ``folder`` itself is streamed, filtered to matching files
    (a landing folder)."""
    r = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if file_glob is not None:
        return r.option("pathGlobFilter", file_glob).parquet(folder)
    path = table_path(folder, LOG)
    if fs.is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)
