"""Load the log and its control tables from a folder of Parquet tables.

Each table is stored as ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames, so filters and projections applied later still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG = "log_records"
CHECKPOINT_LINES = "checkpoint_lines"
CONSUMER_COMMITS = "consumer_commits"
OFFSET_SNAPSHOTS = "offset_snapshots"
FEEDS = "feeds"
TOPIC_PARTITIONS = "topic_partitions"


def table_path(folder: str, name: str) -> str:
    """Where a table of a folder is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder lazily."""
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log: topic, partition, offset, key, value, timestamp."""
    return read_table(spark, folder, LOG)


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Feed settings: topic, partitions, reader, delimiter, skip, output folder, rate."""
    return read_table(spark, folder, FEEDS)


def read_checkpoint_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoint files of past runs, one row per line."""
    return read_table(spark, folder, CHECKPOINT_LINES)


def read_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer-group offset commits."""
    return read_table(spark, folder, CONSUMER_COMMITS)


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Offset snapshots taken by the monitor."""
    return read_table(spark, folder, OFFSET_SNAPSHOTS)


def read_topic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition metadata: leader and replicas of every partition."""
    return read_table(spark, folder, TOPIC_PARTITIONS)
