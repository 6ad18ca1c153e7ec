"""Which offsets a stream has taken, kept as intervals.

A log's offsets run on with few gaps, so the intervals stay few however many records pass: the state grows with the
gaps.  Each micro-batch writes the state it leaves behind, and a batch that is repeated after a stop starts from the
state before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.operators.pieces import locate
from lakeferry.operators.records import LOG_COLUMNS, distinct_records
from lakeferry.sinks import fs

PART = ["topic", "partition"]
INTERVALS = "topic string, partition int, from_offset bigint, until_offset bigint"
# Offsets that one task puts into intervals; a partition of any size is spread over its blocks.
BLOCK = 1 << 16


def offset_intervals(records: DataFrame) -> DataFrame:
    """Unbroken runs of offsets, each within one block; ``records`` has every offset once."""
    rows = records.select(*PART, "offset", F.floor(F.col("offset") / F.lit(BLOCK)).alias("_block"))
    place = F.row_number().over(Window.partitionBy(*PART, "_block").orderBy("offset"))
    return rows.withColumn("_run", F.col("offset") - place).groupBy(*PART, "_block", "_run").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")).drop("_block", "_run")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals that touch or overlap as one."""
    order = Window.partitionBy(*PART).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("_new", F.coalesce(F.col("from_offset") > reached, F.lit(True)).cast("int"))
    return starts.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        *PART, "_group").agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")).drop("_group")


class SeenOffsets:
    """A stream's intervals, in a folder with one table for each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def after(self, batch_id: int) -> DataFrame:
        """The intervals as a batch left them; none before the first."""
        path = fs.read_small_text(self.spark, f"{self.folder}/{batch_id}") if batch_id >= 0 else None
        return self.spark.read.schema(INTERVALS).parquet(path) if path else self.spark.createDataFrame([], INTERVALS)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records, each once, without those that earlier batches took."""
        return locate(distinct_records(batch, *LOG_COLUMNS), self.after(batch_id - 1), PART, "left_anti")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Note the records that a batch stored; the pointer to the new state is written last."""
        path = f"{self.folder}-tables/{uuid.uuid4().hex}"
        merge_intervals(self.after(batch_id - 1).unionByName(offset_intervals(records))).coalesce(1).write.parquet(path)
        fs.write_small_text(self.spark, f"{self.folder}/{batch_id}", path)
