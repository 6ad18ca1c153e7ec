"""Write rows back to a log table: mirror a topic, publish keyed or unkeyed rows.

New offsets are positions within a partition.  They are computed without a
window over a whole partition: rows are counted per (partition, bucket of the
ordering column), a running sum over those few counts gives each bucket's
base, and a window inside each bucket adds the rank.  A partition holding a
third of all rows is thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.records import distinct_records, of_topic

# Ordering values per bucket when numbering rows.
ORDER_BUCKET = 1 << 16


def position_within(df: DataFrame, group_cols: list[str], order_col: str, name: str = "pos", bucket: str | None = None) -> DataFrame:
    """0-based rank of each row within ``group_cols`` by a unique numeric ``order_col``.

    ``bucket`` names a column of ``df`` that already cuts each group into buckets which ascend with ``order_col``; rows
    dealt out by it are ranked where they are.  The result doesn't have it."""
    b = bucket or "_ob"
    x = df if bucket else df.withColumn(b, F.floor(F.col(order_col) / F.lit(ORDER_BUCKET)))
    counts = x.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    base = counts.withColumn("_base", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    wi = Window.partitionBy(*group_cols, b).orderBy(order_col)
    # Ranked before the join, which keeps the order that the rows may come in.
    return (x.withColumn("_rank", F.row_number().over(wi)).join(base, group_cols + [b])
            .withColumn(name, (F.col("_base") + F.col("_rank") - 1).cast("bigint"))
            .drop(b, "_base", "_rank"))


def mirror_topic(log: DataFrame, source: str, target: str) -> DataFrame:
    """Copy a topic's records to ``target`` with offsets renumbered 0, 1, 2, ...
    per partition in source order."""
    r = distinct_records(of_topic(log, source), "key", "value", "timestamp")
    p = position_within(r, ["partition"], "offset", "new_offset")
    return p.select(F.lit(target).alias("topic"), "partition", F.col("new_offset").alias("offset"),
                    "key", "value", "timestamp", F.col("offset").alias("source_offset"))


def _target_ends(log: DataFrame, target: str, n: int) -> DataFrame:
    spark = log.sparkSession
    parts = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    ends = simple_bounds(log, target).select("partition", "end")
    return parts.join(ends, "partition", "left").select(
        "partition", F.coalesce("end", F.lit(0)).alias("end"))


def key_partition(key: Column, n: int) -> Column:
    """Partition of a key: a stable hash of its bytes modulo ``n``."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def publish_keyed(rows: DataFrame, log: DataFrame, target: str, n: int) -> DataFrame:
    """Append (key, value, seq) rows to ``target``: equal keys share a partition,
    offsets continue each partition's end in seq order."""
    x = rows.withColumn("partition", key_partition(F.col("key"), n))
    p = position_within(x, ["partition"], "seq")
    # One row per target partition: bounded by n.
    j = p.join(F.broadcast(_target_ends(log, target, n)), "partition")
    return j.select(F.lit(target).alias("topic"), "partition", (F.col("end") + F.col("pos")).alias("offset"),
                    "key", "value", "seq")


def publish_values(rows: DataFrame, log: DataFrame, target: str, n: int) -> DataFrame:
    """Append (value, seq) rows with a null key, dealing them round-robin in seq
    order so partition sizes differ by at most one."""
    p = position_within(rows.withColumn("_all", F.lit(0)), ["_all"], "seq", "rr")
    x = p.withColumn("partition", F.pmod(F.col("rr"), F.lit(n)).cast("int"))
    j = x.join(F.broadcast(_target_ends(log, target, n)), "partition")
    off = F.col("end") + F.floor(F.col("rr") / F.lit(n)).cast("bigint")
    return j.select(F.lit(target).alias("topic"), "partition", off.alias("offset"),
                    F.lit(None).cast("binary").alias("key"), "value", "seq")


def record_seq(partition: Column, offset: Column) -> Column:
    """A unique ordering value for a record of one topic: partition-major, then offset."""
    return partition.cast("bigint") * F.lit(1 << 40) + offset
