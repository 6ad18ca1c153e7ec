"""Offset snapshots: recording them, and comparing them with the live log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.bounds import offsets_before_time, simple_bounds

PART = ["topic", "partition"]


def snapshot_offsets(log: DataFrame, topic_partitions: DataFrame, topic: str, t,
                     partitions: list[int] | None = None, n: int = 1) -> tuple[DataFrame, DataFrame]:
    """Offsets each partition of ``topic`` had before ``t``.

    Returns (snapshot rows: topic, partition, offsets newest first; skipped
    partitions with the reason).  ``t`` may be 'latest' ([end]) or 'earliest'
    ([least offset]).  Partitions without a leader, or not in the topic, are
    skipped; a partition without records gets an empty array."""
    tp = topic_partitions.where(F.col("topic") == topic)
    listed = tp.groupBy(*PART).agg(F.max(F.col("leader").isNotNull()).alias("has_leader"))
    if partitions is not None:
        spark = log.sparkSession
        wanted = spark.createDataFrame([(topic, int(p)) for p in partitions], "topic string, partition int")
        cand = wanted.join(listed, PART, "left")
    else:
        cand = listed
    skipped = cand.where(~F.coalesce(F.col("has_leader"), F.lit(False))).select(
        *PART, F.when(F.col("has_leader").isNull(), "unknown").otherwise("no_leader").alias("reason"))
    keep = cand.where(F.col("has_leader")).select(*PART)
    rows = log.where(F.col("topic") == topic)
    if isinstance(t, str) and t in ("latest", "earliest"):
        b = simple_bounds(rows)
        vals = b.select(*PART, F.array(F.col("end" if t == "latest" else "earliest")).alias("offsets"))
    else:
        top = offsets_before_time(rows, topic, t, n)
        vals = top.groupBy(*PART).agg(F.sort_array(F.collect_list("offset"), asc=False).alias("offsets"))
    snap = keep.join(vals, PART, "left").select(
        *PART, F.coalesce("offsets", F.array().cast("array<bigint>")).alias("offsets"))
    return snap, skipped


def _snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot rows with a non-empty offsets array and their end."""
    s = snapshots.select("snapshot_id", "snapshot_ts", "topic", "partition", "offsets").distinct()
    return s.where(F.size("offsets") > 0).withColumn("snap_end", F.element_at("offsets", 1))


def newest_snapshot_end(snapshots: DataFrame) -> DataFrame:
    """Per partition, the end from its newest non-empty snapshot
    (ties: greater snapshot_id, then greater end)."""
    s = _snapshot_rows(snapshots)
    m = s.groupBy(*PART).agg(F.max(F.struct("snapshot_ts", "snapshot_id", "snap_end")).alias("m"))
    return m.select(*PART, F.col("m.snap_end").alias("snapshot_end"), F.col("m.snapshot_ts").alias("snapshot_ts"))


def snapshot_staleness(snapshots: DataFrame, log: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """Each listed partition's newest snapshot end against the live end of the log, with a status."""
    listed = topic_partitions.select(*PART).distinct()
    live = simple_bounds(log).select(*PART, F.col("end").alias("live_end"))
    j = listed.join(newest_snapshot_end(snapshots), PART, "left").join(live, PART, "left")
    gap = F.col("live_end") - F.col("snapshot_end")
    status = (F.when(F.col("snapshot_end").isNull(), "missing")
              .when(F.col("live_end").isNull(), "no_records")
              .when(gap < 0, "ahead").when(gap > 0, "stale").otherwise("current"))
    return j.select(*PART, "snapshot_end", "snapshot_ts", "live_end", gap.alias("gap"), status.alias("status"))


def snapshot_throughput(snapshots: DataFrame) -> DataFrame:
    """Production rate per partition between consecutive snapshots."""
    s = _snapshot_rows(snapshots)
    w = Window.partitionBy(*PART).orderBy("snapshot_ts", "snapshot_id")
    x = (s.withColumn("_pend", F.lag("snap_end").over(w))
         .withColumn("_pts", F.lag("snapshot_ts").over(w))
         .where(F.col("_pts").isNotNull()))
    secs = (F.unix_micros("snapshot_ts") - F.unix_micros("_pts")) / F.lit(1e6)
    delta = F.col("snap_end") - F.col("_pend")
    return x.select(*PART, "snapshot_id", delta.alias("delta"), secs.alias("seconds"),
                    F.when(secs != 0, delta / secs).alias("rate"))


def leaderless_partitions(topic_partitions: DataFrame, log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Partitions without a leader with their replicas, records and how many snapshot runs saw them."""
    lp = topic_partitions.where(F.col("leader").isNull()).select(
        *PART, F.size("replicas").cast("int").alias("n_replicas")).distinct()
    n = (log.join(F.broadcast(lp.select(*PART)), PART).select("topic", "partition", "offset").distinct()
         .groupBy(*PART).agg(F.count(F.lit(1)).alias("n_records")))
    seen = snapshots.groupBy(*PART).agg(F.count_distinct("snapshot_id").alias("n_snapshots"))
    n_runs = snapshots.agg(F.count_distinct("snapshot_id")).collect()[0][0]
    j = lp.join(n, PART, "left").join(seen, PART, "left")
    return j.select(*PART, "n_replicas", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
                    F.lit(n_runs).cast("bigint").alias("n_snapshot_runs"))


def current_snapshot(history: DataFrame) -> DataFrame:
    """The current snapshot: each partition's rows from its newest snapshot
    time in an append-only snapshot history (topic, partition, offsets,
    snapshot_ts).  Appending a run replaces the current view without
    rewriting anything."""
    m = history.groupBy(*PART).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return history.join(m, PART + ["snapshot_ts"]).select(*PART, "offsets", "snapshot_ts")
