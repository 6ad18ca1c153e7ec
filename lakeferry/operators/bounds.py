"""Per-partition offsets computed from the log itself: bounds and time lookups.

Brokers answer these from their indexes; here they are aggregations over the
log.  Every aggregate is combinable (min, max, count), so a map-side partial
aggregation shrinks a hot partition to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.records import RECORD_KEY, of_topic

PART = ["topic", "partition"]


def partition_bounds(log: DataFrame, topic: str | None = None) -> DataFrame:
    """topic, partition, earliest, end (= last offset + 1), n_records, n_rows.

    ``n_records`` counts distinct offsets; only the 16-byte record key is
    shuffled to count them."""
    rows = of_topic(log, topic).select(*RECORD_KEY)
    per_offset = rows.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy(*PART).agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("end"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum("copies").alias("n_rows"),
    )


def simple_bounds(log: DataFrame, topic: str | None = None) -> DataFrame:
    """topic, partition, earliest, end: no de-duplication needed for min/max."""
    return of_topic(log, topic).groupBy(*PART).agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end"))


def log_bounds(log: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """Every known partition with its bounds and counts.

    Partitions listed in metadata but without records keep null bounds and
    zero counts."""
    stats = partition_bounds(log)
    listed = topic_partitions.select(*PART).distinct()
    out = stats.join(listed, PART, "full")
    return out.select(
        *PART, "earliest", "end",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def _ts_lit(t):
    return F.lit(t).cast("timestamp") if not hasattr(t, "_jc") else t


def offsets_at_time(log: DataFrame, topic: str | None, t) -> DataFrame:
    """As-of lookup: least offset with timestamp >= t, else the end.

    ``t`` may also be ``'earliest'`` (least offset) or ``'latest'`` (end)."""
    rows = of_topic(log, topic)
    if isinstance(t, str) and t in ("earliest", "latest"):
        b = simple_bounds(rows)
        return b.select(*PART, F.col("earliest" if t == "earliest" else "end").alias("offset"))
    ts = _ts_lit(t)
    return rows.groupBy(*PART).agg(
        F.coalesce(F.min(F.when(F.col("timestamp") >= ts, F.col("offset"))),
                   F.max("offset") + 1).alias("offset"))


def offsets_before_time(log: DataFrame, topic: str | None, t, n: int = 1) -> DataFrame:
    """Top-n: up to ``n`` record offsets per partition stamped before ``t``,
    newest first.

    The rank filter becomes a WindowGroupLimit that Spark also applies before
    the shuffle, so each map task sends at most ``n`` rows per partition."""
    if n < 1:
        raise ValueError("n must be >= 1")
    rows = of_topic(log, topic).where(F.col("timestamp") < _ts_lit(t)).select(*RECORD_KEY).distinct()
    w = Window.partitionBy(*PART).orderBy(F.col("offset").desc())
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(*PART, F.col("rank").cast("int"), "offset"))


def segment_time_index(log: DataFrame, segment_size: int, topic: str | None = None) -> DataFrame:
    """A broker-style time index: per partition and segment of ``segment_size``
    offsets (segments start at earliest + k * size), the greatest timestamp.

    Built once, it answers any number of time lookups without touching the log."""
    if segment_size < 1:
        raise ValueError("segment_size must be >= 1")
    rows = of_topic(log, topic)
    b = simple_bounds(rows)
    seg = (rows.join(F.broadcast(b), PART)
           .withColumn("segment", F.floor((F.col("offset") - F.col("earliest")) / F.lit(segment_size))))
    return seg.groupBy(*PART, "segment", "earliest", "end").agg(F.max("timestamp").alias("max_ts"))


def approx_offsets_at_time(index: DataFrame, t, segment_size: int) -> DataFrame:
    """Segment-grained as-of lookup from a :func:`segment_time_index`.

    Returns the base offset of the first segment whose greatest timestamp is
    at or after ``t`` (the end if none).  The answer is never after the exact
    first offset at ``t`` and at most one segment before it."""
    ts = _ts_lit(t)
    hit = F.min(F.when(F.col("max_ts") >= ts, F.col("segment")))
    per = index.groupBy(*PART).agg(hit.alias("seg"), F.first("earliest").alias("earliest"),
                                   F.first("end").alias("end"))
    base = F.col("earliest") + F.col("seg") * F.lit(segment_size)
    return per.select(*PART, F.when(F.col("seg").isNull(), F.col("end")).otherwise(base).alias("offset"))
