"""Traffic profiles of a log: rates, skew, payload formats and sizes, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import byte_len, is_utf8
from lakeferry.operators.audit import _bucket
from lakeferry.operators.records import RECORD_KEY, distinct_records

PART = ["topic", "partition"]


def _sized(log: DataFrame) -> DataFrame:
    """The log with each payload's length, so that de-duplication shuffles lengths instead of payloads."""
    return log.withColumn("_size", byte_len("value").cast("bigint"))


def throughput_per_minute(log: DataFrame) -> DataFrame:
    """Records, payload bytes and distinct keys per topic and minute of record time."""
    r = distinct_records(_sized(log).where(F.col("timestamp").isNotNull()), "key", "_size", "timestamp")
    return (r.groupBy("topic", F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.coalesce("_size", F.lit(0))).cast("bigint").alias("n_bytes"),
                 F.count_distinct("key").alias("n_keys")))


def partition_skew(log: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """Per topic: spread of records and bytes over its listed partitions."""
    r = distinct_records(_sized(log), "_size")
    per = r.groupBy(*PART).agg(F.count(F.lit(1)).alias("n"),
                               F.sum(F.coalesce("_size", F.lit(0))).alias("b"))
    listed = topic_partitions.select(*PART).distinct()
    j = listed.join(per, PART, "left").select(
        *PART, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("b", F.lit(0)).alias("b"))
    agg = j.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("n_partitions"),
        F.max("n").cast("bigint").alias("max_records"), F.min("n").cast("bigint").alias("min_records"),
        F.avg("n").alias("mean_records"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("partition").alias("p"))).alias("_busy"),
        F.max("b").alias("_maxb"), F.sum("b").alias("_sumb"))
    return agg.select(
        "topic", "n_partitions", "max_records", "min_records", "mean_records",
        F.when(F.col("mean_records") != 0, F.col("max_records") / F.col("mean_records")).alias("skew"),
        F.col("_busy.p").alias("busiest_partition"),
        F.when(F.col("_sumb") > 0, F.col("_maxb") / F.col("_sumb")).otherwise(F.lit(0.0)).alias("max_bytes_share"))


def payload_class(value: F.Column) -> F.Column:
    """null, empty, not_utf8, multiline (LF or CR) or ok."""
    text = value.cast("string")
    return (F.when(value.isNull(), "null")
            .when(byte_len(value) == 0, "empty")
            .when(~is_utf8(value), "not_utf8")
            .when(F.instr(text, "\n") > 0, "multiline")
            .when(F.instr(text, "\r") > 0, "multiline")
            .otherwise("ok"))


def payload_format_census(log: DataFrame) -> DataFrame:
    """Records and bytes per topic, partition and payload class (null, empty, not_utf8, multiline, ok)."""
    r = distinct_records(_sized(log).withColumn("class", payload_class(F.col("value"))), "class", "_size")
    return (r.groupBy(*PART, "class")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.coalesce("_size", F.lit(0))).cast("bigint").alias("n_bytes")))


def payload_size_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate payload size quantiles per topic from a mergeable sketch;
    each answer is a size that occurs, with rank error at most 1/accuracy."""
    qs = [float(q) for q in quantiles]
    sizes = distinct_records(_sized(log).where(F.col("value").isNotNull()), "_size").select(
        "topic", F.col("_size").alias("size"))
    agg = sizes.groupBy("topic").agg(
        F.percentile_approx("size", qs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_values"), F.max("size").alias("max_bytes"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_q").alias("size_bytes"))
    return (agg.select("topic", F.explode(pairs).alias("z"), "n_values", "max_bytes")
            .select("topic", F.col("z.q").alias("q"), F.col("z.size_bytes").cast("bigint").alias("size_bytes"),
                    "n_values", "max_bytes"))


def oversized_records(log: DataFrame, max_bytes: int) -> DataFrame:
    """Records whose payload is longer than ``max_bytes``; the length filter runs
    before the de-duplication so only oversized rows are shuffled."""
    big = log.where(byte_len("value") > max_bytes)
    r = distinct_records(big, "value", "key")
    return r.select(*RECORD_KEY, byte_len("value").cast("bigint").alias("value_len"), "key")


def late_records(log: DataFrame, lateness_seconds: float = 60.0) -> DataFrame:
    """Records stamped more than ``lateness_seconds`` before the newest earlier
    record of their partition.

    The running maximum is computed per offset bucket (bounded window groups)
    and stitched with the maxima of all earlier buckets."""
    r = distinct_records(log.where(F.col("timestamp").isNotNull()), "timestamp").withColumn("_b", _bucket())
    w_in = (Window.partitionBy(*PART, "_b").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = r.groupBy(*PART, "_b").agg(F.max("timestamp").alias("_bmax"))
    w_b = Window.partitionBy(*PART).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.withColumn("_prior", F.max("_bmax").over(w_b)).select(*PART, "_b", "_prior")
    x = r.withColumn("_in", F.max("timestamp").over(w_in)).join(prior, PART + ["_b"])
    high = F.greatest("_in", "_prior")
    late = (F.unix_micros(high) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (x.withColumn("high", high).withColumn("lateness_seconds", late)
            .where(F.col("lateness_seconds") > F.lit(float(lateness_seconds)))
            .select(*RECORD_KEY, "timestamp", "high", "lateness_seconds"))


def retention_window(log: DataFrame) -> DataFrame:
    """How far back each partition still reaches: oldest and newest record
    time, the span in hours and the record rate over it."""
    r = distinct_records(log, "timestamp")
    agg = r.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("oldest_ts"),
        F.max("timestamp").alias("newest_ts"))
    span = (F.unix_micros("newest_ts") - F.unix_micros("oldest_ts")) / F.lit(3.6e9)
    return agg.select(*PART, "n_records", "oldest_ts", "newest_ts", span.alias("span_hours"),
                      F.when(span > 0, F.col("n_records") / span).alias("records_per_hour"))
