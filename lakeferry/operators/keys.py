"""Key-level views of a log: hot keys, key spread, compaction, retried sends.

Keys are compared as bytes.  Every aggregation is combinable, so a key that
holds a large share of the log is reduced map-side before any shuffle; top-k
filters become window group limits applied before the shuffle as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.records import RECORD_KEY, distinct_records, of_topic
from lakeferry.session import materialize

PART = ["topic", "partition"]
# Most hashes of repeated records that are sent to every task; a longer list is joined by a shuffle.
BROADCAST_HASHES = 100_000


def _key_counts(log: DataFrame) -> DataFrame:
    """(topic, key) -> n_records, n_partitions over distinct records; null keys dropped."""
    r = distinct_records(log.where(F.col("key").isNotNull()), "key")
    per_part = r.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per_part.groupBy("topic", "key").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).cast("int").alias("n_partitions"),
        F.sort_array(F.collect_list("partition")).alias("partitions"))


def _topic_totals(log: DataFrame) -> DataFrame:
    return log.select(*RECORD_KEY).distinct().groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))


def hot_keys_top_k(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent keys per topic with their share of the topic's records."""
    c = _key_counts(log)
    w = Window.partitionBy("topic").orderBy(F.col("n_records").desc(), F.col("key").asc())
    top = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    t = _topic_totals(log)
    return top.join(t, "topic").select(
        "topic", F.col("rank").cast("int"), "key", "n_records", "n_partitions",
        (F.col("n_records") / F.col("topic_records")).alias("share"))


def heavy_keys(log: DataFrame, phi: float = 0.01) -> DataFrame:
    """Keys carrying at least ``phi`` of their topic's records (null keys count in
    the total but are never reported).  Counts are exact, which meets any error
    budget; the aggregation spills rather than holding all keys in memory."""
    c = _key_counts(log)
    t = _topic_totals(log)
    j = c.join(t, "topic").where(F.col("n_records") >= F.lit(phi) * F.col("topic_records"))
    return j.select("topic", "key", F.col("n_records").alias("est_records"),
                    (F.col("n_records") / F.col("topic_records")).alias("est_share"))


def approx_distinct_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per partition."""
    est = log.groupBy(*PART).agg(F.approx_count_distinct("key", rsd).alias("approx_keys"))
    n = log.select(*RECORD_KEY).distinct().groupBy(*PART).agg(F.count(F.lit(1)).alias("exact_records"))
    return est.join(n, PART).select(*PART, F.col("approx_keys").cast("bigint"), "exact_records")


def key_partition_consistency(log: DataFrame) -> DataFrame:
    """Keys found in two or more partitions of a topic."""
    c = _key_counts(log).where(F.col("n_partitions") >= 2)
    return c.select("topic", "key", "n_partitions", "partitions", "n_records")


def latest_value_per_key(log: DataFrame, topic: str) -> DataFrame:
    """Compacted view: newest record per (partition, key); tombstones remove the key."""
    r = of_topic(log, topic).where(F.col("key").isNotNull())
    newest = r.groupBy("partition", "key").agg(
        F.max(F.struct("offset", "value", "timestamp")).alias("m"))
    return (newest.where(F.col("m.value").isNotNull())
            .select("partition", "key", F.col("m.offset").alias("offset"), F.col("m.value").alias("value"),
                    F.col("m.timestamp").alias("timestamp")))


def producer_retry_duplicates(log: DataFrame) -> DataFrame:
    """Records repeating the key and payload of an earlier record in the same partition.

    Most records repeat nothing.  A first pass reduces each to a 64-bit hash of
    (key, value) and keeps the hashes that occur at several offsets, so only
    records with such a hash are compared.  They are reduced to a 512-bit
    fingerprint before any shuffle, so payloads never cross the network; groups
    are found with a combinable aggregate and joined back on the fingerprint."""
    # Offsets are never null. Saying so gives both uses of ``r`` the same plan, so they share its shuffle.
    v = log.where(F.col("offset").isNotNull() & F.col("value").isNotNull() & (F.length("value") > 0))
    v = v.withColumn("hash", F.xxhash64("key", "value"))
    offsets = v.groupBy(*PART, "hash").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    repeated = materialize(offsets.where("first < last").select(*PART, "hash"))
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    fp = F.struct(F.unhex(F.sha2("value", 256)).alias("v"), F.unhex(F.sha2("key", 256)).alias("k"),
                  F.octet_length("value").alias("n"))
    r = v.select(*RECORD_KEY, "hash", fp.alias("fp")).join(repeated, PART + ["hash"]).drop("hash").dropDuplicates(RECORD_KEY)
    groups = (r.groupBy(*PART, "fp").agg(F.min("offset").alias("first_offset"),
                                         F.count(F.lit(1)).alias("n_copies"))
              .where(F.col("n_copies") > 1))
    return (r.join(groups, PART + ["fp"])
            .where(F.col("offset") > F.col("first_offset"))
            .select(*RECORD_KEY, "first_offset", "n_copies"))
