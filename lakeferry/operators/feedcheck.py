"""Feed settings checked against partition metadata before any run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.sources.feeds import VALID_READERS


def feed_config_validation(feeds: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """One row per feed: reader_ok, partition counts against part_num, the
    start position implied by offset_reset, and the per-batch rate cap."""
    tp = topic_partitions.select("topic", "partition").distinct()
    j = feeds.join(tp, "topic", "left")
    per = j.groupBy("feed").agg(
        F.count("partition").alias("n_topic_partitions"),
        F.count(F.when(F.col("partition") >= F.col("part_num"), 1)).alias("n_not_ingested"),
        F.count_distinct(F.when((F.col("partition") >= 0) & (F.col("partition") < F.col("part_num")),
                                F.col("partition"))).alias("_n_listed"))
    f = feeds.join(per, "feed", "left")
    cap = F.when(F.col("max_rate_per_partition") > 0,
                 (F.col("max_rate_per_partition") * F.col("batch_seconds")).cast("bigint"))
    return f.select(
        "feed",
        F.col("reader").isin(*VALID_READERS).alias("reader_ok"),
        F.coalesce("n_topic_partitions", F.lit(0)).cast("int").alias("n_topic_partitions"),
        F.coalesce("n_not_ingested", F.lit(0)).cast("int").alias("n_not_ingested"),
        (F.greatest(F.col("part_num"), F.lit(0)) - F.coalesce("_n_listed", F.lit(0))).cast("int").alias("n_missing"),
        F.when(F.lower(F.trim(F.col("offset_reset"))) == "smallest", "earliest").otherwise("latest").alias("starts_at"),
        cap.alias("cap"),
    )
