"""A topic that publishers append to, several at the same time.

A publisher first writes its rows with their place within the batch.  Then it claims the next offsets of every target
partition at once, by putting the next numbered claim file in place.  That file is the commit: a batch without one is not
part of the topic, and a publisher that runs again after a failure finds its claim, if there was one, and adds nothing.
"""

from __future__ import annotations

import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.publish import key_partition, position_within, record_seq
from lakeferry.operators.records import distinct_records, of_topic
from lakeferry.plans.lake import Lake
from lakeferry.session import prepare
from lakeferry.sinks import fs
from lakeferry.sources import tables as T

# Publishers of one process claim one after the other; others are told apart by the file system.
_CLAIMING = threading.Lock()


class PublishedTopic:
    """A topic's stored log in a folder. ``ends`` are the offsets at which its partitions go on, 0 unless given."""

    def __init__(self, spark: SparkSession, folder: str, n_partitions: int, ends: dict[int, int] | None = None):
        self.spark, self.folder, self.n = spark, folder.rstrip("/"), n_partitions
        self.first_ends = ends or {}

    def _claims(self) -> list[dict]:
        """Every claim in order: publisher, batch folder, and the first offset and number of its rows by partition."""
        names = [n for n in fs.list_files(self.spark, f"{self.folder}/claims") if n.isdigit()]
        return [json.loads(fs.read_small_text(self.spark, f"{self.folder}/claims/{n}")) for n in names]

    def append(self, rows: DataFrame, publisher: str, order_col: str = "seq") -> None:
        """Append rows (key, value, timestamp and any others) in the order of a unique number.

        Equal keys share a partition; rows without a key are spread over all.  ``publisher`` names this batch: what was
        appended under the same name before isn't appended again."""
        if any(c["publisher"] == publisher for c in self._claims()):
            return
        batch = f"b{uuid.uuid4().hex}"
        path = f"{self.folder}/data/batch={batch}"
        spread = F.pmod(F.xxhash64(order_col), F.lit(self.n)).cast("int")
        placed = rows.withColumn("partition", F.when(F.col("key").isNull(), spread).otherwise(key_partition(F.col("key"), self.n)))
        position_within(placed, ["partition"], order_col, "place").drop(order_col).write.parquet(path)
        sizes = {r.partition: r.n for r in self.spark.read.parquet(path).groupBy("partition").agg(F.count("*").alias("n")).collect()}
        while True:
            with _CLAIMING:
                claims = self._claims()
                if any(c["publisher"] == publisher for c in claims):
                    return
                ends = dict(self.first_ends)
                for c in claims:
                    ends |= {int(p): first + n for p, (first, n) in c["offsets"].items()}
                claim = {"publisher": publisher, "batch": batch, "offsets": {p: (ends.get(p, 0), n) for p, n in sorted(sizes.items())}}
                if fs.claim_small_text(self.spark, f"{self.folder}/claims/{len(claims):010d}", json.dumps(claim)):
                    return

    def read(self) -> DataFrame:
        """All appended rows with their ``partition`` and ``offset``."""
        claims = self._claims()
        starts = self.spark.createDataFrame(
            [(c["batch"], int(p), first) for c in claims for p, (first, _) in c["offsets"].items()], "batch string, partition int, first bigint")
        rows = self.spark.read.option("basePath", f"{self.folder}/data").parquet(*[f"{self.folder}/data/batch={c['batch']}" for c in claims])
        return rows.join(starts, ["batch", "partition"]).withColumn("offset", F.col("first") + F.col("place")).drop("batch", "first", "place")


def combine_topics(log: DataFrame, target: PublishedTopic) -> DataFrame:
    """Publish every topic of a log into one, by a publisher for each, all at the same time."""
    topics = [r.topic for r in log.select("topic").distinct().collect()]

    def publish(topic: str) -> None:
        records = distinct_records(of_topic(log, topic), "key", "value", "timestamp")
        target.append(records.select(
            F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            "key", "value", "timestamp", record_seq(F.col("partition"), F.col("offset")).alias("seq")), topic)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(publish, topics))
    return target.read()


def combine_topics_job(spark: SparkSession, folder: str, n_partitions: int = 16, lake: Lake | None = None) -> DataFrame:
    """Combine all topics into one new topic, so that consumers read a single log."""
    prepare(spark)
    target = PublishedTopic(spark, (lake or Lake.scratch(spark, "combined")).dir("combined"), n_partitions)
    return combine_topics(T.read_log(spark, folder), target).select(
        "source_topic", "source_partition", "source_offset", "partition", "offset", "key", "value", "timestamp")
