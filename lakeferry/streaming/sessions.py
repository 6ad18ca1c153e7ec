"""Sessions of activity that a stream keeps up to date, however late a record comes.

A session is a longest run of one user's events, each at most a gap after the one before.  Events that fall into the same
gap-wide slot always belong together, so a batch is first counted by user and slot: a busy user costs a few rows for each
day, not one for each event.  Sessions are stored by the day they started.  A micro-batch writes only those days again
that its events can reach, and the state it leaves is found by its batch number, so a repeated batch changes nothing.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.messages import MessageField, decode_messages
from lakeferry.sinks import fs
from lakeferry.streaming.jobs import run_available
from lakeferry.streaming.seen import SeenOffsets

GAP_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000
SESSIONS = "user_id string, started_ms bigint, ended_ms bigint, n_records bigint"
COUNTS = "batch bigint, n_records bigint, n_not_decoded bigint"
ACTIVITY = [MessageField(1, "user_id", "string"), MessageField(4, "client_ms", "int64")]


class Day(NamedTuple):
    """The sessions that started on one day: their first and last time, and where they are."""

    first_ms: int
    last_ms: int
    folder: str


def slots(events: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Events (user_id, client_ms) counted by user and slot: parts of sessions, in the sessions' columns."""
    # Division rounds towards zero, so the slots beside zero need the sign to stay apart.
    return events.groupBy("user_id", F.expr(f"client_ms div {gap_ms}").alias("_slot"), (F.col("client_ms") < 0).alias("_early")).agg(
        F.min("client_ms").alias("started_ms"), F.max("client_ms").alias("ended_ms"), F.count(F.lit(1)).alias("n_records")).drop("_slot", "_early")


def join_sessions(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Parts of sessions that lie at most a gap apart, as one session each."""
    order = Window.partitionBy("user_id").orderBy("started_ms", "ended_ms")
    reached = F.max("ended_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # A distance beyond 64 bits is null, and so is that of the first part: both start a session.
    starts = F.coalesce(F.try_subtract("started_ms", reached) > gap_ms, F.lit(True)).cast("int")
    numbered = parts.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("started_ms").alias("started_ms"), F.max("ended_ms").alias("ended_ms"), F.sum("n_records").alias("n_records")).drop("_session")


class SessionStore:
    """All sessions as each micro-batch left them: a small list of days and their folders for each batch."""

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = GAP_MS):
        self.spark, self.folder, self.gap_ms = spark, folder.rstrip("/"), gap_ms

    def _days(self, batch_id: int) -> list[Day]:
        days = fs.read_small_text(self.spark, f"{self.folder}/batches/{batch_id}") if batch_id >= 0 else None
        return [Day(*d) for d in json.loads(days)] if days else []

    def _read(self, days: list[Day]) -> DataFrame:
        folders = [d.folder for d in days]
        return self.spark.read.schema(SESSIONS).parquet(*folders) if folders else self.spark.createDataFrame([], SESSIONS)

    def has(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.folder}/batches/{batch_id}")

    def sessions(self) -> DataFrame:
        """The sessions as the last finished batch left them."""
        # A stop may leave a file beside the batches that was never given its place.
        finished = [int(n) for n in fs.list_files(self.spark, f"{self.folder}/batches") if n.isdigit()]
        return self._read(self._days(max(finished, default=-1)))

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Extend, join and start sessions by a batch's events, each given once."""
        self.finish(self.write(events, batch_id), batch_id)

    def write(self, events: DataFrame, batch_id: int) -> list[Day]:
        """Write the days that a batch's events reach; nobody reads them before :meth:`finish` lists them."""
        days, day = self._days(batch_id - 1), F.expr(f"client_ms div {DAY_MS}")
        spans = events.groupBy(day).agg(F.min("client_ms").alias("a"), F.max("client_ms").alias("b")).collect()
        near = [d for d in days if any(s.a - self.gap_ms <= d.last_ms and d.first_ms <= s.b + self.gap_ms for s in spans)]
        out = f"{self.folder}/days/{uuid.uuid4().hex}"
        joined = join_sessions(self._read(near).unionByName(slots(events, self.gap_ms)), self.gap_ms).withColumn(
            "day", F.expr(f"started_ms div {DAY_MS}"))
        joined.hint("rebalance", "day").write.partitionBy("day").parquet(out)
        written = self.spark.read.schema(f"{SESSIONS}, day bigint").parquet(out).groupBy("day").agg(
            F.min("started_ms").alias("first_ms"), F.max("ended_ms").alias("last_ms")).collect()
        return [d for d in days if d not in near] + [Day(w.first_ms, w.last_ms, f"{out}/day={w.day}") for w in written]

    def finish(self, days: list[Day], batch_id: int) -> None:
        """Make the days that :meth:`write` returned the state after a batch."""
        fs.claim_small_text(self.spark, f"{self.folder}/batches/{batch_id}", json.dumps(days))


def sessionize_stream(stream: DataFrame, base: str, checkpoint: str, timeout_s: float | None = None) -> SessionStore:
    """Bring the sessions under ``base`` up to date with all that is available; the next start reads on from there.

    ``stream`` is a log whose payloads are messages with a user (field 1) and a client time (field 4).  Records that lack
    one of them, or are no message, are counted for each batch (:func:`decoding_counts`) and belong to no session."""
    session = stream.sparkSession
    store, seen = SessionStore(session, f"{base}/sessions"), SeenOffsets(session, f"{base}/_seen")

    def write(df: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            return
        spark, out = df.sparkSession, f"{base}/_events/{batch_id}-{uuid.uuid4().hex}"
        # Written once without the payloads, as both the sessions and the offsets seen are made from it.
        rows = decode_messages(seen.fresh(df, batch_id), ACTIVITY, ["topic", "partition", "offset"], every=True)
        rows.write.parquet(out)
        events = spark.read.schema(rows.schema).parquet(out)
        decoded = F.col("user_id").isNotNull() & F.col("client_ms").isNotNull()

        def note() -> None:
            seen.add(events, batch_id)
            events.agg(F.lit(batch_id).cast("bigint").alias("batch"), F.count(F.lit(1)).alias("n_records"),
                       F.count_if(~decoded).alias("n_not_decoded")).write.parquet(f"{base}/_counts/{uuid.uuid4().hex}")

        # These jobs are small and need nothing of each other. The batch is finished only once all of them are done.
        with ThreadPoolExecutor(1) as pool:
            noted = pool.submit(inheritable_thread_target(spark)(note))
            days = store.write(events.where(decoded).select("user_id", "client_ms"), batch_id)
            noted.result()
        store.finish(days, batch_id)

    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), timeout_s)
    return store


def decoding_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records of each micro-batch, and how many of them didn't decode."""
    paths = [f"{base}/_counts/{b}" for b in fs.list_dirs(spark, f"{base}/_counts")]
    # A batch that was repeated after a stop has left the same counts twice.
    return spark.read.schema(COUNTS).parquet(*paths).distinct() if paths else spark.createDataFrame([], COUNTS)
