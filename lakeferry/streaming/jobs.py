"""Streaming jobs: start positions, restartable archives, conversions, commits.

Every job writes through ``foreachBatch`` into folders named by batch id.  A
batch that already completed (its folder has ``_SUCCESS``) is skipped when
Spark replays it after a restart, so output is exactly once even though the
sink is plain files.  Start positions are small tables joined to the stream
(stream-static joins).  Records that were taken before, in the same batch or an
earlier one, are left out by their offsets, which are kept as intervals
(:mod:`lakeferry.streaming.seen`).
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions import json_payloads as J
from lakeferry.functions.paths import run_dir_suffix
from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.consumers import COMMIT_COLUMNS, current_commits
from lakeferry.session import materialize
from lakeferry.sinks import fs
from lakeferry.streaming.seen import SeenOffsets
from lakeferry.streaming.sources import LOG_SCHEMA

PART = ["topic", "partition"]
# Store attempts per micro-batch before the stream stops.
STORE_ATTEMPTS = 4


def batch_done(spark: SparkSession, path: str) -> bool:
    """True when a batch folder carries its completion marker."""
    return fs.exists(spark, f"{path}/_SUCCESS")


class StreamUnfinished(TimeoutError):
    """A stream did not process everything available within the caller's limit."""


class StopRequested(Exception):
    """Ends a stream before a micro-batch that it was not to take."""


def run_available(stream_writer, timeout_s: float | None = None):
    """Start a query that processes everything available, and wait until it has.

    There is no limit unless the caller sets one; when it passes, the query is
    stopped and the call fails, so a partial result is never taken for a whole one."""
    q = stream_writer.trigger(availableNow=True).start()
    ended = q.awaitTermination() if timeout_s is None else q.awaitTermination(timeout_s)
    if ended is False:
        q.stop()
        raise StreamUnfinished(f"the stream was stopped after {timeout_s} s with records left")
    if q.exception():
        raise q.exception()
    return q


def from_offsets(stream: DataFrame, starts: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Records of the named partitions at or after their start offsets.

    ``starts`` (topic, partition, offset) has one row per partition; it is
    broadcast to every micro-batch.  With ``topics``, partitions of these topics
    that have no start, such as those added later, are read from their first
    record; without it they are left out."""
    s = starts.select(*PART, F.col("offset").alias("_start"))
    if topics is not None:
        stream = stream.where(F.col("topic").isin(*topics))
    return (stream.join(F.broadcast(s), PART, "inner" if topics is None else "left")
            .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start"))


def run_some(stream_writer, enough, timeout_s: float = 600) -> None:
    """Start a query and stop it between micro-batches, as soon as ``enough()`` holds after one of them."""
    q = stream_writer.trigger(processingTime="0 seconds").start()
    ends = time.monotonic() + timeout_s
    while q.isActive and not enough() and time.monotonic() < ends:
        time.sleep(0.02)
    q.stop()
    if not enough():
        raise q.exception() or StreamUnfinished(f"the stream was stopped after {timeout_s} s")


def archive_stream(stream: DataFrame, base: str, checkpoint: str, timeout_s: float | None = None,
                   stop_after: int | None = None) -> None:
    """Archive every record once: each micro-batch lands under
    ``base/<yyyy/MM/dd/HH-mm of the batch clock>/batch=<id>/attempt=<unique>``.

    The stream ends when all that is available has been read or, with ``stop_after``,
    once that many batches are in the archive; the next start reads on from there.

    A marker per batch id names the attempt that completed; a replayed batch
    whose marker exists is skipped, and an interrupted attempt is left aside
    rather than appended to."""
    session = stream.sparkSession
    seen = SeenOffsets(session, f"{base}/_seen")

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        marker = f"{base}/_batches/{batch_id}"
        if batch_done(spark, marker):
            return
        if stop_after is not None and batch_id >= stop_after:
            raise StopRequested  # the batch counts as not done, so the next start begins with it
        when_ms = int(time.time() * 1000)
        sub = spark.range(1).select(run_dir_suffix(F.lit(when_ms))).first()[0]
        out = f"{base}/{sub}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        seen.fresh(df, batch_id).write.mode("errorifexists").parquet(out)
        seen.add(spark.read.schema(LOG_SCHEMA).parquet(out), batch_id)
        # The stream may be stopped as soon as the marker is seen, so it has to appear whole.
        fs.claim_small_text(spark, f"{marker}/_SUCCESS", out)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if stop_after is None:
        run_available(w, timeout_s)
    else:
        run_some(w, lambda: batch_done(session, f"{base}/_batches/{stop_after - 1}"))


def committed_batch_paths(spark: SparkSession, base: str) -> list[str]:
    """Output folders of the batches an :func:`archive_stream` completed."""
    out = []
    for b in fs.list_dirs(spark, f"{base}/_batches"):
        p = fs.read_small_text(spark, f"{base}/_batches/{b}/_SUCCESS")
        if p:
            out.append(p.strip())
    return out


def read_archive(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Everything an :func:`archive_stream` committed (empty when nothing was)."""
    paths = committed_batch_paths(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class ArchiveIncomplete(RuntimeError):
    """An archive lacks records of its log or holds some of them twice."""


def check_archive(landed: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare an archive with everything that landed; fails unless each record is archived once.

    Returns per partition the rows landed, with repeats, and archived, and the least
    and greatest offset archived.  Only record keys are shuffled."""
    key = [*PART, "offset"]
    per_key = landed.groupBy(*key).agg(F.count(F.lit(1)).alias("landed")).join(
        archive.groupBy(*key).agg(F.count(F.lit(1)).alias("archived")), key, "full")
    out = per_key.groupBy(*PART).agg(
        F.sum(F.coalesce("landed", F.lit(0))).alias("n_landed"), F.sum(F.coalesce("archived", F.lit(0))).alias("n_archived"),
        F.min(F.when(F.col("archived") > 0, F.col("offset"))).alias("min_offset"),
        F.max(F.when(F.col("archived") > 0, F.col("offset"))).alias("max_offset"),
        F.count_if(F.col("landed").isNull() | F.col("archived").isNull() | (F.col("archived") != 1)).alias("wrong"))
    out = materialize(out)
    bad = out.where("wrong > 0").orderBy(*PART).limit(5).collect()
    if bad:
        raise ArchiveIncomplete("records missing, unknown or archived twice: " + ", ".join(f"{r.topic}/{r.partition}: {r.wrong}" for r in bad))
    return out.drop("wrong")


def fixed_start(spark: SparkSession, log_now: DataFrame, topic: str, starts_at: str, state_dir: str) -> DataFrame:
    """Start positions chosen once, at the first start, and kept beside the checkpoint.

    'earliest' starts each partition at its least offset, 'latest' at its end,
    over the table as it is at that moment; restarts read the stored choice."""
    path = f"{state_dir}/start_offsets"
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        b = simple_bounds(log_now, topic)
        col = "earliest" if starts_at == "earliest" else "end"
        b.select(*PART, F.col(col).alias("offset")).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def group_starts(commits: DataFrame, log_now: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """Per partition: the group's newest commit clamped to [least offset, end];
    partitions without a commit start at the least offset."""
    cur = current_commits(commits.where(F.col("group_id") == group))
    b = simple_bounds(log_now.where(F.col("topic").isin(*topics)))
    j = b.join(cur.select(*PART, "committed_offset"), PART, "left")
    start = F.when(F.col("committed_offset").isNull(), F.col("earliest")).otherwise(
        F.least(F.greatest("committed_offset", "earliest"), F.col("end")))
    return j.select(*PART, start.alias("offset"))


def store_then_commit(stream: DataFrame, group: str, store_dir: str, commit_dir: str, checkpoint: str,
                      timeout_s: float | None = None, store=None) -> None:
    """Store each micro-batch under its batch id, then append the group's new
    positions (next offset to read) to the commit log.  A batch whose store
    fails four times stops the stream without committing.

    A position is one past the greatest offset that the stream ever took, so a
    late file with older offsets never moves the group back.  Every attempt has a
    folder of its own, also after a restart, and the batch's marker names the one
    that counts (:func:`stored_batches`)."""
    seen = SeenOffsets(stream.sparkSession, f"{store_dir}/_seen")

    def default_store(df: DataFrame, path: str) -> None:
        df.write.mode("append").parquet(path)

    do_store = store or default_store

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        path = f"{store_dir}/batch={batch_id}"
        if not batch_done(spark, path):
            fresh, last = seen.fresh(df, batch_id), None
            for _ in range(STORE_ATTEMPTS):
                try:
                    attempt = f"{path}/attempt={uuid.uuid4().hex}"
                    do_store(fresh, attempt)
                    seen.add(fresh, batch_id)
                    fs.write_small_text(spark, f"{path}/_SUCCESS", attempt)
                    last = None
                    break
                except Exception as exc:  # retried, then surfaced below
                    last = exc
            if last is not None:
                raise RuntimeError(f"batch {batch_id} not stored after {STORE_ATTEMPTS} attempts") from last
        nxt = seen.after(batch_id).join(df.select(*PART).distinct(), PART, "left_semi").groupBy(*PART).agg(
            F.max("until_offset").alias("offset"))
        commit = nxt.select(F.lit(group).alias("group_id"), *PART, "offset", F.lit(f"batch={batch_id}").alias("metadata"),
                            F.current_timestamp().alias("commit_ts"))
        commit.select(*COMMIT_COLUMNS).coalesce(1).write.mode("append").parquet(f"{commit_dir}/batch={batch_id}")

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    run_available(w, timeout_s)


def stored_batches(spark: SparkSession, folder: str) -> list[str]:
    """The folder of each completed batch's one attempt that counts."""
    marks = [fs.read_small_text(spark, f"{folder}/{b}/_SUCCESS") for b in fs.list_dirs(spark, folder)]
    return [m.strip() for m in marks if m]


def json_to_parquet(stream: DataFrame, out: str, report: str, checkpoint: str, timeout_s: float | None = None) -> None:
    """Convert JSON payloads to typed rows per micro-batch; count drops per batch.

    One job writes the rows and counts both the payloads and the rows.  A batch is
    complete once its counts are stored too; the marker then names the attempt, so a
    stop in between repeats both."""
    seen = SeenOffsets(stream.sparkSession, f"{out}/_seen")

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        path = f"{out}/batch={batch_id}"
        if batch_done(spark, path):
            return
        fresh, read, written = seen.fresh(df, batch_id), Observation(), Observation()
        rows = J.decode_ad_events(fresh.observe(read, F.count(F.lit(1)).alias("n")), ["partition", "offset"],
                                  ["event", "event_time", "device_id", "campaign_id", "price_micros", "country"])
        attempt = f"{path}/attempt={uuid.uuid4().hex}"
        rows.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(attempt)
        n, n_ok = read.get["n"], written.get["n"]
        spark.createDataFrame([(batch_id, n, n - n_ok)], "batch_id bigint, n_records bigint, n_dropped bigint") \
            .write.mode("overwrite").parquet(f"{report}/batch={batch_id}")
        seen.add(fresh, batch_id)
        fs.write_small_text(spark, f"{path}/_SUCCESS", attempt)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    run_available(w, timeout_s)


def rate_cap(rate: int, batch_seconds: float) -> int | None:
    """Offsets per partition that a batch may advance; None if the rate sets no limit."""
    cap = math.trunc(rate * batch_seconds) if rate > 0 else None
    if cap is not None and cap < 1:
        raise ValueError("a rate cap below one record per batch stalls the stream")
    return cap
