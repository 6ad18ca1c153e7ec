"""Streams fed in several files with a stop and restart between them, and
properties of consecutive runs."""

from __future__ import annotations

import tempfile
import time
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry.operators import scans as S
from lakeferry.operators.records import RECORD_KEY
from lakeferry.streaming import jobs as SJ
from lakeferry.streaming.seen import SeenOffsets
from lakeferry.streaming.sources import LOG_SCHEMA, log_stream


def _land(spark, log, folder, part, n_parts):
    """Write one slice of the log into the landing folder as a new file."""
    log.where(F.pmod(F.xxhash64("topic", "partition", "offset", "timestamp"), F.lit(n_parts)) == part) \
        .coalesce(1).write.mode("append").parquet(folder)


def test_archive_stream_across_restart_keeps_each_record_once(spark):
    log = spark.read.parquet(data_dir("sf0.01") + "/log_records.parquet")
    # Copies of a record are identical rows; hashing on more than the record
    # key would keep copies together, so add a landed copy in another slice.
    copies = log.where(F.col("offset") % 97 == 0)
    root = tempfile.mkdtemp(prefix="lakeferry-stream-")
    landing, base, ck = f"{root}/landing", f"{root}/archive", f"{root}/ck"
    for p in range(2):
        _land(spark, log, landing, p, 5)
    stream = log_stream(spark, landing, file_glob="*.parquet", max_files_per_trigger=1)
    SJ.archive_stream(stream, base, ck)
    first = SJ.read_archive(spark, base, LOG_SCHEMA).count()
    for p in range(2, 5):
        _land(spark, log, landing, p, 5)
    copies.coalesce(1).write.mode("append").parquet(landing)
    stream = log_stream(spark, landing, file_glob="*.parquet", max_files_per_trigger=1)
    SJ.archive_stream(stream, base, ck)
    got = SJ.read_archive(spark, base, LOG_SCHEMA)
    want = log.select(*RECORD_KEY).distinct()
    assert 0 < first < want.count()
    assert got.count() == want.count()
    assert got.select(*RECORD_KEY).distinct().count() == want.count()
    assert len(SJ.committed_batch_paths(spark, base)) >= 5


T0 = datetime(2026, 3, 2)


@settings(max_examples=15, deadline=None)
@given(cuts=st.lists(st.integers(min_value=0, max_value=40), max_size=5), dups=st.sets(st.integers(0, 39), max_size=6))
def test_consecutive_runs_equal_one_scan(spark, cuts, dups):
    offs = [o for o in range(100, 140) if o % 7 != 3]
    rows = [("t", 0, o, None, bytearray(b"%d" % o), T0 + timedelta(seconds=o)) for o in offs]
    rows += [r for r in rows if r[2] - 100 in dups]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    points = sorted({100, 140, *[100 + c for c in cuts]})
    parts = []
    for a, b in zip(points, points[1:]):
        parts += [r.offset for r in S.scan_ranges(log, S.ranges_frame(spark, [("t", 0, a, b)])).collect()]
    assert sorted(parts) == offs


def test_stale_snapshot_never_moves_back(spark):
    from lakeferry.plans.archive_jobs import snapshot_ranges
    log = spark.createDataFrame([("t", 0, o, None, bytearray(b"x"), T0) for o in range(10, 20)], LOG_SCHEMA)
    feeds = spark.createDataFrame([("f", "t", 8, "\t")], "feed string, topic string, part_num int, delimiter string")
    feeds = feeds.selectExpr("*", "'bytebuffer' AS reader", "CAST(0 AS BIGINT) AS skip", "'/o/' AS output_base_dir",
                             "CAST(NULL AS STRING) AS converter", "CAST(0 AS BIGINT) AS max_rate_per_partition",
                             "60 AS batch_seconds", "'largest' AS offset_reset")
    lines = spark.createDataFrame([("f", "/o/1/part-00000", T0, 1, "0\t15")],
                                  "feed string, file string, written_at timestamp, line_no int, line string")
    snaps = spark.createDataFrame([(1, T0, "t", 0, [12]), (2, T0 + timedelta(hours=1), "t", 0, [])],
                                  "snapshot_id bigint, snapshot_ts timestamp, topic string, partition int, offsets array<bigint>")
    r = snapshot_ranges(log, lines, feeds, snaps, "f").collect()
    assert [(x.from_offset, x.until_offset) for x in r] == [(15, 15)]
    snaps2 = spark.createDataFrame([(1, T0, "t", 0, [18])],
                                   "snapshot_id bigint, snapshot_ts timestamp, topic string, partition int, offsets array<bigint>")
    r = snapshot_ranges(log, lines, feeds, snaps2, "f").collect()
    assert [(x.from_offset, x.until_offset) for x in r] == [(15, 18)]


def _flaky_store(fail_times):
    calls = {"n": 0}

    def store(df, path):
        calls["n"] += 1
        if calls["n"] <= fail_times:
            raise OSError("made-up storage failure for the test")
        df.write.mode("errorifexists").parquet(path)

    return store, calls


def test_store_then_commit_retries_then_commits(spark):
    import pytest
    root = tempfile.mkdtemp(prefix="lakeferry-commit-")
    log = spark.read.parquet(data_dir("sf0.001") + "/log_records.parquet").where(F.col("topic") == "device_beacons")
    log.write.parquet(f"{root}/landing")
    starts = log.groupBy("topic", "partition").agg(F.min("offset").alias("offset"))
    store, calls = _flaky_store(2)
    stream = SJ.from_offsets(log_stream(spark, f"{root}/landing", file_glob="*.parquet"), starts)
    SJ.store_then_commit(stream, "g", f"{root}/store", f"{root}/commits", f"{root}/ck", store=store)
    assert calls["n"] == 3
    commits = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/commits")
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    got = {(r.topic, r.partition): r.offset for r in commits.collect()}
    assert got == {(r.topic, r.partition): r.end for r in ends.collect()}

    store, calls = _flaky_store(10)
    stream = SJ.from_offsets(log_stream(spark, f"{root}/landing", file_glob="*.parquet"), starts)
    with pytest.raises(Exception):
        SJ.store_then_commit(stream, "g2", f"{root}/store2", f"{root}/commits2", f"{root}/ck2", store=store)
    assert calls["n"] == SJ.STORE_ATTEMPTS
    from lakeferry.sinks import fs
    assert not fs.exists(spark, f"{root}/commits2")


def _records(offsets, partition=0):
    return [("t", partition, o, None, bytearray(b"%d" % o), T0) for o in offsets]


def test_seen_offsets_grow_with_gaps_only(spark):
    root = tempfile.mkdtemp(prefix="lakeferry-seen-")
    seen = SeenOffsets(spark, f"{root}/seen")
    batches = [range(0, 200_000), [*range(199_990, 200_010), *range(300_000, 300_005)], range(200_010, 300_000), range(5, 50)]
    new = []
    for i, offsets in enumerate(batches):
        batch = spark.createDataFrame(_records(offsets) + _records([7, 7], 1), LOG_SCHEMA)
        fresh = seen.fresh(batch, i)
        new.append(fresh.count())
        seen.add(fresh, i)
    assert new == [200_001, 15, 99_990, 0]
    assert [seen.after(i).count() for i in range(4)] == [2, 3, 2, 2]
    assert sorted(map(tuple, seen.after(3).collect())) == [("t", 0, 0, 300_005), ("t", 1, 7, 8)]
    assert seen.fresh(batch, 0).count() == 46  # a repeated batch starts from the state before it


def test_late_files_never_move_a_group_back(spark):
    root = tempfile.mkdtemp(prefix="lakeferry-late-")
    for offsets in (range(100, 150), range(60, 100), [70, 149]):
        spark.createDataFrame(_records(offsets), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        SJ.store_then_commit(log_stream(spark, f"{root}/landing", file_glob="*.parquet"), "g", f"{root}/store", f"{root}/commits", f"{root}/ck")
    commits = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/commits").orderBy("commit_ts").collect()
    assert [r.offset for r in commits] == [150, 150, 150]
    assert spark.read.parquet(*SJ.stored_batches(spark, f"{root}/store")).count() == 90


def test_a_stream_stops_between_batches_and_goes_on(spark):
    root = tempfile.mkdtemp(prefix="lakeferry-stop-")
    for i in range(4):
        spark.createDataFrame(_records(range(i * 10, i * 10 + 12)), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")

    def run(**stop):
        SJ.archive_stream(log_stream(spark, f"{root}/landing", file_glob="*.parquet", max_files_per_trigger=1), f"{root}/base", f"{root}/ck", **stop)
        return SJ.read_archive(spark, f"{root}/base", LOG_SCHEMA).count()

    assert [run(stop_after=2), run(), run()] == [22, 42, 42]
    assert len(SJ.committed_batch_paths(spark, f"{root}/base")) == 4


def test_a_batch_counts_as_archived_only_once_its_marker_is_whole(spark, monkeypatch):
    from lakeferry.sinks import fs
    root = tempfile.mkdtemp(prefix="lakeferry-marker-")
    for i in range(3):
        spark.createDataFrame(_records(range(i * 10, i * 10 + 10)), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    write = fs.write_small_text

    def slow(session, path, text):  # a store that shows a file some time before its content
        write(session, path, "")
        time.sleep(1)
        write(session, path, text)

    monkeypatch.setattr(fs, "write_small_text", slow)
    for stop in ({"stop_after": 1}, {}):
        SJ.archive_stream(log_stream(spark, f"{root}/landing", file_glob="*.parquet", max_files_per_trigger=1), f"{root}/base", f"{root}/ck", **stop)
    assert SJ.read_archive(spark, f"{root}/base", LOG_SCHEMA).count() == 30
