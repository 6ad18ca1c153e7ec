"""Stops at awkward moments: no record is lost, and none lands twice."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry import session
from lakeferry.functions import json_payloads as J
from lakeferry.functions.paths import to_epoch_ms
from lakeferry.operators.scans import ranges_frame, within_bounds
from lakeferry.plans import ingest
from lakeferry.plans.lake import Lake
from lakeferry.sinks import fs
from lakeferry.sources import tables as T
from lakeferry.streaming import jobs as SJ
from lakeferry.streaming.sources import LOG_SCHEMA, log_stream

RUN = to_epoch_ms("2026-03-09T00:00:00Z")


@pytest.fixture
def tables(spark):
    d = data_dir("sf0.001")
    return T.read_log(spark, d), T.read_checkpoint_lines(spark, d), T.read_feeds(spark, d)


def _run(spark, tables, lake, run_ms):
    log, lines, feeds = tables
    return ingest.run_feed(spark, log, lines, feeds, "beacon_archive", run_ms, lake)


def test_repeated_run_time_changes_nothing(spark, tables):
    lake = Lake.scratch(spark, "test-repeat")
    first = _run(spark, tables, lake, RUN)
    ledger, lines = sorted(lake.ledger().collect()), lake.written_lines().count()
    again = _run(spark, tables, lake, RUN)
    assert again.report == first.report and again.output_dir == first.output_dir
    assert sorted(lake.ledger().collect()) == ledger and lake.written_lines().count() == lines


def test_stop_between_ledger_and_checkpoint_copies_nothing_again(spark, tables, monkeypatch):
    lake = Lake.scratch(spark, "test-commit")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "write_checkpoint", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        _run(spark, tables, lake, RUN)
    monkeypatch.undo()
    second = _run(spark, tables, lake, RUN + 60_000)
    assert sum(r[4] for r in second.report) == 0
    assert lake.unfinished_commits("beacon_archive") == []
    entry = {r.partition: r.until_offset for r in lake.read_entry("beacon_archive", RUN)}
    assert {r[1]: r[2] for r in second.report} == entry


def _landing(spark, rows):
    root = tempfile.mkdtemp(prefix="lakeferry-late-")
    _land(spark, rows, root)
    return root


def _land(spark, rows, root):
    spark.createDataFrame([("t", p, o, None, b"x", None) for p, o in rows], LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{root}/landing")


def test_late_partition_is_read_from_its_start(spark):
    root = _landing(spark, [(0, o) for o in range(5)])
    starts = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, offset bigint")

    def archive():
        stream = SJ.from_offsets(log_stream(spark, f"{root}/landing", file_glob="*.parquet"), starts, ["t"])
        SJ.archive_stream(stream, f"{root}/out", f"{root}/ck")

    archive()
    _land(spark, [(1, o) for o in range(7, 12)], root)
    archive()
    got = sorted((r.partition, r.offset) for r in SJ.read_archive(spark, f"{root}/out", LOG_SCHEMA).collect())
    assert got == [(0, 3), (0, 4), *((1, o) for o in range(7, 12))]


def test_stream_that_does_not_finish_in_time_fails(spark):
    root = _landing(spark, [(0, o) for o in range(5)])
    stream = log_stream(spark, f"{root}/landing", file_glob="*.parquet")
    with pytest.raises(SJ.StreamUnfinished):
        SJ.archive_stream(stream, f"{root}/out", f"{root}/ck", timeout_s=0.01)
    SJ.archive_stream(stream, f"{root}/out", f"{root}/ck")
    assert SJ.read_archive(spark, f"{root}/out", LOG_SCHEMA).count() == 5


def test_stored_batch_is_written_once_when_its_marker_failed(spark, monkeypatch):
    root = _landing(spark, [(0, o) for o in range(10)])
    starts = spark.createDataFrame([("t", 0, 0)], "topic string, partition int, offset bigint")
    write, failed = fs.write_small_text, []

    def flaky(s, path, text):
        if "/store/" in path and not failed:
            failed.append(path)
            raise OSError("no marker")
        write(s, path, text)

    monkeypatch.setattr(fs, "write_small_text", flaky)
    SJ.store_then_commit(SJ.from_offsets(log_stream(spark, f"{root}/landing", file_glob="*.parquet"), starts), "g",
                         f"{root}/store", f"{root}/commits", f"{root}/ck")
    assert failed and spark.read.parquet(*SJ.stored_batches(spark, f"{root}/store")).count() == 10


def test_only_rows_in_reach_of_their_partition_pass(spark):
    log = spark.range(100).select(F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"),
                                  F.col("id").alias("offset"))
    got = within_bounds(log, ranges_frame(spark, [("t", 0, 0, 10), ("t", 1, 80, 90), ("t", 0, 20, 22)]))
    assert sorted(r.offset for r in got.collect()) == [*range(0, 22, 2), *range(81, 90, 2)]


def test_single_quotes_are_not_json(spark):
    texts = ["""{"event":'x'}""", """{"a":"\\'"}""", """{"a":"it's"}"""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.is_object_text(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == dict(zip(texts, [False, False, True]))


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(
        getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))))
    spark = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(spark)
