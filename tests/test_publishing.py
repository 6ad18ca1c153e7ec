"""Appending to a topic, current snapshots and the command line, on small tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from helpers import data_dir
from lakeferry import __main__ as cli
from lakeferry.operators import records
from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.publish import position_within
from lakeferry.operators.records import distinct_records
from lakeferry.plans import log_jobs, published
from lakeferry.plans.lake import Lake
from lakeferry.sinks import fs
from lakeferry.sources import tables as T
from lakeferry.streaming.sources import LOG_SCHEMA

T0 = datetime(2026, 3, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topics_combine_without_gaps_or_repeats(spark, folder):
    rows = published.combine_topics_job(spark, data_dir(folder), n_partitions=5).collect()
    source = distinct_records(spark.read.parquet(data_dir(folder) + "/log_records.parquet"), "key", "value", "timestamp").collect()
    assert sorted(map(str, (tuple(r)[:3] + tuple(r)[5:] for r in rows))) == sorted(map(str, map(tuple, source)))
    offsets, keys, order = {}, {}, {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        offsets.setdefault(r.partition, []).append(r.offset)
        if r.key is not None:
            assert keys.setdefault(bytes(r.key), r.partition) == r.partition
        mine = order.setdefault((r.source_topic, r.source_partition, r.partition), [])
        assert not mine or mine[-1] < r.source_offset
        mine.append(r.source_offset)
    assert all(found == list(range(len(found))) for found in offsets.values()) and set(offsets) == set(range(5))


def test_a_publisher_that_runs_again_adds_nothing(spark, monkeypatch):
    topic = published.PublishedTopic(spark, Lake.scratch(spark, "test-publish").dir("t"), 2, ends={0: 100, 1: 7})
    batch = lambda n: spark.createDataFrame([(None, b"%d" % i, T0, i) for i in range(n)], "key binary, value binary, timestamp timestamp, seq bigint")
    topic.append(batch(20), "a")
    claim = fs.claim_small_text

    def stopped(*_):
        raise OSError("made-up failure before the claim")

    monkeypatch.setattr(fs, "claim_small_text", stopped)
    with pytest.raises(OSError):
        topic.append(batch(9), "b")
    assert topic.read().count() == 20
    taken = []

    def late(s, path, text):  # another publisher claims the same place just before
        if not taken:
            taken.append(path)
            claim(s, path, json.dumps({"publisher": "c", "batch": "b0", "offsets": {"0": [0, 0]}}))
        return claim(s, path, text)

    monkeypatch.setattr(fs, "claim_small_text", late)
    monkeypatch.setattr(topic, "first_ends", {0: 100, 1: 7})
    topic.append(batch(9), "b")
    topic.append(batch(9), "b")
    assert [c["publisher"] for c in topic._claims()] == ["a", "c", "b"]


def test_records_laid_out_by_block_are_numbered_where_they_are(spark):
    rows = [("t", p, o, None if o % 3 else b"k", None if o % 5 == 0 else b"%d" % o, None) for p, n in ((0, 50), (1, 3)) for o in range(n) if o % 7]
    log = spark.createDataFrame(rows + rows[::2], LOG_SCHEMA)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        placed = position_within(records.dedupe_for_layout(log, "block", 8), ["topic", "partition"], "offset", "place", bucket="block")
        plan = placed._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, placed.collect()), key=lambda r: r[:3])
    finally:
        spark.conf.set(broadcast, before)
    # One shuffle of whole records; the other three carry record keys and counts only.
    assert plan.count("Exchange") == 4
    place = {p: sorted(r[2] for r in rows if r[1] == p).index for p in (0, 1)}
    assert placed.columns == [*records.LOG_COLUMNS, "place"] and got == [(*r, place[r[1]](r[2])) for r in rows]


def test_current_snapshot_is_replaced(spark):
    lake, d = Lake.scratch(spark, "test-snapshots"), data_dir("sf0.01")
    topic = "ad_impressions"
    assert log_jobs.read_current_snapshot(spark, lake, topic) is None
    log_jobs.snapshot_offsets_job(spark, d, topic, "earliest", partitions=[0, 1, 999], n=1, lake=lake)
    first = log_jobs.read_current_snapshot(spark, lake, topic).collect()
    cli.main(["snapshot", "--tables", d, "--lake", lake.root, "--topic", topic])
    now = {r.partition: r.offsets[0] for r in log_jobs.read_current_snapshot(spark, lake, topic).collect()}
    assert len(first) == 2 < len(now) and all(r.offsets[0] < now[r.partition] for r in first)
    assert spark.read.option("recursiveFileLookup", "true").parquet(lake.control("snapshot_history")).count() == len(first) + len(now)
    log_jobs.snapshot_offsets_job(spark, d, topic, "latest", partitions=[999], lake=lake)
    assert log_jobs.read_current_snapshot(spark, lake, topic).count() == len(now)  # no partition was left, so nothing was written


def test_a_run_starts_from_a_file_of_offsets(spark, tmp_path, capsys):
    d = data_dir("sf0.01")
    ends = {r.partition: r.end for r in simple_bounds(T.read_log(spark, d), "device_beacons").collect()}
    (tmp_path / "starts.txt").write_text("".join(f"x\t{p}\t{end - 3}\n" for p, end in ends.items()))
    cli.main(["ingest", "--tables", d, "--lake", str(tmp_path / "lake"), "--feed", "beacon_archive", "--run", "2026-03-09T00:00:00Z",
              "--offsets", str(tmp_path / "starts.txt"), "--columns", "3"])
    assert 0 < json.loads(capsys.readouterr().out.splitlines()[-1])["records"] <= 3 * len(ends)
