"""Incremental runs end to end: a second run copies nothing; positions never fall."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry.functions.paths import to_epoch_ms
from lakeferry.functions.text import utf8_text
from lakeferry.operators.records import distinct_records, of_topic
from lakeferry.plans import ingest
from lakeferry.plans.ingest import capped_runs, run_feed
from lakeferry.plans.lake import Lake
from lakeferry.sinks.archive import read_sequence_file
from lakeferry.sources import tables as T


def _tables(spark, folder):
    d = data_dir(folder)
    return T.read_log(spark, d), T.read_checkpoint_lines(spark, d), T.read_feeds(spark, d)


def test_second_run_copies_nothing(spark):
    log, lines, feeds = _tables(spark, "sf0.01")
    lake = Lake.scratch(spark, "test-twice")
    first = run_feed(spark, log, lines, feeds, "ad_archive", to_epoch_ms("2026-03-09T00:00:00Z"), lake)
    second = run_feed(spark, log, lines, feeds, "ad_archive", to_epoch_ms("2026-03-09T01:00:00Z"), lake)
    assert sum(r[4] for r in first.report) > 0
    assert sum(r[4] for r in second.report) == 0
    ends = {r[1]: r[3] for r in first.report}
    assert all(r[2] == ends[r[1]] for r in second.report)
    archived = read_sequence_file(spark, first.output_dir).count()
    dropped = first.dropped.get("null", 0)
    assert archived + dropped == sum(r[4] for r in first.report)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_text_feed_keeps_payloads_whole(spark, folder):
    log, lines, feeds = _tables(spark, folder)
    lake = Lake.scratch(spark, "test-text")
    run_ms = to_epoch_ms("2026-03-09T00:00:00Z")
    res = run_feed(spark, log, lines, feeds, "beacon_archive", run_ms, lake)
    texts = [r.t for r in res.records.select(utf8_text("value").alias("t")).collect()]
    kept = [t for t in texts if t is not None]
    stored = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(res.output_dir).collect())
    assert any("\n" in t for t in kept)
    # Every payload and its line feed are there, in any order, and nothing else is.
    assert sorted(stored.decode().split("\n")[:-1]) == sorted(line for t in kept for line in t.split("\n"))
    assert len(stored) == sum(len(t.encode()) + 1 for t in kept)
    assert all(f"{t}\n".encode() in stored for t in kept)
    assert res.dropped == ({"null": len(texts) - len(kept)} if len(texts) > len(kept) else {})
    again = run_feed(spark, log, lines, feeds, "beacon_archive", run_ms, lake)
    assert (again.report, again.dropped) == (res.report, res.dropped)


def test_invalid_reader_is_rejected_before_output(spark):
    log, lines, feeds = _tables(spark, "sf0.01")
    lake = Lake.scratch(spark, "test-reject")
    from lakeferry.sources.feeds import FeedError
    with pytest.raises(FeedError):
        run_feed(spark, log, lines, feeds, "beacon_legacy", to_epoch_ms("2026-03-09T00:00:00Z"), lake)
    from lakeferry.sinks import fs
    assert not fs.exists(spark, lake.root)
    assert feeds.where(F.col("feed") == "beacon_legacy").count() == 1


def test_capped_runs_read_and_write_what_was_planned(spark):
    log, _, feeds = _tables(spark, "sf0.001")
    lake = Lake.scratch(spark, "test-capped-runs")
    got = capped_runs(spark, log, feeds, "beacon_archive", to_epoch_ms("2026-03-09T00:00:00Z"), lake, cap=10).collect()
    want, offsets = [], {}
    for r in distinct_records(of_topic(log, "device_beacons")).collect():
        offsets.setdefault(r.partition, []).append(r.offset)
    for p, mine in offsets.items():
        for batch, start in enumerate(range(min(mine), max(mine) + 1, 10)):
            until = min(start + 10, max(mine) + 1)
            want.append(("device_beacons", p, batch, start, until, sum(start <= o < until for o in mine)))
    assert sorted(map(tuple, got)) == sorted(want)
    assert max(r.batch for r in got) > 0 and lake.ledger().count() == len(got)


def test_a_capped_run_reads_its_own_records_only(spark, monkeypatch):
    log = spark.createDataFrame([("device_beacons", p, o, b"x") for p, offsets in enumerate(([*range(12), 40, 40], range(3, 9))) for o in offsets],
                                "topic string, partition int, offset bigint, value binary")
    read = []

    def run(session, own, *args, **kw):
        read.append(own.count())
        return run_feed(session, own, *args, **kw)

    monkeypatch.setattr(ingest, "run_feed", run)
    lake = Lake.scratch(spark, "test-capped-reads")
    got = capped_runs(spark, log, _tables(spark, "sf0.001")[2], "beacon_archive", to_epoch_ms("2026-03-09T00:00:00Z"), lake, cap=10).collect()
    # Partition 0 has no offsets from 12 to 39, and its last record came twice.
    assert read == [16, 2, 0, 0, 2]
    assert sorted((r.partition, r.batch, r.n_records) for r in got) == [(0, 0, 10), (0, 1, 2), (0, 2, 0), (0, 3, 0), (0, 4, 1), (1, 0, 6)]


def test_capped_runs_walk_the_backlog(spark):
    log, lines, feeds = _tables(spark, "sf0.01")
    lake = Lake.scratch(spark, "test-capped")
    full = run_feed(spark, log, lines, feeds, "beacon_archive", to_epoch_ms("2026-03-09T00:00:00Z"),
                    Lake.scratch(spark, "test-capped-full"))
    want = {r[1]: (r[2], r[3]) for r in full.report}
    seen, t = {}, to_epoch_ms("2026-03-09T00:00:00Z")
    for i in range(40):
        res = run_feed(spark, log, lines, feeds, "beacon_archive", t + i * 60_000, lake, cap=30)
        for _, p, a, b, n, _ in res.report:
            assert b - a <= 30
            lo, hi = seen.get(p, (a, a))
            assert a == hi or p not in seen
            seen[p] = (lo if p in seen else a, b)
        if all(seen.get(p, (0, -1))[1] >= want[p][1] for p in want):
            break
    assert {p: v for p, v in seen.items() if p in want} == want
