"""Hand-built edge cases: resume rules, range checks, time lookups, run folders."""

from __future__ import annotations

import re
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lakeferry.functions.paths import run_dir_for, run_dir_suffix
from lakeferry.operators import bounds as B
from lakeferry.operators import keys
from lakeferry.operators import scans as S
from lakeferry.operators.resume import ingest_ranges
from lakeferry.plans.ingest import capped_runs
from lakeferry.plans.lake import Lake
from lakeferry.sinks.archive import BadPayload, RunDirectoryTaken, claim_run_dir, write_sequence_file
from lakeferry.sources import checkpoints as C
from lakeferry.sources import kafka
from lakeferry.streaming.jobs import rate_cap

T0 = datetime(2026, 3, 2)
LOG = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def small_log(spark, offsets=range(10, 20), partition=0, seconds=None):
    rows = [("t", partition, o, bytearray(b"k"), bytearray(b"v%d" % o),
             T0 + timedelta(seconds=(seconds[i] if seconds else o))) for i, o in enumerate(offsets)]
    return spark.createDataFrame(rows, LOG)


def committed(spark, off):
    return spark.createDataFrame([("t", 0, off)], "topic string, partition int, offset bigint")


@pytest.mark.parametrize("commit, skip, want", [
    (12, 3, (12, 20)),   # normal resume
    (4, 3, (13, 20)),    # expired position
    (10, 3, (13, 20)),   # exactly at earliest
    (4, 50, (20, 20)),   # skip passes the end
    (20, 3, (20, 20)),   # caught up
])
def test_resume_rules(spark, commit, skip, want):
    b = B.simple_bounds(small_log(spark))
    r = ingest_ranges(committed(spark, commit), b, 8, skip).collect()
    assert [(x.from_offset, x.until_offset) for x in r] == [want]


def test_missing_commit_starts_at_earliest(spark):
    b = B.simple_bounds(small_log(spark))
    empty = spark.createDataFrame([], "topic string, partition int, offset bigint")
    r = ingest_ranges(empty, b, 8, 3).collect()
    assert [(x.from_offset, x.until_offset) for x in r] == [(10, 20)]
    with pytest.raises(Exception):
        ingest_ranges(empty, b, 8, 3, on_missing="error").collect()


def test_overlapping_ranges_repeat_rows(spark):
    r = S.ranges_frame(spark, [("t", 0, 10, 14), ("t", 0, 12, 16)])
    got = sorted(x.offset for x in S.scan_ranges(small_log(spark), r).collect())
    assert got == [10, 11, 12, 12, 13, 13, 14, 15]


def test_inverted_range_fails(spark):
    with pytest.raises(S.RangeError):
        S.scan_ranges(small_log(spark), S.ranges_frame(spark, [("t", 0, 15, 12)])).collect()
    with pytest.raises(S.RangeError):
        S.scan_topic(small_log(spark), "t", {0: (15, 12)})


def test_scan_topic_names_missing_partitions(spark):
    log = small_log(spark).unionByName(small_log(spark, partition=3)).unionByName(small_log(spark, partition=1))
    with pytest.raises(S.RangeError, match=r"\[1, 3\]"):
        S.scan_topic(log, "t", {0: (10, 12), 9: (0, 5)})


def test_time_lookup_out_of_order(spark):
    log = small_log(spark, offsets=range(0, 4), seconds=[10, 30, 20, 40])
    for t, want in [(5, 0), (25, 1), (50, 4)]:
        r = B.offsets_at_time(log, "t", T0 + timedelta(seconds=t)).collect()
        assert r[0].offset == want


def test_last_and_next_n(spark):
    log = small_log(spark)
    assert sorted(r.offset for r in S.scan_last_n(log, "t", {0: 12}, 5).collect()) == [10, 11]
    assert sorted(r.offset for r in S.scan_next_n(log, "t", {0: 18}, 5).collect()) == [18, 19]


def test_rate_cap_batches(spark):
    feeds = spark.createDataFrame([("f", "t", 8, "bytebuffer", "\t", 0, "/o", None, 2, 2, "smallest")],
                                  "feed string, topic string, part_num int, reader string, delimiter string, skip bigint, output_base_dir string, "
                                  "converter string, max_rate_per_partition bigint, batch_seconds int, offset_reset string")
    runs = capped_runs(spark, small_log(spark), feeds, "f", 1_772_409_600_000, Lake.scratch(spark, "test-cap"), rate_cap(2, 2))
    got = [(r.from_offset, r.until_offset, r.n_records) for r in runs.orderBy("batch").collect()]
    assert got == [(10, 14, 4), (14, 18, 4), (18, 20, 2)]
    with pytest.raises(ValueError):
        rate_cap(1, 0.5)


def test_clock_line_is_not_a_position(spark):
    feeds = spark.createDataFrame([("f", "t", 8, "\t")], "feed string, topic string, part_num int, delimiter string")
    lines = spark.createDataFrame(
        [("f", "/x/1/part-00000", T0, 1, "0\t120"), ("f", "/x/1/part-00000", T0, 2, "100\t1439510700000"),
         ("f", "/x/1/part-00000", T0, 3, " 1\t7\r"), ("f", "/x/1/part-00000", T0, 4, "1\t9"),
         ("f", "/x/1/part-00000", T0, 5, "2\t12x4"), ("f", "/x/1/part-00000", T0, 6, "  ")],
        "feed string, file string, written_at timestamp, line_no int, line string")
    pos = {r.partition: r.offset for r in C.committed_offsets(lines, feeds, "f").collect()}
    assert pos == {0: 120, 1: 9}
    status = [r.status for r in C.parse_lines(lines, feeds).orderBy("line_no").collect()]
    assert status == ["ok", "clock", "superseded", "ok", "malformed", "blank"]


def test_run_directory_name(spark):
    assert run_dir_for("/base/", 1439510700000) == "/base/2015/08/14/00-05"
    got = spark.range(1).select(run_dir_suffix(F.lit(1439510700000))).first()[0]
    assert got == "2015/08/14/00-05"


def test_run_directory_refuses_other_run(spark):
    d = tempfile.mkdtemp(prefix="lakeferry-test-") + "/2015/08/14/00-05"
    from lakeferry.sinks import fs
    first = claim_run_dir(spark, d, "feed@1")
    fs.write_small_text(spark, first + "/part", "written by an interrupted attempt")
    again = claim_run_dir(spark, d, "feed@1")
    assert first != again
    with pytest.raises(RunDirectoryTaken):
        claim_run_dir(spark, d, "feed@2")


def test_sequence_file_null_policy(spark):
    d = tempfile.mkdtemp(prefix="lakeferry-test-")
    df = spark.createDataFrame([(bytearray(b"a"),), (None,), (bytearray(b""),)], "value binary")
    with pytest.raises(BadPayload):
        write_sequence_file(df, d + "/fail", on_null="fail")
    rep = write_sequence_file(df, d + "/drop", on_null="drop")
    assert rep.written == 2 and rep.dropped == {"null": 1}


def test_kafka_options():
    o = kafka.batch_read_options([("t", 0, 5, 9), ("t", 1, 3, 3)], "h:9092")
    assert o["assign"] == '{"t": [0]}'
    assert o["startingOffsets"] == '{"t": {"0": 5}}' and o["endingOffsets"] == '{"t": {"0": 9}}'
    s = kafka.stream_options(["b", "a"], "h:9092", "earliest", 100)
    assert s["subscribe"] == "a,b" and s["maxOffsetsPerTrigger"] == "100"
    assert kafka.sink_options("out", "h:9092") == {"kafka.bootstrap.servers": "h:9092", "topic": "out"}


def test_map_records_python_path(spark):
    from lakeferry.operators.records import map_records_arrow

    def tag(pdf):
        import pandas as pd
        return pd.DataFrame({"tag": pdf["topic"] + "@" + pdf["offset"].astype(str),
                             "n": pdf["value"].map(lambda v: None if v is None else len(v))})

    out = map_records_arrow(small_log(spark), tag, "tag string, n long").collect()
    assert sorted(r.tag for r in out) == [f"t@{o}" for o in range(10, 20)]
    assert all(r.n == len(b"v%d" % int(r.tag.split("@")[1])) for r in out)


def test_checkpoint_text_files_round_trip(spark):
    from lakeferry.sinks import fs
    d = tempfile.mkdtemp(prefix="lakeferry-test-")
    fs.write_small_text(spark, d + "/1439510700000/part-00000", "0\t120\n1\t7\n100\t1439510700000\n")
    fs.write_small_text(spark, d + "/start/part-00000", "t\t0\t55\nt\t1\t66\n")
    feeds = spark.createDataFrame([("f", "t", 8, "\t")], "feed string, topic string, part_num int, delimiter string")
    lines = C.read_checkpoint_files(spark, d + "/1439510700000", "f")
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3]
    pos = {r.partition: r.offset for r in C.committed_offsets(lines, feeds, "f").collect()}
    assert pos == {0: 120, 1: 7}
    start = C.start_offset_lines(C.read_checkpoint_files(spark, d + "/start", "f"))
    assert {r.partition: r.offset for r in C.committed_offsets(start, feeds, "f").collect()} == {0: 55, 1: 66}


def test_parquet_archive_layout(spark):
    from lakeferry.sinks.archive import write_parquet_archive
    d = tempfile.mkdtemp(prefix="lakeferry-test-") + "/arch"
    write_parquet_archive(small_log(spark), d, 1439510700000, sort_within=True)
    back = spark.read.parquet(d)
    row = back.select("year", "month", "day", "slot").distinct().collect()
    assert [(str(r.year), str(r.month).zfill(2), str(r.day).zfill(2), r.slot) for r in row] == [("2015", "08", "14", "00-05")]
    assert sorted(r.offset for r in back.collect()) == list(range(10, 20))


def test_current_snapshot_is_newest(spark):
    from lakeferry.operators.snapshots import current_snapshot
    h = spark.createDataFrame([("t", 0, [5], T0), ("t", 0, [9], T0 + timedelta(hours=1)), ("t", 1, [3], T0)],
                              "topic string, partition int, offsets array<bigint>, snapshot_ts timestamp")
    got = {(r.partition, tuple(r.offsets)) for r in current_snapshot(h).collect()}
    assert got == {(0, (9,)), (1, (3,))}


@pytest.mark.parametrize("n_ranges", [None, 10, S.FEW_RANGES + 1, S.BROADCAST_RANGES + 1])
def test_join_ranges_paths_agree(spark, n_ranges):
    offs = list(range(0, 300000, 997))
    recs = spark.createDataFrame([("t", 0, o) for o in offs], "topic string, partition int, offset bigint")
    width = S.RANGE_BUCKET * (S.WIDE_RANGE_BUCKETS + 2)
    listed = [("t", 0, 0, 5000), ("t", 0, 4000, 140000), ("t", 0, 65535, 65537), ("t", 0, 10, width),
              ("t", 0, 70000, 70000), ("t", 1, 0, 999999), ("t", 0, 299000, 400000)]
    r = S.ranges_frame(spark, listed)
    kw = {} if n_ranges is None else {"n_ranges": n_ranges}
    got = sorted((x.from_offset, x.until_offset, x.offset) for x in S.join_ranges(recs, r, **kw).collect())
    want = sorted((a, b, o) for t, p, a, b in listed if p == 0 for o in offs if a <= o < b)
    assert got == want


def test_records_meet_few_of_many_narrow_ranges(spark):
    r = spark.range(20_000).selectExpr("id * 12 AS from_offset", "id * 12 + 12 + id % 5 AS until_offset")
    size = S.bucket_size()
    index = r.select(size.alias("size"), F.explode(F.sequence(F.floor(F.col("from_offset") / size), F.floor((F.col("until_offset") - 1) / size))).alias("bucket"))
    assert index.groupBy("size", "bucket").count().agg(F.max("count")).first()[0] <= 2 * S.WIDTH_STEP
    assert index.count() <= 2 * 20_000


@pytest.mark.parametrize("most", [100, 0])
def test_only_records_that_repeat_are_compared(spark, monkeypatch, most):
    """A short list of repeated records is broadcast, so others meet no shuffle; a long one gives the same rows."""
    monkeypatch.setattr(keys, "BROADCAST_HASHES", most)
    said = {0: (b"k", b"a"), 1: (None, b"a"), 2: (b"", b"a"), 3: (b"k", b"a"), 4: (None, b"a"), 5: (b"k", None), 6: (b"k", None),
            7: (b"k", b""), 8: (b"k", b""), 9: (b"a", b"k"), 10: (b"k", b"a"), 11: (b"ka", b""), 12: (b"k", b"b")}
    rows = [("t", 0, o, k, v, None) for o, (k, v) in said.items()] + [("t", 1, 0, b"k", b"a", None)]
    log = spark.createDataFrame(rows + rows[::2], LOG)
    found = keys.producer_retry_duplicates(log)
    assert sorted(map(tuple, found.collect())) == [("t", 0, 3, 0, 3), ("t", 0, 4, 1, 2), ("t", 0, 10, 0, 3)]
    assert ("BroadcastHashJoin" in found._jdf.queryExecution().sparkPlan().toString()) == (most > 0)
    # The records and their groups come from one shuffle.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*Exchange hashpartitioning\(topic#\d+, partition#\d+, offset#", plan)


def test_kafka_time_bounds():
    start = datetime(2026, 3, 5, 12, 0, 0, 1, tzinfo=timezone.utc)
    opts = kafka.time_read_options(["b", "a"], "host:1", start, start + timedelta(hours=1))
    assert opts["subscribe"] == "a,b"
    assert opts["startingTimestamp"] == "1772712000001"
    assert opts["endingTimestamp"] == "1772715600001"
    assert "endingTimestamp" not in kafka.time_read_options(["a"], "host:1", start)
    with pytest.raises(ValueError):
        kafka.time_read_options(["a"], "host:1", start, start - timedelta(hours=1))
    with pytest.raises(ValueError):
        kafka.time_read_options(["a"], "host:1", start.replace(tzinfo=None))
