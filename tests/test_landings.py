"""Landed files taken one by one, in groups or at once, with made-up files that overlap and land late."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry.functions.paths import to_epoch_ms
from lakeferry.operators.bounds import simple_bounds
from lakeferry.plans.ingest import run_feed
from lakeferry.plans.lake import Lake
from lakeferry.plans.landings import FileIndex, HourlyArchive
from lakeferry.sinks import fs
from lakeferry.sources import tables as T
from lakeferry.streaming.jobs import ArchiveIncomplete, check_archive
from lakeferry.streaming.sources import LOG_SCHEMA

T0 = datetime(2026, 3, 2)
# file_id, hours after the start at which it landed, partition, from, until
FILES = [(1, 1, 0, 0, 40), (1, 1, 1, 0, 10), (2, 2, 0, 30, 60), (4, 3, 0, 80, 100), (3, 4, 0, 55, 85), (5, 5, 1, 10, 10), (6, 6, 0, 100, 101), (7, 7, 0, 101, 102),
         (8, 8, 0, 102, 103)]


@pytest.fixture(scope="module")
def landings(spark):
    rows = [(f, T0 + timedelta(hours=at), "t", p, a, b) for f, at, p, a, b in FILES]
    return spark.createDataFrame(rows, "file_id bigint, landed_at timestamp, topic string, partition int, from_offset bigint, until_offset bigint")


@pytest.fixture(scope="module")
def log(spark):
    stamp = lambda o: None if o % 10 == 3 else T0 + timedelta(minutes=o * 7 % 180 if o < 100 else 5)
    rows = [("t", p, o, b"k", None if o == 7 else b"x" * (o % 5), stamp(o)) for p, n in ((0, 103), (1, 10)) for o in range(n) if o % 9]
    return spark.createDataFrame(rows + rows[:20], LOG_SCHEMA)


def up_to(landings, hour):
    return landings.where(F.col("landed_at") <= F.lit(T0 + timedelta(hours=hour)))


def test_index_is_the_same_in_steps_and_reads_new_files_only(spark, landings, log):
    once, steps = (FileIndex(spark, Lake.scratch(spark, "test-index").dir("i")) for _ in range(2))
    once.extend(log, landings)
    for hour, least in ((1, 0), (3, 10), (4, 50), (8, 85)):
        # Offsets that only earlier files held are gone from the log by now.
        steps.extend(log.where((F.col("offset") >= least) | (F.col("partition") == 1)), up_to(landings, hour))
    steps.extend(log, landings)
    want = sorted(map(str, once.rows().collect()))
    got = {(r.file_id, r.partition): r for r in steps.rows().collect()}
    assert len(want) == len(FILES) == len(got) and got[5, 1].n_records == 0 and got[5, 1].min_offset is None
    assert sorted(map(str, got.values())) == want
    assert sum(r.n_new for r in got.values()) == log.select("partition", "offset").distinct().count()
    assert sorted(once.bounds("t").collect()) == sorted(simple_bounds(log, "t").collect())
    assert {r.file_id for r in once.files_for_offsets("t", 0, 56, 59).collect()} == {2, 3}
    assert {r.file_id for r in once.files_for_times("t", T0 + timedelta(hours=2), T0 + timedelta(hours=9)).collect()} == {1, 2, 3, 4}


def test_hours_are_the_same_in_steps_and_untouched_ones_keep_their_files(spark, landings, log):
    once, steps = (HourlyArchive(spark, Lake.scratch(spark, "test-hours").dir("h")) for _ in range(2))
    once.add(log, landings)
    state = []
    for hour in (1, 2, 3, 4, 5, 6, 7, 8, 8):
        steps.add(log, up_to(landings, hour))
        state.append({r.hour: (r.n_records, r.folders) for r in steps.hours().collect()})
    shown = ["topic", "hour", "n_records", "n_bytes", "n_updates", "complete_at"]
    assert sorted(map(str, steps.hours().select(shown).collect())) == sorted(map(str, once.hours().select(shown).collect()))
    assert state[-1] == state[-2] == state[-2] | {k: v for k, v in state[4].items() if k == T0 + timedelta(hours=1)}
    for before, after in zip(state, state[1:]):
        assert all(after[h][1] == folders for h, (n, folders) in before.items() if after[h][0] == n)
    assert max(len(folders) for _, folders in state[-1].values()) <= 4 and any("merged" in f for _, fs in state[-1].values() for f in fs)
    key = ["partition", "offset", "key", "value", "timestamp"]
    assert sorted(map(str, steps.records(steps.hours()).select(key).collect())) == sorted(map(str, log.select(key).distinct().collect()))


def test_records_are_shuffled_once_on_their_way_to_an_hour(spark, landings, log, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        if "/data/run=" in path:
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    archive = HourlyArchive(spark, Lake.scratch(spark, "test-shuffles").dir("h"))
    # File 5 holds no offsets at all, and the log may hold copies of a record without a key, a payload or a time.
    archive.add(log, landings.where("file_id = 5"))
    assert archive.hours().count() == 0
    bare = log.where("partition = 1").select("topic", "partition", "offset", *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in ("key", "value", "timestamp")])
    both = log.where("partition = 0").unionAll(bare).unionAll(bare)
    archive.add(both, landings)
    assert [p.count("Exchange") - p.count("BroadcastExchange") for p in plans[1:]] == [1]
    key = ["partition", "offset", "key", "value", "timestamp"]
    assert sorted(map(str, archive.records(archive.hours()).select(key).collect())) == sorted(map(str, both.select(key).distinct().collect()))


def test_erased_records_are_in_no_file_and_other_hours_keep_theirs(spark, landings):
    # Made-up records: key a is deleted at offset 40, b at 12 and 70, c never; a null key can't be deleted.
    tombstones = {(0, 40): b"a", (0, 12): b"b", (0, 70): b"b"}
    key = lambda p, o: tombstones.get((p, o)) or (b"a", b"b", b"c", None)[o % 4]
    rows = [("t", p, o, key(p, o), None if (p, o) in tombstones else b"%d/%d" % (p, o), None if o == 1 else T0 + timedelta(minutes=3 * o))
            for p, n in ((0, 103), (1, 10)) for o in range(n)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    archive = HourlyArchive(spark, Lake.scratch(spark, "test-erase").dir("h"))
    for hour in range(1, 9):
        archive.add(log, up_to(landings, hour))
    before = {r.hour: r.folders for r in archive.hours().collect()}
    last = {b"a": 40, b"b": 70}
    stays = lambda r: not (r[1] == 0 and r[2] < last.get(r[3], 0))
    lost = archive.erase_deleted().collect()
    assert sum(r.n_erased for r in lost) == sum(not stays(r) for r in rows)
    assert sum(r.bytes_erased for r in lost) == sum(len(r[4] or b"") for r in rows if not stays(r))
    after = {r.hour: r.folders for r in archive.hours().collect()}
    assert {h for h in before if before[h] != after[h]} == {r.hour for r in lost} < set(before)
    on_disk = spark.read.parquet(f"{archive.folder}/data").select("partition", "offset").collect()
    assert sorted(map(tuple, on_disk)) == sorted((r[1], r[2]) for r in rows if stays(r))
    assert archive.unused_folders() == [] and archive.erase_deleted().count() == 0


def test_erasing_leaves_files_of_earlier_runs_to_their_owner(spark, landings, log):
    folder = Lake.scratch(spark, "test-erase").dir("h")
    HourlyArchive(spark, folder).add(log, landings)
    later = HourlyArchive(spark, folder)
    lost = later.erase_deleted().collect()
    unused = later.unused_folders()
    # Offset 7 is a tombstone; the records before it lie in the first hour and, without a timestamp, in the null hour.
    assert {r.hour for r in lost} == {T0, None} and len(unused) == 2 and all(fs.exists(spark, f) for f in unused)
    assert HourlyArchive(spark, Lake.scratch(spark, "test-erase").dir("empty")).erase_deleted().count() == 0


def test_runs_take_their_bounds_from_the_index(spark):
    d = data_dir("sf0.01")
    log, lines, feeds = T.read_log(spark, d), T.read_checkpoint_lines(spark, d), T.read_feeds(spark, d)
    index = FileIndex(spark, Lake.scratch(spark, "test-bounds").dir("i"))
    index.extend(log, T.read_table(spark, d, "log_landings"))
    run_ms = to_epoch_ms("2026-03-09T00:00:00Z")
    by_index = run_feed(spark, log, lines, feeds, "ad_archive", run_ms, Lake.scratch(spark, "test-a"), bounds=index.bounds())
    assert by_index.report == run_feed(spark, log, lines, feeds, "ad_archive", run_ms, Lake.scratch(spark, "test-b")).report


def test_an_archive_with_lost_or_repeated_records_is_refused(log):
    records = log.dropDuplicates(["partition", "offset"])
    assert {r.partition: r.n_archived for r in check_archive(log, records).collect()} == {0: 91, 1: 8}
    for wrong in (records.where("offset != 5"), records.unionAll(records.limit(1)), log):
        with pytest.raises(ArchiveIncomplete):
            check_archive(log, wrong)
