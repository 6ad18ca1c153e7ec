"""Sessions that a stream cuts, with made-up activity that lands late, twice or can't be decoded."""

from __future__ import annotations

import random
from itertools import groupby

from lakeferry.plans.lake import Lake
from lakeferry.sinks import fs
from lakeferry.streaming.sessions import GAP_MS, SessionStore, decoding_counts, sessionize_stream
from lakeferry.streaming.sources import LOG_SCHEMA, log_stream

T0 = 1_772_409_600_000


def varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def activity(user: str, ms: int) -> bytes:
    name = user.encode()
    return b"\x0a" + varint(len(name)) + name + b"\x20" + varint(ms)


def expected(events):
    """(user, first, last, count) of every session, from all events sorted."""
    out = []
    for user, rows in groupby(sorted(events), key=lambda e: e[0]):
        for _, ms in rows:
            if out and out[-1][0] == user and ms - out[-1][2] <= GAP_MS:
                out[-1] = (user, out[-1][1], ms, out[-1][3] + 1)
            else:
                out.append((user, ms, ms, 1))
    return sorted(out)


def test_sessions_equal_those_of_all_events_sorted_after_every_batch(spark):
    rng = random.Random(5)
    times = [T0 + rng.randrange(0, 4 * 24 * 60) * 60_000 for _ in range(300)]
    # Exactly a gap apart, one more than that, around the epoch, and the ends of the number range.
    times += [T0, T0 + GAP_MS, T0 + 2 * GAP_MS + 1, -GAP_MS + 1, 0, GAP_MS - 1, -(1 << 63), (1 << 63) - 1]
    events = [(("busy", "busy", "Busy", "\u00e9", "")[i % 5], t) for i, t in enumerate(times)]
    events += [("busy", t) for t in times[-8:]]
    rng.shuffle(events)
    bad = [None, b"", b"\x0a\x05ab", b"\x20\x01", b"\x0a\x01a", b"\x0a\x01\xff\x20\x01"]
    values = [activity(u, t) for u, t in events] + bad
    rows = [("t", 0, o, None, v, None) for o, v in enumerate(values)]
    lake = Lake.scratch(spark, "test-sessions")
    landing, base = lake.dir("landing"), lake.dir("s")
    for start, stop in ((0, 100), (80, 200), (200, len(rows))):
        spark.createDataFrame(rows[start:stop] + rows[start:start + 5], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        store = sessionize_stream(log_stream(spark, landing, file_glob="*.parquet"), base, lake.control("c"))
        assert sorted(map(tuple, store.sessions().collect())) == expected(events[:stop])
    counts = decoding_counts(spark, base).collect()
    assert (len(counts), sum(c.n_records for c in counts), sum(c.n_not_decoded for c in counts)) == (3, len(rows), len(bad))


def test_a_late_event_joins_two_sessions_and_other_days_keep_their_files(spark):
    store = SessionStore(spark, Lake.scratch(spark, "test-joined").dir("s"))
    events = lambda *rows: spark.createDataFrame(rows, "user_id string, client_ms bigint")
    store.add(events(("u", T0), ("u", T0 + 2 * GAP_MS), ("u", T0 + 100 * GAP_MS)), 0)
    folders = {d.folder for d in store._days(0)}
    store.add(events(("u", T0 + GAP_MS)), 1)
    assert sorted(map(tuple, store.sessions().collect())) == [("u", T0, T0 + 2 * GAP_MS, 3), ("u", T0 + 100 * GAP_MS, T0 + 100 * GAP_MS, 1)]
    assert len(folders & {d.folder for d in store._days(1)}) == 1
    assert SessionStore(spark, Lake.scratch(spark, "test-joined").dir("none")).sessions().count() == 0


def jobs_of(spark, group, action):
    """How many Spark jobs an action starts."""
    spark.sparkContext.setJobGroup(group, "counted jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_a_batch_takes_few_jobs_and_counts_only_once_it_is_finished(spark):
    store = SessionStore(spark, Lake.scratch(spark, "test-finished").dir("s"))
    events = lambda *rows: spark.createDataFrame(rows, "user_id string, client_ms bigint")
    store.add(events(("u", T0)), 0)
    assert jobs_of(spark, "test-finished", lambda: store.add(events(("u", T0 + GAP_MS), ("v", T0)), 1)) <= 8
    before = sorted(map(tuple, store.sessions().collect()))
    assert before == [("u", T0, T0 + GAP_MS, 2), ("v", T0, T0, 1)]
    days = store.write(events(("v", T0 + GAP_MS)), 2)
    fs.write_small_text(spark, f"{store.folder}/batches/2.stopped", "[")
    assert not store.has(2) and sorted(map(tuple, store.sessions().collect())) == before
    store.finish(days, 2)
    assert sorted(map(tuple, store.sessions().collect())) == [before[0], ("v", T0, T0 + GAP_MS, 2)]
