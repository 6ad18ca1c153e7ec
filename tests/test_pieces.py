"""Disjoint pieces of made-up ranges against a plain look at every offset."""

from __future__ import annotations

import random

from lakeferry.operators import pieces as P, scans as S


def some_ranges(seed, n=300, high=4000):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        start = rng.randrange(high)
        out.append(("t", rng.randrange(2), start, start + rng.choice([-3, 0, 1, 5, 40, 900]), i, rng.randrange(50)))
    return out


def test_pieces_know_their_ranges(spark):
    rows = some_ranges(1)
    ranges = spark.createDataFrame(rows, "topic string, partition int, from_offset bigint, until_offset bigint, id int, age int")
    got = P.cut_ranges(ranges, ["topic", "partition"], ["age", "id"], ["id"]).collect()
    every = P.cut_ranges(ranges, ["topic", "partition"], ["age", "id"], ["id"], every=True).collect()
    covered = {}
    for r in got:
        for offset in range(r.from_offset, r.until_offset):
            assert (r.partition, offset) not in covered
            covered[r.partition, offset] = (r.n_ranges, r.id)
    want = {}
    for _, p, start, end, i, age in rows:
        for offset in range(start, end):
            want.setdefault((p, offset), []).append((age, i))
    assert covered == {k: (len(v), min(v)[1]) for k, v in want.items()}
    assert {(r.partition, o): sorted(x.id for x in r.ranges) for r in every for o in range(r.from_offset, r.until_offset)} == {
        k: sorted(i for _, i in v) for k, v in want.items()}
    assert P.cut_ranges(ranges.limit(0), ["topic", "partition"], ["age"], ["id"]).count() == 0


def test_records_meet_their_own_piece(spark, monkeypatch):
    for most in (P.BROADCAST_PIECES, 0):
        monkeypatch.setattr(P, "BROADCAST_PIECES", most)
        pieces = spark.createDataFrame([("t", 0, 5, 9, "a"), ("t", 0, 9, 5000, "b"), ("u", 0, 0, 6, "c")],
                                       "topic string, partition int, from_offset bigint, until_offset bigint, name string")
        records = spark.createDataFrame([("t", 0, o) for o in (4, 5, 8, 9, 4999, 5000)] + [("u", 0, 5), ("u", 1, 5)],
                                        "topic string, partition int, offset bigint")
        got = P.locate(records, pieces, ["topic", "partition"], "left").collect()
        assert sorted((r.topic, r.partition, r.offset, r.name or "") for r in got) == [
            ("t", 0, 4, ""), ("t", 0, 5, "a"), ("t", 0, 8, "a"), ("t", 0, 9, "b"), ("t", 0, 4999, "b"), ("t", 0, 5000, ""), ("u", 0, 5, "c"), ("u", 1, 5, "")]
        assert P.locate(records, pieces, ["topic", "partition"]).count() == 5
        assert P.locate(records, pieces.limit(0), ["topic", "partition"]).count() == 0


def test_wide_ranges_repeat_a_record_for_each(spark, monkeypatch):
    monkeypatch.setattr(S, "FEW_RANGES", 1)
    monkeypatch.setattr(S, "RANGE_BUCKET", 8)
    monkeypatch.setattr(S, "WIDE_RANGE_BUCKETS", 4)
    rows = [r[:4] for r in some_ranges(2) if r[2] < r[3]]
    rows += rows[:3]
    records = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(0, 5000, 7)], "topic string, partition int, offset bigint")
    got = S.join_ranges(records, S.ranges_frame(spark, rows)).collect()
    assert sorted((r.partition, r.offset, r.from_offset, r.until_offset) for r in got) == sorted(
        (p, o, a, b) for _, p, a, b in rows for o in range(0, 5000, 7) if a <= o < b)
