"""Described messages, mirrored positions and last clicks, on records made up for the test."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry.functions.messages import DescriptionError, MessageField, decode_message, decode_messages, message_schema
from lakeferry.functions.protobuf import decode_app_event
from lakeferry.plans import consumer_jobs, convert_jobs, event_jobs
from lakeferry.plans.lake import Lake
from lakeferry.sinks import fs
from lakeferry.streaming.sources import LOG_SCHEMA


def varint(n):
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def field(number, wire, data):
    return varint(number << 3 | wire) + (varint(len(data)) + data if wire == 2 else data)


NUMBERS = [MessageField(1, "a", "sint32"), MessageField(2, "b", "double"), MessageField(3, "c", "int64", True), MessageField(4, "d", "bool"),
           MessageField(5, "e", "fixed32"), MessageField(6, "f", "bytes"), MessageField(7, "g", "uint64"), MessageField(8, "h", "int32")]


def test_fields_follow_the_description():
    minus = (1 << 64) - 5
    data = (field(1, 0, varint(9)) + field(2, 1, b"\0\0\0\0\0\0\xf0?") + field(3, 0, varint(1)) + field(3, 2, varint(2) + varint(minus)) + field(4, 0, b"\1")
            + field(5, 5, b"\1\0\0\0") + field(6, 2, b"\xff") + field(7, 0, varint(minus)) + field(8, 0, varint(minus)) + field(99, 2, b"skipped"))
    want = {"a": -5, "b": 1.0, "c": [1, 2, -5], "d": True, "e": 1, "f": b"\xff", "g": minus, "h": -5}
    assert decode_message(data, NUMBERS) == want
    group = varint(50 << 3 | 3) + field(1, 0, b"\7") + varint(50 << 3 | 4)
    assert decode_message(group + data + field(1, 2, b"other type") + field(4, 0, b"\0"), NUMBERS) == want | {"d": False}
    empty = {f.name: [] if f.repeated else None for f in NUMBERS}
    assert decode_message(b"", NUMBERS) == empty and decode_message(None, NUMBERS) is None
    for bad in (data[:-1], b"\0", b"\x0b", b"\x0c", b"\x0f", b"\x80" * 11, field(3, 2, b"\x80")):
        assert decode_message(bad, NUMBERS) is None
    assert decode_message(field(1, 2, b"\xff"), [MessageField(1, "a", "string")]) is None


@pytest.mark.parametrize("fields", [[], [MessageField(0, "a", "int64")], [MessageField(1, "a", "text")], [MessageField(1, "a b", "int64")],
                                    [MessageField(1, "a", "int64"), MessageField(1, "b", "int64")], [MessageField(1, "Offset", "int64")],
                                    [MessageField(1, "a", "int64"), MessageField(2, "A", "int64")], [MessageField(19500, "a", "int64")]])
def test_a_bad_description_fails_before_any_output(spark, fields):
    with pytest.raises(DescriptionError):
        message_schema(fields, ["partition", "offset", "date", "hour"])
    lake = Lake.scratch(spark, "test-description")
    if fields:
        with pytest.raises(DescriptionError):
            convert_jobs.convert_by_message_description_job(spark, data_dir("odd"), fields=fields, lake=lake)
    assert not fs.exists(spark, lake.root)


def test_topic_converts_by_two_descriptions(spark):
    log = spark.read.parquet(data_dir("sf0.01") + "/log_records.parquet").where("topic = 'app_activity_pb'")
    values = {(r.partition, r.offset): r.value for r in log.collect()}
    lake = Lake.scratch(spark, "test-described")
    got = {(r.partition, r.offset): r for r in convert_jobs.convert_by_message_description_job(spark, data_dir("sf0.01"), lake=lake).collect()}
    assert all(k in got for k, v in values.items() if decode_app_event(v))  # all that the fixed decoder reads, and some more
    for k, r in got.items():
        known = decode_app_event(values[k])
        if known:
            assert (r.user_id, r.event_type, r.duration_ms, r.tags, r.amount_cents) == tuple(
                known.get(c) for c in ("user_id", "event_type", "duration_ms", "tags", "amount_cents"))
    report = spark.read.parquet(lake.control("conversion_report")).first()
    assert (report.n_converted, report.n_dropped) == (len(got), len(values) - len(got))
    other = convert_jobs.convert_by_message_description_job(spark, data_dir("odd"), fields=[MessageField(7, "version", "string")])
    assert other.columns == ["partition", "offset", "version"] and other.where("version is not null").count()
    assert decode_messages(log.limit(0), NUMBERS, ["offset"]).columns == ["offset", *"abcdefgh"]


def test_groups_go_on_at_the_same_record(spark, monkeypatch):
    monkeypatch.setattr(consumer_jobs.K, "RANK_BLOCK", 8)
    at = datetime(2026, 3, 2)
    offsets = [o for o in range(100, 160) if o % 7 and not 120 < o < 140]
    log = spark.createDataFrame([("t", 0, o, b"%d" % o, b"v", at) for o in offsets + offsets[:5]], LOG_SCHEMA)
    positions = [0, 100, 105, 106, 121, 130, 159, 160, 999]
    commits = spark.createDataFrame([(f"g{p}", "t", 0, p, None, at) for p in positions] + [("none", "t", 1, 5, None, at)],
                                    "group_id string, topic string, partition int, offset bigint, metadata string, commit_ts timestamp")
    folder = tempfile.mkdtemp(prefix="lakeferry-mirror-") + "/m"
    got = {r.group_id: r for r in consumer_jobs.migrate_groups(commits, log, folder).collect()}
    mirror = {r.offset: r.key for r in spark.read.parquet(f"{folder}/log").collect()}
    assert sorted(mirror) == list(range(len(offsets))) and (got["none"].mirror_offset, got["none"].n_remaining) == (0, 0)
    for p in positions:
        rest = [mirror[o] for o in range(got[f"g{p}"].mirror_offset, len(mirror))]
        assert rest == [b"%d" % o for o in offsets if o >= p] and got[f"g{p}"].n_remaining == len(rest)


def test_last_click_of_a_busy_device(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aab"), rng.randrange(60), i % 3, i, rng.choice(["click", "conversion"])) for i in range(400)]
    table = spark.createDataFrame(rows, "device string, time bigint, partition int, offset bigint, event string")
    click = F.when(F.col("event") == "click", F.struct("time", "partition", "offset"))
    got = event_jobs.latest_before(table, ["device"], "time", click, 7).where("event = 'conversion'").collect()
    assert len(got) == sum(r[4] == "conversion" for r in rows)
    for r in got:
        before = [(t, p, o) for d, t, p, o, e in rows if e == "click" and d == r.device and t <= r.time]
        assert (tuple(r.latest) if r.latest else None) == max(before, default=None)
