"""Payload decoders against brute-force Python versions and hand-built odd rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lakeferry.functions import json_payloads as J
from lakeferry.functions.beacons import beacon_columns
from lakeferry.functions.protobuf import decode_app_event, decode_app_events
from lakeferry.functions.text import utf8_text
from lakeferry.plans import convert_jobs as CJ

ODD_BYTES = [b"", b"a\xffb", b"x\ny", b"\xed\xa0\x80", b"\xe2\x82", b"caf\xc3\xa9", b"\xf0\x9f\x98\x80ok", b"\xc0\xaf"]


def test_utf8_repair_matches_python(spark):
    df = spark.createDataFrame([(bytearray(b),) for b in ODD_BYTES] + [(None,)], "value binary")
    got = [r.t for r in df.select(utf8_text("value").alias("t")).collect()]
    want = [b.decode("utf-8", "replace") for b in ODD_BYTES] + [None]
    assert got == want


def _beacon_python(b: bytes):
    text = b.decode("utf-8", "replace")
    first = text.split("\n", 1)[0].rstrip(" \r")
    parts = first.split(" ", 3)

    def tok(i):
        return parts[i] if i < len(parts) else None

    try:
        ts = datetime.strptime(tok(0) or "", "%Y-%m-%dT%H:%M:%S.%fZ") if len(tok(0) or "") == 24 else None
    except ValueError:
        ts = None
    device = tok(1) if tok(1) != "-" else None
    level = tok(2).strip(" ").upper() if tok(2) is not None else None
    message = tok(3) if tok(3) is not None else ("" if len(parts) >= 3 else None)
    extra = sum(1 for ln in text.split("\n")[1:] if ln.replace("\r", "").replace(" ", "") != "")
    return ts, device, level, message, extra


def test_beacon_lines_match_python(spark):
    # Made-up beacon lines for the test, including malformed ones.
    lines = [b"2026-03-02T00:08:12.750Z BCN-1 info door opened", b"- - WARN", b"2026-03-02T00:08:12.750Z - Error x y\r\nmore\n \r\n",
             b"garbage", b"2026-13-02T00:08:12.750Z BCN-2 debug \xff bad", b"2026-03-02T00:08:12.750Z BCN-3 INFO   spaced  "]
    df = spark.createDataFrame([(bytearray(b),) for b in lines], "value binary")
    got = [tuple(r) for r in df.select(*beacon_columns(F.col("value"))).collect()]
    want = [_beacon_python(b) for b in lines]
    assert got == want


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num: int, wire: int, payload: bytes) -> bytes:
    return _varint(num << 3 | wire) + payload


def _s(num: int, text: str) -> bytes:
    b = text.encode()
    return _field(num, 2, _varint(len(b)) + b)


def test_protobuf_decoder_cases():
    full = (_s(1, "u1") + _field(2, 0, _varint(7)) + _s(3, "tap") + _field(4, 0, _varint(1772412758181))
            + _field(5, 0, _varint(-3)) + _s(6, "a") + _s(6, "b") + _s(7, "5.1") + _field(8, 0, _varint(99))
            + _s(9, "oops") + _field(15, 5, b"\x00\x00\x00\x00"))
    d = decode_app_event(full)
    assert d == {"user_id": "u1", "session_id": 7, "event_type": "tap", "client_ts_ms": 1772412758181,
                 "duration_ms": -3, "tags": ["a", "b"], "app_version": "5.1", "amount_cents": 99, "error": "oops"}
    assert decode_app_event(_s(3, "x")) == {"event_type": "x", "tags": []}
    assert decode_app_event(full[:-3]) is None            # truncated
    assert decode_app_event(_s(1, "u")) is None            # no field 3
    assert decode_app_event(b"") is None
    assert decode_app_event(None) is None
    assert decode_app_event(_s(3, "x") + _s(2, "wrong wire type")) is None
    assert decode_app_event(_field(3, 2, _varint(2) + b"\xff\xfe")) is None  # not UTF-8


def test_protobuf_round_trip_with_library(spark):
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory
    fdp = descriptor_pb2.FileDescriptorProto(name="app_test.proto", package="t", syntax="proto3")
    m = fdp.message_type.add(name="AppEvent")
    T = descriptor_pb2.FieldDescriptorProto
    for num, name, typ, lab in [(1, "user_id", T.TYPE_STRING, T.LABEL_OPTIONAL), (2, "session_id", T.TYPE_INT64, T.LABEL_OPTIONAL),
                                (3, "event_type", T.TYPE_STRING, T.LABEL_OPTIONAL), (6, "tags", T.TYPE_STRING, T.LABEL_REPEATED),
                                (8, "amount_cents", T.TYPE_INT64, T.LABEL_OPTIONAL)]:
        m.field.add(name=name, number=num, type=typ, label=lab)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("t.AppEvent"))
    msgs = [cls(user_id="a", session_id=-5, event_type="tap", tags=["x", "y"], amount_cents=3),
            cls(event_type="open"), cls(user_id="no-type")]
    blobs = [x.SerializeToString() for x in msgs]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "id int, value binary")
    got = {r.id: (r.user_id, r.session_id, r.event_type, list(r.tags), r.amount_cents)
           for r in decode_app_events(df, ["id"]).collect()}
    assert got == {0: ("a", -5, "tap", ["x", "y"], 3), 1: (None, None, "open", [], None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_app_events_matches_python(spark, folder):
    got = {(r.partition, r.offset) for r in CJ.decode_app_events_job(spark, data_dir(folder)).collect()}
    raw = spark.read.parquet(data_dir(folder) + "/log_records.parquet").where(F.col("topic") == CJ.APP_TOPIC)
    want = {(r.partition, r.offset) for r in raw.collect()
            if decode_app_event(None if r.value is None else bytes(r.value)) is not None}
    assert got == want


def test_json_accepts_exactly_one_value(spark):
    from lakeferry.functions import json_payloads as J
    # Made-up payloads for the test, several deliberately malformed.
    texts = ['{"a":1}', ' {"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":"x\ny"}',
             '[1]', '"s"', '', 'NaN', '{"a":1,"a":2}', '{"a":"]"}', '{"a":1}\r\n', '{"a":[1,{"b":"}"}]}', '{"a":01}']
    df = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")
    got = [r.reason for r in df.select(J.quarantine_reason(F.col("value")).alias("reason")).collect()]
    want = [None, "not_json", "not_json", "not_json", "not_json", "not_json", "not_object", "not_object", "empty",
            "not_json", None, None, None, None, "not_json"]
    assert got == want


def test_ad_fields_keep_json_types(spark):
    from lakeferry.functions import json_payloads as J
    # Made-up ad events for the test, with fields of the wrong JSON type.
    rows = ['{"event":"x","geo":"str","event_time":5}', '{"event":"y","geo":[1],"price_micros":"7"}',
            '{"event":3,"geo":{"country":1,"city":"c"}}', '{"geo":null,"event":"z","campaign_id":1.5}']
    df = spark.createDataFrame([(bytearray(r.encode()),) for r in rows], "value binary")
    got = [tuple(r) for r in J.decode_ad_events(df, []).collect()]
    v = J.parse(J.json_text(F.col("value")))
    assert [tuple(r) for r in df.select(*J.ad_event_columns(v)).collect()] == got
    none = [None] * 9
    assert got == [("x", 5, *none[2:]), ("y", *none[1:]), (*none[:8], "c"), ("z", *none[1:])]


def test_a_payload_is_parsed_once_and_whole(spark, capsys):
    # Made-up payloads, most of them more or less than one object.
    good = [b'{"a": 1}', b' {"a": "]"}\n', b"{}", b'{"a": {"b": [1, 2]}}']
    bad = [b'{"a": 1} x', b'{"a": 1},2', b'{"a": 1}] [2', b'{"a": 1}, 5] x', b'{"a": 1}{"b": 2}', b"[1]", b"1", b"", b"{'a': 1}", b'{"a": "\t"}', b'{"a": 01}',
           b'{"a": NaN}', b'{"a": 1', b'{"a": "\xff"}']
    df = spark.createDataFrame([(v,) for v in [*good, *bad, None]], "value binary")
    assert sorted(bytes(r.value) for r in J.parse_objects(df, ["value"], "v").where("v is not null").collect()) == sorted(good)
    J.decode_ad_events(df, []).explain()
    assert capsys.readouterr().out.count("parseJson") == 1
