"""ARC archives made up for the test, broken ones among them, against their conversion as read back."""

from __future__ import annotations

import glob
import gzip
import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from lakeferry.llm import archives

HEADS = {1: "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n",
         2: "2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
MIDDLE = {1: " ", 2: " 200 - - 0 x.arc "}


def record(uri, block, version=1, date="20070102030405", length=None):
    line = f"{uri} 192.0.2.1 {date} text/html{MIDDLE[version]}{len(block) if length is None else length}\n"
    return line.encode() + block + b"\n"


def head(version):
    return record("filedesc://x.arc", HEADS[version].encode(), version)


def test_conversion_keeps_every_capture(spark, tmp_path):
    long, other = b"<p>one</p>\r\n\0" * 20, b"x" * 99
    blocks = [HTTP + long, HTTP + other, HTTP + other, long, HTTP, b"", HTTP + long, b"z" * (1 << 24) + b"\xff\n"]
    dates = [f"2007010203040{9 - i}" for i in range(len(blocks))]
    uris = [f"http://a.example/{i} b" for i in range(len(blocks))]
    rows = list(zip(uris, blocks, dates))
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(head(1) + b"".join(record(u, b, 1, d) for u, b, d in rows[:4]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(head(2)) + b"".join(gzip.compress(record(u, b, 2, d)) for u, b, d in rows[4:]))
    archives.convert_to_warc(archives.read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    got = {r.uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert sorted(got) == sorted(uris)
    payloads = {u: b.removeprefix(HTTP) for u, b, _ in rows}
    first = {}
    for u, _, _ in sorted(rows, key=lambda r: r[2]):
        first.setdefault(payloads[u], u)
    for u, b, d in rows:
        r, payload = got[u], payloads[u]
        again = len(payload) >= 100 and first[payload] != u
        assert (r.type, r.payload_length, r.payload_digest) == ("revisit" if again else "response", len(payload), sha256(payload).hexdigest())
        assert r.payload == (None if again else payload) and r.date == f"2007-01-02T03:04:0{d[-1]}Z"
        assert r.refers_to == (got[first[payload]].record_id if again else None)
        assert r.http_header == (HTTP if b.startswith(HTTP) else None)
    members = []
    for path in glob.glob(str(tmp_path / "warc/part-*")):
        content = open(path, "rb").read()
        while content:
            one = zlib.decompressobj(31)
            members.append(one.decompress(content))
            content = one.unused_data
    assert sorted(m.count(b"WARC/1.1\r\n") for m in members) == [0] + [1] * len(blocks)  # an empty one follows the longest record


def test_broken_archives_lose_only_what_is_broken():
    good = [record(f"http://a.example/{i}", b"text %d" % i) for i in range(3)]
    read = lambda content: [(r[0], r[5], r[6] is not None) for r in archives.arc_records(archives._unzipped(content))]
    want = [(f"http://a.example/{i}", b"text %d" % i, False) for i in range(3)]
    bad = (None, None, True)
    assert read(b"".join(good)) == want  # no version block
    assert read(head(1) + good[0] + record("http://b.example", b"lost", length="many") + good[1]) == [want[0], bad, want[1]]
    assert read(head(1) + good[0] + record("http://b.example", b"lost\nmore", length=10**9) + good[1]) == [want[0], bad, want[1]]
    assert read(head(1) + good[0] + good[1][:-5]) == [want[0], bad]
    assert read(b"\0\1 no archive\n" * 3) == [bad] and read(b"") == [] == read(b"\n\n") == read(head(2))
    assert read(head(1) + record("filedesc://later", b"kept")) == [("filedesc://later", b"kept", False)]
    cut = gzip.compress(head(1)) + gzip.compress(good[0]) + gzip.compress(good[1])[:-12]
    assert read(cut)[0] == want[0]
    assert list(archives.warc_records(b"WARC/1.1\r\nWARC-Type: response\r\n\r\nno length, WARC/1.0")) == []


def test_no_captures_and_odd_columns(spark, tmp_path):
    none = spark.createDataFrame([], archives.ARC_RECORD)
    archives.convert_to_warc(none, str(tmp_path / "none"))
    assert archives.read_warc(spark, str(tmp_path / "none")).count() == 0
    rows = [("http://a", None, None, None, None, None, None, "f", 1), ("http://a", None, None, None, None, None, None, "f", 1),
            (None, None, None, None, None, None, "no record", "f", 2)]
    odd = spark.createDataFrame(rows, archives.ARC_RECORD).withColumn("again", F.lit("a"))
    archives.convert_to_warc(odd, str(tmp_path / "odd"))
    got = archives.read_warc(spark, str(tmp_path / "odd")).collect()
    assert [(r.type, r.payload, r.date) for r in got] == [("response", b"", "1970-01-01T00:00:00Z")] * 2
