"""Conversion of legacy ARC web archives to WARC, and reading of both.

ARC files are parsed by the header line of their version and by declared lengths. Each capture becomes a WARC
record with a synthesised identifier, date, type and digest; a capture whose payload was stored before becomes a
revisit record that refers to it.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeferry.llm.rows import few_rows
from lakeferry.session import shared_dir

#: Bytes of payload, about, that a reading task hands on at once.
BATCH_BYTES = 8_000_000
ARC_RECORD = ("uri string, ip string, date string, content_type string, http_header binary, payload binary, "
              "problem string, file string, position bigint")
VERSION_1 = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
#: A line with an address, a date of 14 digits and a length at its end.
LIKELY_HEADER = re.compile(rb"^[^ \n][^\n]* [0-9a-fA-F.:]+ [0-9]{14} [^\n]*[0-9]\r?$", re.M)
WARC_RECORD = ("record_id string, type string, refers_to string, uri string, date string, payload_digest string, "
               "payload_length bigint, http_header binary, payload binary")


def _unzipped(content: bytes) -> bytes:
    """A file's bytes. Gzip members, one or one for each record, are joined; of a damaged file, what can be read."""
    if content[:2] != b"\x1f\x8b":
        return content
    out, file = [], gzip.GzipFile(fileobj=io.BytesIO(content))
    try:
        while part := file.read1(1 << 16):
            out.append(part)
    except (EOFError, OSError, zlib.error):
        pass  # the record that was cut off is reported by its length
    return b"".join(out)


def _http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP header, with the blank line, and payload of a captured response; other content is all payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (None, block)


def arc_records(content: bytes) -> Iterator[tuple]:
    """Captures of one ARC file. Its first record says which version it is and which fields header lines have; a file
    without one is read as version 1.

    Where no record can be read, as its length is missing or leads past the end, a row with a `problem` stands for the
    bytes up to the next line that looks like a header."""
    at, fields, first = 0, VERSION_1, True
    while at < len(content):
        start, end = at, content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        at = end + 1
        if not line:
            continue
        # URLs may hold blanks.
        named = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        length = named.get("archive-length", "")
        if not (length.isascii() and length.isdigit()) or at + int(length) > len(content):
            likely = LIKELY_HEADER.search(content, at)
            at = likely.start() if likely else len(content)
            yield (None, None, None, None, None, None, f"no record in {at - start} bytes", start)
            continue
        block, at = content[at:at + int(length)], at + int(length)
        if first and line.startswith(b"filedesc://"):
            names = [x.lower().split() for x in block.decode("utf-8", "replace").split("\n")[1:2]]
            fields = names[0] if names and {"url", "archive-length"} <= set(names[0]) else fields
        else:
            yield (named["url"], named.get("ip-address"), named.get("archive-date"), named.get("content-type"), *_http(block), None, start)
        first = False


def warc_records(content: bytes) -> Iterator[tuple]:
    """Response and revisit records of one WARC file; a record without a length is left out."""
    at = 0
    while (at := content.find(b"WARC/1.", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        named = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        if end < 0 or not named.get("content-length", "").isdigit():
            at += 7
            continue
        at = end + 4 + int(named["content-length"])
        header, payload = _http(content[end + 4:at])
        kind = named.get("warc-type")
        if kind in ("response", "revisit"):
            size = named.get("payload-length", str(len(payload)) if kind == "response" else None)
            yield (named.get("warc-record-id", "").strip("<>"), kind, named.get("warc-refers-to", "").strip("<>") or None,
                   named.get("warc-target-uri"), named.get("warc-date"), named.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                   size and int(size), header, payload if kind == "response" else None)


def _parse(kind: str, schema: str):
    names = [c.split()[0] for c in schema.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                rows, size = [], 0
                for record in (arc_records if kind == "arc" else warc_records)(_unzipped(content)):
                    rows.append((*record[:-1], path, record[-1]) if kind == "arc" else record)
                    size += len(record[5] or b"") if kind == "arc" else len(record[8] or b"")
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return run


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all ARC files, of either version, below a folder. A task holds one file at a time.

    What can't be read is a row with nothing but `problem`, `file` and `position`."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(_parse("arc", ARC_RECORD), ARC_RECORD)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Response and revisit records of all WARC files in a folder; revisits have no payload."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInPandas(_parse("warc", WARC_RECORD), WARC_RECORD)


def capture_id() -> Column:
    """An identifier that depends on nothing but where a capture is stored."""
    digest = F.sha2(F.concat_ws(" ", F.regexp_extract("file", "[^/]*$", 0), "position", "uri", "date"), 256)
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})",
                                                         "$1-$2-$3-$4-$5"))


def _members(records: pd.Series) -> pd.Series:
    """Each record as a gzip member of its own, without the last byte.

    That byte is the highest one of the record's length, so it is zero below 16 MB, and the writer puts it between the
    records. A longer record keeps it, and an empty member follows."""
    members = (gzip.compress(r, 3, mtime=0) for r in records)
    return pd.Series([m[:-1] if m[-1] == 0 else m + gzip.compress(b"", mtime=0)[:-1] for m in members], dtype=object)


def convert_to_warc(captures: DataFrame, folder: str, record_id: Column | None = None, order: Column | None = None,
                    least_bytes: int = 100) -> None:
    """Write captures, as `read_arc` gives them, as WARC files in which each record is a gzip member of its own.

    Of captures with equal payloads of at least `least_bytes` bytes the first by `order`, their date unless given,
    is stored; the others become revisits. A null payload is an empty one, a capture that repeats in all columns is
    written again, rows with a `problem` are left out, and no captures give a folder without records.

    Payloads that repeat are found first, by their digests alone. Spark sends the table of these to all tasks while it is
    small, so that payloads stay where they were read, and joins by a shuffle when it isn't."""
    spark = captures.sparkSession
    rows = captures.where("problem is null").withColumn("payload", F.coalesce("payload", F.lit(b"")))
    rows = rows.withColumns({
        "record_id": record_id if record_id is not None else capture_id(), "length": F.length("payload"),
        "digest": F.sha2("payload", 256), "order": order if order is not None else F.col("date")})
    repeated = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    rows.where(F.col("length") >= least_bytes).groupBy("digest").agg(
        F.min(F.struct(F.col("order").isNull(), "order", "record_id"))["record_id"].alias("first_id"),
        F.count("*").alias("n")).where("n > 1").write.parquet(repeated)
    rows = rows.join(spark.read.parquet(repeated), "digest", "left").withColumn("again", F.col("first_id") != F.col("record_id"))
    again = F.coalesce("again", F.lit(False))
    block = F.concat(F.coalesce("http_header", F.lit(b"")), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    date = F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.coalesce(date, F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Target-URI: "), "uri"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <"), "first_id", F.lit(">"))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.concat(F.lit("Payload-Length: "), "length"),
        F.when(F.col("http_header").isNull(), F.concat(F.lit("Content-Type: "), "content_type")).otherwise(
            "Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(block)), F.lit("\r\n"))
    records = F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))
    members = rows.select(F.pandas_udf(_members, "binary")(records).cast("string").alias("value"))
    with few_rows(spark):
        members.write.option("lineSep", "\0").text(folder)
