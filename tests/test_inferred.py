"""Schemas inferred from all records of a JSON topic, against a plain Python version; the odd payloads are made up."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from helpers import data_dir
from lakeferry.plans.inferred import convert_by_inferred_schema_job
from lakeferry.plans.lake import Lake
from lakeferry.streaming.sources import LOG_SCHEMA

ODD = [
    b'{"a": 1, "A": "x", "m": 1, "o": {}, "e": {}, "n": null, "big": 9223372036854775807}',
    b' {"a": 2.0, "m": "1", "o": {"x/y": true, "t~": [1]}, "e": {}, "big": 9223372036854775808}\r\n',
    b'{"a": 1e2, "m": {"z": 1}, "b c": 5, "d": 1, "d": "last", "w": [1, "1", null, {"k": 1.10}], "OBJECT<": {"`q": 1}}',
    b'{"A": "y", "z": 1, "Z": true, "o": null}', b'{"Z": false, "m": 0.1234567890123456789012}', b'{"z": 3}', b"{}", b"", None, b"[1]", b"7", b'{"a": 1} x', b'{"a": NaN}',
    b'{"a": "\xff"}', b'{"a": 1', "{\"é\": \"\\u00e9\"}".encode(),
]


def no_number(text: str):
    raise ValueError(text)


def objects(values):
    for v in values:
        try:
            found = json.loads(v.decode().strip(" \t\r\n"), parse_constant=no_number) if v else None
        except ValueError:
            continue
        if isinstance(found, dict):
            yield found


def kind_of(values: list) -> str:
    kinds = {type(v) for v in values}
    if kinds == {int} and all(-(1 << 63) <= v < 1 << 63 for v in values):
        return "bigint"
    if kinds and kinds <= {int, float}:
        return "double"
    if kinds == {dict}:
        return "struct" if any(values) else "string"
    return {bool: "boolean", list: "array"}.get(kinds.pop(), "string") if len(kinds) == 1 else "string"


def fields(found: list[dict], pointer: str = "") -> list[tuple[str, str, int]]:
    out = []
    for name in {k for o in found for k in o}:
        values = [o[name] for o in found if o.get(name) is not None]
        path, kind = f"{pointer}/{name.replace('~', '~0').replace('/', '~1')}", kind_of(values)
        out += [(path, kind, len(values))] + (fields(values, path) if kind == "struct" else [])
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fields_of_the_ad_topic(spark, name):
    log = pq.read_table(f"{data_dir(name)}/log_records.parquet").to_pylist()
    values = {(r["partition"], r["offset"]): r["value"] for r in log if r["topic"] == "ad_impressions"}.values()
    got = convert_by_inferred_schema_job(spark, data_dir(name))
    assert sorted(map(tuple, got.collect())) == fields(list(objects(values)))


def convert(spark, values, topic="t"):
    tables, lake = Lake.scratch(spark, "test-tables").root, Lake.scratch(spark, "test-inferred")
    spark.createDataFrame([("t", 0, o, None, v, None) for o, v in enumerate(values)], LOG_SCHEMA).write.parquet(f"{tables}/log_records.parquet")
    got = convert_by_inferred_schema_job(spark, tables, topic, "2026-03-09T05:00:00Z", lake)
    return sorted(map(tuple, got.collect())), lake


def test_odd_payloads_keep_their_values(spark):
    got, lake = convert(spark, ODD)
    good = list(objects(ODD))
    assert got == fields(good)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    report = spark.read.parquet(lake.control("conversion_report")).first()
    assert (report.n_converted, report.n_dropped) == (len(good), len(ODD) - len(good))
    rows = pq.read_table(lake.dir("parquet/t/date=2026-03-09/hour=5"), partitioning=None).to_pylist()
    column = lambda name: sorted(r[name] for r in rows if r[name] is not None)
    assert len(rows) == len(good)
    assert column("m") == ["0.1234567890123456789012", "1", "1", '{"z":1}'] and column("a") == [1.0, 2.0, 100.0] and column("d") == ["last"]
    assert column("A") == ["x", "y"] and column("z") == [1, 3] and column("Z") == [False, True] and column("e") == ["{}", "{}"]
    assert column("w") == [["1", "1", None, '{"k":1.1}']]


def test_topics_without_fields_give_no_rows(spark):
    assert convert(spark, [b"{}", b"x"])[0] == [] and convert(spark, ODD, "none")[0] == []
