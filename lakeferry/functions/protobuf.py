"""Decoding of the app-activity protobuf payload.

The message has fields 1 user_id string, 2 session_id int64, 3 event_type
string, 4 client_ts_ms int64, 5 duration_ms int64, 6 tags repeated string,
7 app_version string, 8 amount_cents int64, 9 error string.  A payload
decodes when it parses completely with these wire types and carries field 3;
unknown fields are skipped.  The wire format is read directly: a varint and
length-prefix walk over each payload, run inside Arrow batches.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need not have the
# package installed to decode payloads.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field number -> (column, kind): 'str' length-delimited UTF-8, 'int' varint int64.
APP_EVENT_FIELDS = {
    1: ("user_id", "str"),
    2: ("session_id", "int"),
    3: ("event_type", "str"),
    4: ("client_ts_ms", "int"),
    5: ("duration_ms", "int"),
    6: ("tags", "strs"),
    7: ("app_version", "str"),
    8: ("amount_cents", "int"),
    9: ("error", "str"),
}
APP_EVENT_COLUMNS = [c for c, _ in APP_EVENT_FIELDS.values()]
APP_EVENT_SCHEMA = ("user_id string, session_id bigint, event_type string, client_ts_ms bigint, "
                    "duration_ms bigint, tags array<string>, app_version string, amount_cents bigint, "
                    "error string")


class _Bad(Exception):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if i >= len(buf) or shift > 63:
            raise _Bad()
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & 0xFFFFFFFFFFFFFFFF, i
        shift += 7


def decode_app_event(buf: bytes | None) -> dict | None:
    """Decoded fields, or None when the payload is null, empty, malformed or lacks field 3."""
    if not buf:
        return None
    out: dict = {"tags": []}
    i, n = 0, len(buf)
    try:
        while i < n:
            tag, i = _varint(buf, i)
            num, wire = tag >> 3, tag & 7
            if num == 0:
                raise _Bad()
            spec = APP_EVENT_FIELDS.get(num)
            if wire == 0:
                v, i = _varint(buf, i)
                if spec is None:
                    continue
                if spec[1] != "int":
                    raise _Bad()
                out[spec[0]] = v - (1 << 64) if v >= 1 << 63 else v
            elif wire == 2:
                ln, i = _varint(buf, i)
                if i + ln > n:
                    raise _Bad()
                chunk = buf[i:i + ln]
                i += ln
                if spec is None:
                    continue
                if spec[1] == "int":
                    raise _Bad()
                text = chunk.decode("utf-8")
                if spec[1] == "strs":
                    out["tags"].append(text)
                else:
                    out[spec[0]] = text
            elif wire in (1, 5):
                step = 8 if wire == 1 else 4
                if spec is not None or i + step > n:
                    raise _Bad()
                i += step
            else:
                raise _Bad()
    except (_Bad, UnicodeDecodeError):
        return None
    if "event_type" not in out:
        return None
    return out


def decode_batches(batches: Iterator[pa.RecordBatch], keep: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: decode ``value`` and keep ``keep`` columns of decodable rows."""
    for batch in batches:
        cols = {k: batch.column(k).to_pylist() for k in keep}
        out = {k: [] for k in keep}
        out.update({c: [] for c in APP_EVENT_COLUMNS})
        for idx, v in enumerate(batch.column("value").to_pylist()):
            d = decode_app_event(v)
            if d is None:
                continue
            for k in keep:
                out[k].append(cols[k][idx])
            for c in APP_EVENT_COLUMNS:
                out[c].append(d.get(c))
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def decode_app_events(df, keep: list[str]):
    """Decodable rows of ``df`` (with a binary ``value``) as typed columns plus ``keep``."""
    from pyspark.sql.types import StructType
    base = StructType([df.schema[k] for k in keep])
    schema = StructType(base.fields + StructType.fromDDL(APP_EVENT_SCHEMA).fields)
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(schema)
    cols = list(keep) + ["value"]
    return df.select(*cols).mapInArrow(lambda it: decode_batches(it, keep, arrow_schema), schema)
