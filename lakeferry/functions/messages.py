"""Decoding of Protocol Buffers messages by a description that is given at run time."""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VARINT, FIXED64, BYTES, START_GROUP, END_GROUP, FIXED32 = range(6)


class DescriptionError(ValueError):
    """A message description that no schema can be built from."""


class NotAMessage(Exception):
    """Bytes that are not one complete message."""


def _signed(bits: int) -> Callable[[int], int]:
    return lambda v: (v & (1 << bits) - 1) - ((v >> bits - 1 & 1) << bits)


def _zigzag(v: int) -> int:
    return v >> 1 ^ -(v & 1)


def _fixed(code: str) -> Callable[[bytes], int | float]:
    return lambda v: struct.unpack("<" + code, v)[0]


# Type name: wire type, column type and how a value on the wire is read.
TYPES: dict[str, tuple[int, str, Callable]] = {
    "int32": (VARINT, "int", _signed(32)), "int64": (VARINT, "bigint", _signed(64)),
    "uint32": (VARINT, "bigint", lambda v: v & 0xFFFFFFFF), "uint64": (VARINT, "decimal(20,0)", lambda v: v),
    "sint32": (VARINT, "int", lambda v: _zigzag(v & 0xFFFFFFFF)), "sint64": (VARINT, "bigint", _zigzag),
    "bool": (VARINT, "boolean", bool), "enum": (VARINT, "int", _signed(32)),
    "fixed32": (FIXED32, "bigint", _fixed("I")), "sfixed32": (FIXED32, "int", _fixed("i")), "float": (FIXED32, "float", _fixed("f")),
    "fixed64": (FIXED64, "decimal(20,0)", _fixed("Q")), "sfixed64": (FIXED64, "bigint", _fixed("q")), "double": (FIXED64, "double", _fixed("d")),
    "string": (BYTES, "string", lambda v: v.decode("utf-8")), "bytes": (BYTES, "binary", bytes),
}


@dataclass(frozen=True)
class MessageField:
    number: int
    name: str
    type: str
    repeated: bool = False


def message_schema(fields: list[MessageField], taken: list[str]) -> StructType:
    """The columns of a described message; ``taken`` are column names that it can't have."""
    names = {c.lower() for c in taken}
    for f in fields:
        if f.type not in TYPES:
            raise DescriptionError(f"field {f.name!r}: unknown type {f.type!r}")
        if not 1 <= f.number < 1 << 29 or 19000 <= f.number < 20000:
            raise DescriptionError(f"field {f.name!r}: {f.number} is no field number")
        if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", f.name) or f.name.lower() in names:
            raise DescriptionError(f"field name {f.name!r} is invalid or taken")
        names.add(f.name.lower())
    if not fields or len({f.number for f in fields}) < len(fields):
        raise DescriptionError("a description needs fields, each with a number of its own")
    kinds = [(f"array<{TYPES[f.type][1]}>" if f.repeated else TYPES[f.type][1]) for f in fields]
    return StructType.fromDDL(", ".join(f"`{f.name}` {kind}" for f, kind in zip(fields, kinds)))


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = 0
    for shift in range(0, 70, 7):
        if at >= len(data):
            break
        value |= (data[at] & 0x7F) << shift
        at += 1
        if data[at - 1] < 0x80:
            return value & (1 << 64) - 1, at
    raise NotAMessage


def wire_values(data: bytes) -> Iterator[tuple[int, int, int | bytes]]:
    """Field number, wire type and value of everything in a message, without what groups hold."""
    at, groups = 0, []
    while at < len(data):
        tag, at = _varint(data, at)
        number, wire = tag >> 3, tag & 7
        if not 1 <= number < 1 << 29:
            raise NotAMessage
        if wire == VARINT:
            value, at = _varint(data, at)
        elif wire in (FIXED32, FIXED64, BYTES):
            size = {FIXED32: 4, FIXED64: 8}.get(wire)
            if size is None:
                size, at = _varint(data, at)
            value, at = data[at:at + size], at + size
            if at > len(data):
                raise NotAMessage
        elif wire == START_GROUP:
            groups.append(number)
            continue
        elif wire == END_GROUP and groups and groups.pop() == number:
            continue
        else:
            raise NotAMessage
        if not groups:
            yield number, wire, value
    if groups:
        raise NotAMessage


def _packed(data: bytes, wire: int) -> Iterator[int | bytes]:
    """Values of a repeated number that are packed into one field."""
    at = 0
    while at < len(data):
        if wire == VARINT:
            value, at = _varint(data, at)
        else:
            size = 4 if wire == FIXED32 else 8
            value, at = data[at:at + size], at + size
            if at > len(data):
                raise NotAMessage
        yield value


def decode_message(data: bytes | None, fields: list[MessageField]) -> dict | None:
    """A message's described fields, or None if the value is null, no complete message or has text that isn't UTF-8.

    Other fields, and those with another wire type than described, are skipped.  Of a single field that occurs more than
    once the last value counts; an absent one is null, an absent repeated one an empty list."""
    if data is None:
        return None
    described = {f.number: (f, *TYPES[f.type]) for f in fields}
    out: dict = {f.name: [] if f.repeated else None for f in fields}
    try:
        for number, wire, value in wire_values(data):
            if number not in described:
                continue
            f, expected, _, read = described[number]
            if wire == expected:
                values = [read(value)]
            elif f.repeated and wire == BYTES:
                values = [read(v) for v in _packed(value, expected)]
            else:
                continue
            if f.repeated:
                out[f.name] += values
            else:
                out[f.name] = values[0]
    except (NotAMessage, UnicodeDecodeError):
        return None
    return out


def decode_messages(rows: DataFrame, fields: list[MessageField], keep: list[str], every: bool = False) -> DataFrame:
    """Rows whose binary ``value`` is a message: the columns ``keep`` and one for each described field.

    With ``every``, the other rows stay too, with nulls for all fields."""
    schema = StructType([rows.schema[k] for k in keep] + message_schema(fields, keep).fields)
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decode_message(v, fields) for v in batch.column("value").to_pylist()]
            if every:
                found = [m or dict.fromkeys([f.name for f in fields]) for m in found]
            kept = batch.select(keep).filter(pa.array([m is not None for m in found], pa.bool_()))
            messages = [m for m in found if m is not None]
            columns = [pa.array([m[f.name] for m in messages], arrow.field(f.name).type) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], schema=arrow)

    return rows.select(*keep, "value").mapInArrow(decode, schema)
