"""JSON payloads: strict object detection and typed field extraction, JVM-side.

Payloads are parsed once into a VARIANT.  A field is returned only when its
JSON type matches: a number sent as text, a fraction where an integer is
expected, or a nested value where a string is expected all give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.text import is_utf8, trim_json_ws


def json_text(value: Column) -> Column:
    """The payload as text without surrounding JSON whitespace (null unless valid UTF-8)."""
    return F.when(is_utf8(value), trim_json_ws(value.cast("string")))


# The 32 ASCII control characters, which JSON allows only as whitespace
# between tokens, never raw inside strings.
CONTROL_CHARS = "".join(chr(i) for i in range(32))
# Characters that the streaming JSON functions accept where the standard doesn't.
LENIENT_CHARS = CONTROL_CHARS + "'"


def exactly_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value (RFC 8259), false otherwise.

    Two streaming parses decide it without building any value: ``[text]`` must
    be an array of one element, and ``{"k":text}`` must parse, which fails when
    the text closes the array wrapper early.  They reject trailing content,
    NaN and leading zeros but tolerate raw control characters inside strings and
    single-quoted strings, so a text holding any such character is also parsed strictly."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    doubtful = F.length(F.translate(text, LENIENT_CHARS, "")) < F.length(text)
    strict = F.when(doubtful, F.try_parse_json(text).isNotNull()).otherwise(F.lit(True))
    return F.coalesce(one & closed & strict, F.lit(False))


def is_object_text(text: Column) -> Column:
    """True when the text is exactly one JSON value and that value is an object."""
    return exactly_one_value(text) & F.coalesce(text.startswith("{"), F.lit(False))


def parse(text: Column) -> Column:
    """VARIANT of a text holding exactly one JSON value, else null."""
    return F.when(exactly_one_value(text), F.try_parse_json(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str, kind: str) -> Column:
    """``kind`` is 'string' or 'bigint'; null unless the JSON value has that type."""
    f = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(f)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "bigint":
        return F.when(t == "BIGINT", F.try_variant_get(v, path, "bigint"))
    raise ValueError(kind)


# Fields of an ad impression event: output name, JSON path, type.
AD_EVENT_FIELDS = [
    ("event", "$.event", "string"),
    ("event_time", "$.event_time", "bigint"),
    ("ad_id", "$.ad_id", "string"),
    ("campaign_id", "$.campaign_id", "bigint"),
    ("device_id", "$.device_id", "string"),
    ("placement", "$.placement", "string"),
    ("price_micros", "$.price_micros", "bigint"),
    ("country", "$.geo.country", "string"),
    ("city", "$.geo.city", "string"),
]


def parse_objects(df, keep: list[str], name: str):
    """``keep`` plus, as ``name``, the VARIANT of the binary ``value`` if that is exactly one JSON object, else null.

    A parser stops after the first complete value, so a text is parsed once as ``[text,mark]``, its mark being a hash of
    it.  The mark comes second only if the text is one value: a text that closes the array early or has a comma of its
    own would have to hold its own hash.  Each step runs inside a one-row generator, so the optimizer cannot copy it
    into filters that it pushes further down the plan."""
    def step(rows, *made: Column):
        return rows.select(*keep, F.inline(F.array(F.struct(*made))))

    texts = step(df, json_text(F.col("value")).alias("_text"))
    mark = F.xxhash64("_text")
    marked = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = step(texts, F.when(F.col("_text").startswith("{"), marked).alias("_marked"), mark.alias("_mark"))
    whole = F.try_variant_get("_marked", "$[1]", "bigint") == F.col("_mark")
    return step(parsed, F.when(whole, F.try_variant_get("_marked", "$[0]", "variant")).alias(name))


def _struct_schema(fields) -> str:
    """A struct of VARIANT fields mirroring the JSON paths, e.g. geo.country."""
    top: dict[str, list[str]] = {}
    for _, path, _ in fields:
        parts = path[2:].split(".")
        top.setdefault(parts[0], [])
        if len(parts) == 2:
            top[parts[0]].append(parts[1])
    items = [f"{k}: struct<{', '.join(f'{c}: variant' for c in v)}>" if v else f"{k}: variant"
             for k, v in top.items()]
    return f"struct<{', '.join(items)}>"


def ad_event_columns(v: Column, names: list[str] | None = None) -> list[Column]:
    """Typed ad event fields of a parsed payload, optionally only the named ones.

    The object is cast once into a struct of VARIANT fields; each field is then
    kept only when its JSON type matches (a number sent as text is null)."""
    wanted = [f for f in AD_EVENT_FIELDS if names is None or f[0] in names]
    return _typed_fields(F.try_variant_get(v, "$", _struct_schema(wanted)), wanted)


def _typed_fields(s: Column, wanted) -> list[Column]:
    out = []
    for name, path, kind in wanted:
        parts = path[2:].split(".")
        f = s.getField(parts[0])
        if len(parts) == 2:
            f = f.getField(parts[1])
        want = "STRING" if kind == "string" else "BIGINT"
        out.append(F.when(F.schema_of_variant(f) == want, F.try_variant_get(f, "$", kind)).alias(name))
    return out


def decode_ad_events(df, keep: list[str], names: list[str] | None = None):
    """Rows of ``df`` whose binary ``value`` is one JSON object, as ``keep``
    plus typed ad event fields (all, or the named ones).

    Each payload is parsed once (:func:`parse_objects`); the object is then cast once
    into a struct of VARIANT fields."""
    wanted = [f for f in AD_EVENT_FIELDS if names is None or f[0] in names]
    g = parse_objects(df, keep, "_v")
    s = g.where(F.col("_v").isNotNull()).select(
        *keep, F.try_variant_get(F.col("_v"), "$", _struct_schema(wanted)).alias("_s"))
    return s.select(*keep, *_typed_fields(F.col("_s"), wanted))


def object_flag(df, keep: list[str]):
    """``keep`` plus ``is_object``: whether ``value`` is one JSON object (no parse)."""
    return df.select(*keep, is_object_text(json_text(F.col("value"))).alias("is_object"))


def quarantine_reason(value: Column) -> Column:
    """null, empty, not_utf8, not_json, not_object, or null for a clean object."""
    text = json_text(value)
    return (F.when(value.isNull(), "null")
            .when(F.octet_length(value) == 0, "empty")
            .when(~is_utf8(value), "not_utf8")
            .when(~exactly_one_value(text), "not_json")
            .when(~F.coalesce(text.startswith("{"), F.lit(False)), "not_object"))
