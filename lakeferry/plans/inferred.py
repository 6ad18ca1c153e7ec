"""Conversion of a JSON topic whose fields nobody has listed: its schema comes from all its records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType)

from lakeferry.functions import json_payloads as J
from lakeferry.functions.paths import to_epoch_ms
from lakeferry.operators.records import distinct_records, of_topic
from lakeferry.plans.ingest import DEFAULT_RUN
from lakeferry.plans.lake import Lake
from lakeferry.session import prepare
from lakeferry.sources import tables as T

FIELDS = "path string, type string, n_values bigint"
REPORT = "run_ms bigint, n_converted bigint, n_dropped bigint"
KINDS = {LongType: "bigint", DoubleType: "double", BooleanType: "boolean", ArrayType: "array", StructType: "struct"}


def column_type(found: DataType) -> DataType:
    """The column for values of a merged JSON type; text where no narrower type holds all of them.

    An array becomes a list of texts, with elements other than strings as JSON.  A number in a text keeps its value to 38
    digits, but not its trailing zeros."""
    if isinstance(found, StructType) and found.fields:
        return StructType([StructField(f.name, column_type(f.dataType)) for f in found.fields])
    if isinstance(found, ArrayType):
        return ArrayType(StringType())
    if isinstance(found, (LongType, BooleanType)):
        return found
    return DoubleType() if isinstance(found, (DecimalType, DoubleType)) else StringType()


def infer_schema(objects: DataFrame) -> StructType:
    """The schema of all parsed JSON objects in the column ``object``, merged where the data is read."""
    merged = objects.agg(F.schema_of_variant_agg("object")).first()[0]
    # The name of the type is all that differs from a column type; quoted field names stay as they are.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged)
    found = column_type(DataType.fromDDL(ddl))
    return found if isinstance(found, StructType) else StructType()


def ddl_of(kind: DataType) -> str:
    """A type as text, with every name quoted."""
    if isinstance(kind, StructType):
        return "struct<" + ", ".join(f"`{f.name.replace('`', '``')}`: {ddl_of(f.dataType)}" for f in kind.fields) + ">"
    return kind.simpleString()


def schema_fields(schema: StructType, pointer: str = "", column: Column | None = None) -> list[tuple[str, str, Column]]:
    """Every field with its JSON Pointer, its type and its column, outer ones first."""
    out = []
    for f in schema.fields:
        path = f"{pointer}/{f.name.replace('~', '~0').replace('/', '~1')}"
        value = F.col(f"`{f.name.replace('`', '``')}`") if column is None else column.getField(f.name)
        out.append((path, KINDS.get(type(f.dataType), "string"), value))
        if isinstance(f.dataType, StructType):
            out += schema_fields(f.dataType, path, value)
    return out


def convert_by_inferred_schema(log: DataFrame, topic: str, run_ms: int, folder: str) -> tuple[list[tuple[str, str, int]], int, int]:
    """Write a topic's JSON objects as Parquet below the hour of the run, with the schema that fits all of them.

    Returns each field with its type and number of values, and how many records were converted and dropped.  The log is
    read twice, for the schema and for the rows; all counts come from the write.  Without any field no file is written.
    ``log`` must belong to a session that tells names by letter case."""
    records = distinct_records(of_topic(log, topic), "value")
    parsed = J.parse_objects(records, [], "object")
    schema = infer_schema(parsed)
    fields, seen, total = schema_fields(schema), Observation(), Observation()
    counted = parsed.observe(total, F.count(F.lit(1)).alias("n"), F.count("object").alias("converted"))
    if not fields:
        counted.write.format("noop").mode("overwrite").save()
        return [], total.get["converted"], total.get["n"] - total.get["converted"]
    rows = counted.where(F.col("object").isNotNull()).select(F.inline(F.array(F.try_variant_get("object", "$", ddl_of(schema)))))
    clock = log.sparkSession.range(1).select(F.date_format(F.timestamp_millis(F.lit(run_ms)), "'date='yyyy-MM-dd'/hour='H")).first()[0]
    rows.observe(seen, *[F.count(value).alias(f"n{i}") for i, (_, _, value) in enumerate(fields)]).write.parquet(f"{folder}/{clock}")
    counts = seen.get
    return ([(path, kind, counts[f"n{i}"]) for i, (path, kind, _) in enumerate(fields)], total.get["converted"],
            total.get["n"] - total.get["converted"])


def convert_by_inferred_schema_job(spark: SparkSession, folder: str, topic: str = "ad_impressions", run=DEFAULT_RUN,
                                   lake: Lake | None = None) -> DataFrame:
    """Convert a JSON topic by the schema of all its records, and report each field with its type and number of values."""
    lake = lake or Lake.scratch(prepare(spark), "inferred")
    own = prepare(spark.newSession())  # as letter case must matter in this job only
    own.conf.set("spark.sql.caseSensitive", "true")
    run_ms = to_epoch_ms(run)
    fields, converted, dropped = convert_by_inferred_schema(T.read_log(own, folder), topic, run_ms, lake.dir(f"parquet/{topic}"))
    spark.createDataFrame([(run_ms, converted, dropped)], REPORT).write.mode("append").parquet(lake.control("conversion_report"))
    return spark.createDataFrame(fields, FIELDS)
