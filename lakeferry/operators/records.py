"""Record-level views of a log: de-duplication, payload projections, decoders.

A log may hold the same record more than once (a producer or lander retried).
Copies share (topic, partition, offset).  ``distinct_records`` removes them on
the narrowest projection a caller needs, so a de-duplication shuffle carries
only the columns used downstream, never the whole row by default.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.text import byte_len, utf8_text

RECORD_KEY = ["topic", "partition", "offset"]
LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def distinct_records(log: DataFrame, *cols: str, order: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset) carrying ``cols``.

    The key columns and the requested columns are projected first so that the
    shuffle of the de-duplication moves only what is asked for.  Rows sharing
    a record key are landed copies of one record, identical in every column,
    so a plain ``distinct`` over the projection removes them; it stays a
    hash aggregation even with binary payloads (keeping ``first`` of a binary
    column would force a sort-based aggregation with a sort on both sides of
    the shuffle).  The shuffle hashes the whole row, record key included,
    which spreads a hot partition over all reducers.

    With ``order``, columns that include the record key, the rows are instead
    dealt out by range and sorted in that order, for a write that wants them so.
    The same shuffle and sort bring copies together."""
    wanted = RECORD_KEY + [c for c in cols if c not in RECORD_KEY]
    if order is None:
        return log.select(*wanted).distinct()
    return log.select(*wanted).repartitionByRange(*order).dropDuplicates(order).sortWithinPartitions(*order)


def of_topic(log: DataFrame, topic: str | None) -> DataFrame:
    """The rows of one topic, or all rows when ``topic`` is None."""
    return log if topic is None else log.where(F.col("topic") == F.lit(topic))


def dedupe_log(log: DataFrame) -> DataFrame:
    """Every record once, with all six columns."""
    return distinct_records(log, *LOG_COLUMNS)


# Records per output file block when a log is written laid out by partition.
OFFSETS_PER_FILE = 1 << 18


def dedupe_for_layout(log: DataFrame, block: str | None = None, block_size: int = OFFSETS_PER_FILE) -> DataFrame:
    """Every record once, clustered for a ``partitionBy("topic", "partition")`` write.

    One shuffle does both jobs: rows are hashed by (topic, partition, offset
    block), which puts all copies of a record in one task and gives each task
    a few partition folders to write, one file per block, instead of every
    task writing into every folder.  A hot partition is spread over its
    blocks.  Copies are found by one sort on the record key, which can spill and
    also gives the order of the files; a hash table would hold all payloads.

    ``block`` names a column that keeps each row's offset block."""
    x = log.select(*LOG_COLUMNS).withColumn("_blk", F.floor(F.col("offset") / F.lit(block_size)))
    by_block = x.repartition("topic", "partition", "_blk").dropDuplicates(["topic", "partition", "_blk", "offset"])
    rows = by_block.sortWithinPartitions("topic", "partition", "_blk", "offset")
    return rows.withColumnRenamed("_blk", block) if block else rows.drop("_blk")


def removed_copies(log: DataFrame) -> DataFrame:
    """Rows removed by :func:`dedupe_log`, per (topic, partition).

    Only the record key crosses the shuffle."""
    per_key = log.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy("topic", "partition")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_records"))
            .withColumn("n_removed", F.col("n_rows") - F.col("n_records")))


def project_bytes(log: DataFrame, topic: str | None = None) -> DataFrame:
    """The payload byte for byte, every stored row kept (copies included)."""
    return of_topic(log, topic).select("value")


def project_text(log: DataFrame, topic: str | None = None) -> DataFrame:
    """Each record's payload decoded as UTF-8 with invalid bytes repaired."""
    recs = distinct_records(of_topic(log, topic), "value")
    return recs.select(*RECORD_KEY, utf8_text("value").alias("text"))


# Decoders turn a binary column into a typed column.  'string' and 'bytes' are
# the presets; callers may pass any Column -> Column function instead.
DECODERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda c: utf8_text(c),
    "bytes": lambda c: c,
}


def _decoder(d: str | Callable[[Column], Column]) -> Callable[[Column], Column]:
    if callable(d):
        return d
    try:
        return DECODERS[d]
    except KeyError:
        raise ValueError(f"unknown decoder {d!r}; expected one of {sorted(DECODERS)} or a function")


def decode_records(log: DataFrame, topic: str | None = None,
                   key_decoder: str | Callable = "string",
                   value_decoder: str | Callable = "string") -> DataFrame:
    """Typed key and value columns, one row per record."""
    kd, vd = _decoder(key_decoder), _decoder(value_decoder)
    recs = distinct_records(of_topic(log, topic), "key", "value")
    return recs.select(*RECORD_KEY, kd(F.col("key")).alias("key"), vd(F.col("value")).alias("value"))


def map_records(log: DataFrame, fn: Callable[..., dict[str, Column]] | None = None,
                topic: str | None = None) -> DataFrame:
    """Apply a per-record function, one output row per stored row.

    ``fn`` receives the columns topic, partition, offset, key and value and
    returns named output columns; built from Column expressions it stays in
    whole-stage code generation."""
    fn = fn or tag_record
    rows = of_topic(log, topic)
    out = fn(F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value"))
    return rows.select(*[c.alias(n) for n, c in out.items()])


def tag_record(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> dict[str, Column]:
    """Example record function: a ``topic/partition@offset`` tag, payload size, key presence."""
    return {
        "tag": F.concat(topic, F.lit("/"), partition.cast("string"), F.lit("@"), offset.cast("string")),
        "value_len": byte_len(value).cast("int"),
        "has_key": key.isNotNull(),
    }


def map_records_arrow(log: DataFrame, fn, schema: str, topic: str | None = None) -> DataFrame:
    """Apply an arbitrary Python function to each record, in Arrow batches.

    ``fn`` receives a pandas DataFrame of (topic, partition, offset, key,
    value) and returns a pandas DataFrame with ``schema`` and the same number
    of rows.  Use column expressions (:func:`map_records`) where they suffice;
    this path is for logic Spark cannot express."""
    rows = of_topic(log, topic).select("topic", "partition", "offset", "key", "value")

    def run(batches):
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("a record function must return one row per record")
            yield out

    return rows.mapInPandas(run, schema)
