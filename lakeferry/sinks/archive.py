"""Payload archives: gzip SequenceFile, plain text lines, run directories.

Payload-only sinks cannot represent a null payload, and a text line cannot hold
a line break.  Both sinks therefore take a policy: ``fail`` stops the job
before anything counts as written, ``drop`` skips such records and reports how
many were skipped and why.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.text import utf8_text
from lakeferry.sinks import fs

NULL_WRITABLE = "org.apache.hadoop.io.NullWritable"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
# Hadoop settings for block-compressed gzip SequenceFiles.
GZIP_SEQUENCE_CONF = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.GzipCodec",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
}


class BadPayload(RuntimeError):
    """A payload the chosen sink cannot store under the ``fail`` policy."""


@dataclass
class SinkReport:
    written: int = 0
    dropped: dict = field(default_factory=dict)


def _policy(on_bad: str) -> str:
    if on_bad not in ("fail", "drop"):
        raise ValueError("policy must be 'fail' or 'drop'")
    return on_bad


def write_sequence_file(values: DataFrame, path: str, on_null: str = "fail",
                        counts: tuple[int, int] | None = None) -> SinkReport:
    """Write a ``value`` binary column as gzip SequenceFiles of
    (NullWritable, BytesWritable).  Spark has no DataFrame writer for this
    format, so the payload column alone crosses into the RDD API here.

    ``counts`` (rows, null payloads), when the caller already has them, saves
    the counting pass."""
    _policy(on_null)
    if counts is None:
        c = values.agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("nn")).collect()[0]
        counts = (c.n, c.n - c.nn)
    n, n_null = counts
    if n_null and on_null == "fail":
        raise BadPayload(f"{n_null} null payloads cannot be stored in a SequenceFile")
    rdd = values.where(F.col("value").isNotNull()).select("value").rdd.map(lambda r: (None, r[0]))
    rdd.saveAsNewAPIHadoopFile(path, SEQUENCE_OUTPUT, keyClass=NULL_WRITABLE,
                               valueClass=BYTES_WRITABLE, conf=GZIP_SEQUENCE_CONF)
    return SinkReport(written=n - n_null, dropped={"null": n_null} if n_null else {})


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read (NullWritable, BytesWritable) SequenceFiles back as a ``value`` column."""
    rdd = spark.sparkContext.sequenceFile(path, NULL_WRITABLE, BYTES_WRITABLE).map(lambda kv: (bytes(kv[1]),))
    return spark.createDataFrame(rdd, "value binary")


def text_lines(values: DataFrame) -> DataFrame:
    """Repaired text of each payload with the reason it cannot be a line, if any."""
    text = utf8_text("value")
    reason = (F.when(F.col("value").isNull(), "null")
              .when(text.contains("\n") | text.contains("\r"), "line_break"))
    return values.select(text.alias("line"), reason.alias("reason"))


def write_text(values: DataFrame, path: str, on_bad: str = "fail") -> SinkReport:
    """Write one UTF-8 line per payload, no escaping and no codec.

    The job that writes also counts the payloads that cannot be a line, by reason
    (null, line_break).  Only the ``fail`` policy looks for them beforehand."""
    _policy(on_bad)
    lines = text_lines(values)
    if on_bad == "fail":
        bad = {r.reason: r.n for r in lines.where("reason is not null").groupBy("reason").agg(F.count("*").alias("n")).collect()}
        if bad:
            raise BadPayload(f"payloads that cannot be text lines: {bad}")
    seen = Observation()
    counted = lines.observe(seen, F.count_if(F.col("reason").isNull()).alias("written"),
                            F.count_if(F.col("reason") == "null").alias("null"),
                            F.count_if(F.col("reason") == "line_break").alias("line_break"))
    counted.where(F.col("reason").isNull()).select("line").write.mode("errorifexists").text(path)
    counts = seen.get
    return SinkReport(written=counts.pop("written"), dropped={k: v for k, v in counts.items() if v})


def write_payload_text(values: DataFrame, path: str) -> SinkReport:
    """Write each payload as UTF-8 text with a line feed after it; null payloads are dropped and counted.

    Line breaks inside a payload stay as they are, so no text is lost, but such a
    payload takes several lines when the archive is read line by line."""
    seen = Observation()
    text = values.select(utf8_text("value").alias("text")).observe(
        seen, F.count("text").alias("written"), F.count_if(F.col("text").isNull()).alias("null"))
    text.where(F.col("text").isNotNull()).write.mode("errorifexists").text(path)
    counts = seen.get
    return SinkReport(written=counts["written"], dropped={"null": counts["null"]} if counts["null"] else {})


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text archives back as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


class RunDirectoryTaken(RuntimeError):
    """The output directory already belongs to another run."""


RUN_MARKER = "_RUN_ID"


def claim_run_dir(spark: SparkSession, run_dir: str, run_id: str) -> str:
    """Claim ``run_dir`` for ``run_id`` and return a fresh attempt folder in it.

    Two runs in the same minute map to the same directory; the second is
    refused.  A restart of the same run gets a new ``attempt-N`` folder, so an
    interrupted attempt is never overwritten or deleted; the run's ledger entry
    names the attempt that completed."""
    run_dir = run_dir.rstrip("/")
    marker = f"{run_dir}/{RUN_MARKER}"
    owner = fs.read_small_text(spark, marker)
    if owner is not None and owner.strip() != run_id:
        raise RunDirectoryTaken(f"{run_dir} belongs to run {owner.strip()}")
    if owner is None:
        if fs.exists(spark, run_dir):
            raise RunDirectoryTaken(f"{run_dir} exists and belongs to no known run")
        if not fs.create_small_text(spark, marker, run_id):
            raise RunDirectoryTaken(f"{run_dir} was claimed by another run just now")
    attempts = [d for d in fs.list_dirs(spark, run_dir) if d.startswith("attempt-")]
    n = 1 + max((int(d.split("-", 1)[1]) for d in attempts), default=0)
    return f"{run_dir}/attempt-{n}"


def write_parquet_archive(records: DataFrame, base: str, run_ms: int, sort_within: bool = False) -> str:
    """Archive records (envelope and payload) as Parquet under
    ``base/year=YYYY/month=MM/day=DD/slot=HH-mm`` of the run clock in UTC.

    With ``sort_within`` the rows of each log partition are written by one
    task in offset order, as a broker-side copy would be, at the cost of a
    shuffle keyed by (topic, partition)."""
    ts = F.timestamp_millis(F.lit(run_ms))
    out = records.select(
        "*", F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH-mm").alias("slot"))
    if sort_within:
        out = out.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
    out.write.mode("append").partitionBy("year", "month", "day", "slot").parquet(base)
    return base
