"""Conversion of archived payloads into typed, hourly Parquet rows.

JSON is parsed JVM-side into a VARIANT; protobuf payloads are decoded in Arrow
batches; beacon text lines are split with column expressions.  Each job counts
what it could not convert instead of failing, and merges small output files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions import json_payloads as J
from lakeferry.functions.beacons import beacon_columns
from lakeferry.functions.messages import MessageField, decode_messages, message_schema
from lakeferry.functions.paths import to_epoch_ms
from lakeferry.functions.protobuf import APP_EVENT_COLUMNS, decode_app_events
from lakeferry.functions.text import trim_unicode_ws
from lakeferry.operators.records import distinct_records, of_topic
from lakeferry.plans.ingest import DEFAULT_RUN, ingest_ranges_cte, run_feed
from lakeferry.plans.lake import Lake
from lakeferry.plans.sqlparts import RECORDS_CTE
from lakeferry.session import prepare
from lakeferry.sinks.archive import read_sequence_file, read_text, write_sequence_file, write_text
from lakeferry.sources import tables as T

AD_TOPIC = "ad_impressions"
APP_TOPIC = "app_activity_pb"
BEACON_TOPIC = "device_beacons"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return T.read_log(spark, folder)


def run_partition_columns(run_ms: int) -> list:
    """date (yyyy-MM-dd) and hour (0-23) of the run clock in UTC."""
    ts = F.timestamp_millis(F.lit(run_ms))
    return [F.date_format(ts, "yyyy-MM-dd").alias("date"), F.hour(ts).cast("int").alias("hour")]


def write_hourly(df: DataFrame, path: str) -> int:
    """Write Parquet partitioned by date and hour; returns the number of rows, as counted by the write itself.

    All rows of a run belong to one hour, so each input split gives one file, and
    small inputs share splits: files are merged without a shuffle of the rows."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy("date", "hour").parquet(path)
    return seen.get["n"]


def convert_once(rows: DataFrame, path: str) -> dict[int, int]:
    """Write converted rows and count them by log partition.

    Payloads are read and converted once: the counts come from the partition
    column of the written files, which is a few bytes for each file."""
    write_hourly(rows, path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return {r.partition: r.n for r in written.groupBy("partition").agg(F.count(F.lit(1)).alias("n")).collect()}


# ---- JSON -----------------------------------------------------------------

def json_decode_quarantine(log: DataFrame, topic: str = AD_TOPIC) -> DataFrame:
    """Records of a JSON topic with the reason they cannot be decoded."""
    r = distinct_records(of_topic(log, topic), "value")
    return r.select("partition", "offset", J.quarantine_reason(F.col("value")).alias("reason"),
                    F.octet_length("value").cast("int").alias("value_len"), "value")


def json_decode_quarantine_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Split the ad topic into clean records and a quarantine with reasons."""
    # Classified once and kept (memory, spilling to disk) for the two writes.
    classified = json_decode_quarantine(_log(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    lake = lake or Lake.scratch(spark, "json-quarantine")
    try:
        classified.where(F.col("reason").isNotNull()).write.mode("append").parquet(lake.dir("quarantine"))
        classified.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(lake.dir("clean"))
    finally:
        classified.unpersist()
    q = spark.read.parquet(lake.dir("quarantine"))
    return q.select("partition", "offset", "reason", "value_len")


JSON_DECODE_QUARANTINE_SQL = f"""
WITH {RECORDS_CTE},
t AS (SELECT "partition", "offset", "value", try(decode("value")) AS txt FROM recs WHERE topic = '{AD_TOPIC}'),
c AS (SELECT *, CASE WHEN "value" IS NULL THEN 'null'
                     WHEN octet_length("value") = 0 THEN 'empty'
                     WHEN txt IS NULL THEN 'not_utf8'
                     WHEN NOT json_valid(trim(txt, ' ' || chr(9) || chr(10) || chr(13))) THEN 'not_json'
                     WHEN CASE WHEN json_valid(trim(txt, ' ' || chr(9) || chr(10) || chr(13)))
                               THEN json_type(trim(txt, ' ' || chr(9) || chr(10) || chr(13))) END <> 'OBJECT' THEN 'not_object'
                END AS reason FROM t)
SELECT "partition", "offset", reason, CAST(octet_length("value") AS INTEGER) AS value_len FROM c WHERE reason IS NOT NULL
"""


def hourly_event_counts(log: DataFrame) -> DataFrame:
    """Decoded ad events per hour of event time and event name, with devices and spend."""
    # Parse where the data is read, then de-duplicate the few typed columns:
    # copies of a record parse to equal rows, and payloads never cross the shuffle.
    ev = J.decode_ad_events(of_topic(log, AD_TOPIC), ["topic", "partition", "offset"],
                            ["event", "event_time", "device_id", "price_micros"])
    x = ev.distinct().where(F.col("event").isNotNull() & F.col("event_time").isNotNull())
    hour = F.date_trunc("hour", F.timestamp_millis("event_time"))
    return (x.groupBy(hour.alias("hour"), F.lower(trim_unicode_ws("event")).alias("event"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("device_id").alias("n_devices"),
                 F.sum(F.coalesce("price_micros", F.lit(0))).cast("bigint").alias("spend_micros")))


def hourly_event_counts_job(spark, folder):
    """Hourly ad event counts over the whole log: the first check after hourly conversion."""
    return hourly_event_counts(_log(spark, folder))


_AD_JSON_CTE = f"""{RECORDS_CTE},
t AS (SELECT "partition", "offset", trim(try(decode("value")), ' ' || chr(9) || chr(10) || chr(13)) AS txt
      FROM recs WHERE topic = '{AD_TOPIC}'),
o AS (SELECT "partition", "offset", txt FROM t WHERE txt IS NOT NULL AND CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT'),
e AS (SELECT "partition", "offset",
        CASE WHEN json_type(txt, '$.event') = 'VARCHAR' THEN json_extract_string(txt, '$.event') END AS event,
        CASE WHEN json_type(txt, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(txt, '$.device_id') = 'VARCHAR' THEN json_extract_string(txt, '$.device_id') END AS device_id,
        CASE WHEN json_type(txt, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.campaign_id') AS BIGINT) END AS campaign_id,
        CASE WHEN json_type(txt, '$.price_micros') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.price_micros') AS BIGINT) END AS price_micros,
        CASE WHEN json_type(txt, '$.geo.country') = 'VARCHAR' THEN json_extract_string(txt, '$.geo.country') END AS country
      FROM o)"""

HOURLY_EVENT_COUNTS_SQL = f"""
WITH {_AD_JSON_CTE}
SELECT date_trunc('hour', make_timestamp(event_time * 1000)) AS hour, lower(trim(event)) AS event,
       count(*) AS n_events, count(DISTINCT device_id) AS n_devices,
       CAST(sum(coalesce(price_micros, 0)) AS BIGINT) AS spend_micros
FROM e WHERE event IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""


def convert_json_lines(lines: DataFrame, run_ms: int) -> DataFrame:
    """Typed ad events from text lines that are one JSON object each."""
    x = lines.select(F.col("line").cast("binary").alias("value"))
    ev = J.decode_ad_events(x, [])
    return ev.select("*", *run_partition_columns(run_ms))


def json_archive_to_parquet_job(spark: SparkSession, folder: str, run=DEFAULT_RUN,
                                lake: Lake | None = None) -> DataFrame:
    """Archive the ad topic's clean one-line payloads as text, then convert that
    archive into hourly Parquet, counting dropped lines."""
    log = _log(spark, folder)
    lake = lake or Lake.scratch(spark, "json-archive")
    run_ms = to_epoch_ms(run)
    values = of_topic(log, AD_TOPIC).where(J.is_utf8(F.col("value"))).select("value")
    archive = lake.dir("archive/ad_impressions")
    lines_written = write_text(values, archive, on_bad="drop").written
    rows = convert_json_lines(read_text(spark, archive), run_ms)
    out = lake.dir("parquet/ad_impressions")
    n = write_hourly(rows, out)
    spark.createDataFrame([(run_ms, n, lines_written - n)], "run_ms bigint, n_converted bigint, n_dropped bigint") \
        .write.mode("append").parquet(lake.control("conversion_report"))
    back = spark.read.parquet(out)
    return back.select("event", "event_time", "ad_id", "campaign_id", "device_id", "placement",
                       "price_micros", "country", "city", F.col("date").cast("string"), F.col("hour").cast("int"))


def _json_archive_sql() -> str:
    return f"""
WITH d AS (SELECT try(decode("value")) AS raw FROM log_records WHERE topic = '{AD_TOPIC}'),
t AS (SELECT trim(raw, ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM d
      WHERE raw IS NOT NULL AND NOT contains(raw, chr(10)) AND NOT contains(raw, chr(13))),
o AS (SELECT txt FROM t WHERE CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT')
SELECT
  CASE WHEN json_type(txt, '$.event') = 'VARCHAR' THEN json_extract_string(txt, '$.event') END AS event,
  CASE WHEN json_type(txt, '$.event_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.event_time') AS BIGINT) END AS event_time,
  CASE WHEN json_type(txt, '$.ad_id') = 'VARCHAR' THEN json_extract_string(txt, '$.ad_id') END AS ad_id,
  CASE WHEN json_type(txt, '$.campaign_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.campaign_id') AS BIGINT) END AS campaign_id,
  CASE WHEN json_type(txt, '$.device_id') = 'VARCHAR' THEN json_extract_string(txt, '$.device_id') END AS device_id,
  CASE WHEN json_type(txt, '$.placement') = 'VARCHAR' THEN json_extract_string(txt, '$.placement') END AS placement,
  CASE WHEN json_type(txt, '$.price_micros') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.price_micros') AS BIGINT) END AS price_micros,
  CASE WHEN json_type(txt, '$.geo.country') = 'VARCHAR' THEN json_extract_string(txt, '$.geo.country') END AS country,
  CASE WHEN json_type(txt, '$.geo.city') = 'VARCHAR' THEN json_extract_string(txt, '$.geo.city') END AS city,
  strftime(make_timestamp({to_epoch_ms(DEFAULT_RUN)} * 1000), '%Y-%m-%d') AS date,
  CAST(hour(make_timestamp({to_epoch_ms(DEFAULT_RUN)} * 1000)) AS INTEGER) AS hour
FROM o
"""


JSON_ARCHIVE_TO_PARQUET_SQL = _json_archive_sql()


def ingest_json_feed_job(spark: SparkSession, folder: str, run=DEFAULT_RUN, lake: Lake | None = None) -> DataFrame:
    """The ad feed's run: incremental archive with the skip rule, then its JSON
    payloads converted to hourly Parquet."""
    log = _log(spark, folder)
    lines, feeds = T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder)
    lake = lake or Lake.scratch(spark, "ingest-json")
    run_ms = to_epoch_ms(run)
    res = run_feed(spark, log, lines, feeds, "ad_archive", run_ms, lake)
    recs = res.records
    rows = J.decode_ad_events(recs, ["partition", "offset"]).drop("offset").select("*", *run_partition_columns(run_ms))
    n_conv = convert_once(rows, lake.dir("parquet/ad_impressions"))
    report = [(t, p, a, b, n, n_conv.get(p, 0), n - n_conv.get(p, 0)) for t, p, a, b, n, _ in res.report]
    df = spark.createDataFrame(report, "topic string, partition int, from_offset bigint, until_offset bigint, "
                                       "n_records bigint, n_converted bigint, n_dropped bigint")
    df.coalesce(1).write.mode("append").parquet(lake.control("conversion_report/ad_archive"))
    return df


INGEST_JSON_FEED_SQL = f"""
WITH {ingest_ranges_cte('ad_archive')},
x AS (SELECT r."partition", r.from_offset, r.until_offset, y."offset",
             trim(try(decode(y."value")), ' ' || chr(9) || chr(10) || chr(13)) AS txt
      FROM r LEFT JOIN recs y ON y.topic = (SELECT topic FROM f) AND y."partition" = r."partition"
       AND y."offset" >= r.from_offset AND y."offset" < r.until_offset)
SELECT (SELECT topic FROM f) AS topic, "partition", from_offset, until_offset, count("offset") AS n_records,
       count(*) FILTER (WHERE txt IS NOT NULL AND CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT') AS n_converted,
       count("offset") - count(*) FILTER (WHERE txt IS NOT NULL AND CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT') AS n_dropped
FROM x GROUP BY ALL
"""


# ---- protobuf -------------------------------------------------------------

def decode_app_events_job(spark, folder):
    """Decode the app topic's protobuf payloads into typed rows keyed by partition and offset."""
    r = distinct_records(of_topic(_log(spark, folder), APP_TOPIC), "value")
    return decode_app_events(r, ["partition", "offset"])


def protobuf_archive_to_parquet_job(spark: SparkSession, folder: str, run=DEFAULT_RUN,
                                    lake: Lake | None = None) -> DataFrame:
    """Archive the app topic's payloads as a gzip SequenceFile, then decode that
    archive into hourly Parquet, counting undecodable payloads."""
    log = _log(spark, folder)
    lake = lake or Lake.scratch(spark, "pb-archive")
    run_ms = to_epoch_ms(run)
    archive = lake.dir("archive/app_activity")
    n_in = write_sequence_file(of_topic(log, APP_TOPIC).select("value"), archive, on_null="drop").written
    payloads = read_sequence_file(spark, archive)
    rows = decode_app_events(payloads, []).select(*APP_EVENT_COLUMNS, *run_partition_columns(run_ms))
    out = lake.dir("parquet/app_activity")
    n = write_hourly(rows, out)
    spark.createDataFrame([(run_ms, n, n_in - n)], "run_ms bigint, n_converted bigint, n_dropped bigint") \
        .write.mode("append").parquet(lake.control("conversion_report"))
    back = spark.read.parquet(out)
    return back.select(*APP_EVENT_COLUMNS, F.col("date").cast("string"), F.col("hour").cast("int"))


def ingest_protobuf_feed_job(spark: SparkSession, folder: str, run=DEFAULT_RUN, lake: Lake | None = None) -> DataFrame:
    """The app feed's run: incremental archive without the skip rule, then its
    protobuf payloads decoded to hourly Parquet."""
    log = _log(spark, folder)
    lines, feeds = T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder)
    lake = lake or Lake.scratch(spark, "ingest-pb")
    run_ms = to_epoch_ms(run)
    res = run_feed(spark, log, lines, feeds, "app_archive", run_ms, lake, skip_rule=False)
    rows = decode_app_events(res.records, ["partition"]).select("partition", *APP_EVENT_COLUMNS, *run_partition_columns(run_ms))
    n_conv = convert_once(rows, lake.dir("parquet/app_activity"))
    report = [(t, p, a, b, n, n_conv.get(p, 0), n - n_conv.get(p, 0)) for t, p, a, b, n, _ in res.report]
    df = spark.createDataFrame(report, "topic string, partition int, from_offset bigint, until_offset bigint, "
                                       "n_records bigint, n_converted bigint, n_dropped bigint")
    df.coalesce(1).write.mode("append").parquet(lake.control("conversion_report/app_archive"))
    return df


# Fields of an app event that usage reports need.
USAGE_FIELDS = [
    MessageField(1, "user_id", "string"), MessageField(3, "event_type", "string"), MessageField(5, "duration_ms", "int64"),
    MessageField(6, "tags", "string", repeated=True), MessageField(8, "amount_cents", "int64"),
]


def convert_by_message_description_job(spark: SparkSession, folder: str, topic: str = APP_TOPIC, run=DEFAULT_RUN,
                                       fields: list[MessageField] | None = None, lake: Lake | None = None) -> DataFrame:
    """Convert a protobuf topic to hourly Parquet with the fields that the caller describes.

    An invalid description fails before any output; records that don't convert are counted while the others are written."""
    fields = fields or USAGE_FIELDS
    message_schema(fields, ["partition", "offset", "date", "hour"])
    run_ms = to_epoch_ms(run)
    lake = lake or Lake.scratch(spark, "described")
    read = Observation()
    records = distinct_records(of_topic(_log(spark, folder), topic), "value").observe(read, F.count(F.lit(1)).alias("n"))
    out = lake.dir(f"parquet/{topic}")
    rows = decode_messages(records, fields, ["partition", "offset"]).select("*", *run_partition_columns(run_ms))
    n = write_hourly(rows, out)
    spark.createDataFrame([(run_ms, n, read.get["n"] - n)], "run_ms bigint, n_converted bigint, n_dropped bigint") \
        .write.mode("append").parquet(lake.control("conversion_report"))
    return spark.read.schema(rows.schema).parquet(out).drop("date", "hour")


# ---- beacon text ------------------------------------------------------------

def parse_beacon_lines(log: DataFrame) -> DataFrame:
    """Beacon text payloads split into time, device, level, message and extra lines."""
    r = distinct_records(of_topic(log, BEACON_TOPIC), "value")
    r = r.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return r.select("partition", "offset", *beacon_columns(F.col("value")))


def parse_beacon_lines_job(spark, folder):
    """Parse every device beacon payload of the log."""
    return parse_beacon_lines(_log(spark, folder))
