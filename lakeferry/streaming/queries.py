"""Table-driven streaming jobs: each streams the log folder with the
``availableNow`` trigger, stops, restarts on the same checkpoint, and returns
what its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import to_epoch_ms
from lakeferry.functions.text import utf8_text
from lakeferry.operators.bounds import simple_bounds
from lakeferry.plans.ingest import DEFAULT_RUN, capped_runs
from lakeferry.plans.lake import Lake
from lakeferry.plans.sqlparts import RECORDS_CTE, committed_cte
from lakeferry.session import prepare
from lakeferry.sources import checkpoints as C
from lakeferry.sources import tables as T
from lakeferry.sources.feeds import load_feed
from lakeferry.streaming import jobs as SJ
from lakeferry.streaming.sources import LOG_SCHEMA, log_stream

BEACON_FEED = "beacon_archive"
BEACON_TOPIC = "device_beacons"
AD_TOPIC = "ad_impressions"
APP_TOPIC = "app_activity_pb"
DASH_GROUP = "realtime-dash"
ARCHIVER_GROUP = "lake-archiver"


def _setup(spark: SparkSession, folder: str, name: str):
    prepare(spark)
    return T.read_log(spark, folder), Lake.scratch(spark, name)


def _twice(run) -> None:
    """Run a stream to the end of what is available, then restart it on the
    same checkpoint, which must find nothing new."""
    run()
    run()


def stream_from_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the beacon topic from the beacon feed's committed positions."""
    log, lake = _setup(spark, folder, "stream-offsets")
    lines, feeds = T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder)
    starts = C.committed_offsets(lines, feeds, BEACON_FEED).select("topic", "partition", "offset")
    base, ck = lake.dir("stream/from_offsets"), lake.control("checkpoints/from_offsets")
    _twice(lambda: SJ.archive_stream(SJ.from_offsets(log_stream(spark, folder), starts), base, ck))
    return SJ.read_archive(spark, base, LOG_SCHEMA)


STREAM_FROM_OFFSETS_SQL = f"""
WITH {RECORDS_CTE}, {committed_cte(BEACON_FEED)}
SELECT x.* FROM recs x JOIN committed c ON x.topic = (SELECT topic FROM feeds WHERE feed = '{BEACON_FEED}')
 AND x."partition" = c."partition" AND x."offset" >= c.committed
"""


def stream_from_reset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the beacon feed's topic from the start its reset setting names."""
    log, lake = _setup(spark, folder, "stream-reset")
    feed = load_feed(T.read_feeds(spark, folder), BEACON_FEED)
    state = lake.control("stream_state/from_reset")
    starts = SJ.fixed_start(spark, log, feed.topic, feed.starts_at, state)
    base, ck = lake.dir("stream/from_reset"), lake.control("checkpoints/from_reset")
    _twice(lambda: SJ.archive_stream(SJ.from_offsets(log_stream(spark, folder), starts, [feed.topic]), base, ck))
    got = SJ.read_archive(spark, base, LOG_SCHEMA).groupBy("topic", "partition").agg(
        F.count("*").alias("n_records"))
    with_records = simple_bounds(log, feed.topic).select("topic", "partition")
    return (with_records.join(starts, ["topic", "partition"]).join(got, ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.col("offset").alias("start_offset")))


STREAM_FROM_RESET_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, "partition",
       CASE WHEN lower(trim((SELECT offset_reset FROM feeds WHERE feed = '{BEACON_FEED}'))) = 'smallest'
            THEN count(*) ELSE 0 END AS n_records,
       CASE WHEN lower(trim((SELECT offset_reset FROM feeds WHERE feed = '{BEACON_FEED}'))) = 'smallest'
            THEN min("offset") ELSE max("offset") + 1 END AS start_offset
FROM recs WHERE topic = (SELECT topic FROM feeds WHERE feed = '{BEACON_FEED}') GROUP BY 1, 2
"""


def stream_rate_limited_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the beacon feed in capped batches from each partition's start; returns what each batch read."""
    log, lake = _setup(spark, folder, "stream-capped")
    feeds = T.read_feeds(spark, folder)
    feed = load_feed(feeds, BEACON_FEED)
    cap = SJ.rate_cap(feed.max_rate_per_partition, feed.batch_seconds)
    return capped_runs(spark, log, feeds, BEACON_FEED, to_epoch_ms(DEFAULT_RUN), lake, cap)


STREAM_RATE_LIMITED_SQL = f"""
WITH {RECORDS_CTE},
f AS (SELECT *, CASE WHEN max_rate_per_partition > 0 THEN CAST(trunc(max_rate_per_partition * batch_seconds) AS BIGINT) END AS cap
      FROM feeds WHERE feed = '{BEACON_FEED}'),
b AS (SELECT topic, "partition", min("offset") AS s, max("offset") + 1 AS e FROM recs
      WHERE topic = (SELECT topic FROM f) GROUP BY 1, 2),
k AS (SELECT b.*, unnest(range(0, CAST(CASE WHEN (SELECT cap FROM f) IS NULL THEN 1
                                          ELSE greatest(ceil((e - s) / (SELECT cap FROM f)), 1) END AS BIGINT))) AS batch FROM b),
r AS (SELECT topic, "partition", batch,
             CASE WHEN (SELECT cap FROM f) IS NULL THEN s ELSE s + batch * (SELECT cap FROM f) END AS from_offset,
             CASE WHEN (SELECT cap FROM f) IS NULL THEN e ELSE least(s + (batch + 1) * (SELECT cap FROM f), e) END AS until_offset
      FROM k)
SELECT r.topic, r."partition", CAST(r.batch AS INTEGER) AS batch, r.from_offset, r.until_offset,
       (SELECT count(*) FROM recs x WHERE x.topic = r.topic AND x."partition" = r."partition"
          AND x."offset" >= r.from_offset AND x."offset" < r.until_offset) AS n_records
FROM r
"""


def stream_for_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream (key, value) text of the dashboard group's topics from its positions."""
    log, lake = _setup(spark, folder, "stream-group")
    topics = [AD_TOPIC, BEACON_TOPIC]
    starts = SJ.group_starts(T.read_commits(spark, folder), log, DASH_GROUP, topics)
    base, ck = lake.dir("stream/for_group"), lake.control("checkpoints/for_group")
    stream = SJ.from_offsets(log_stream(spark, folder), starts, topics)
    _twice(lambda: SJ.archive_stream(stream, base, ck))
    got = SJ.read_archive(spark, base, LOG_SCHEMA)
    return got.select("topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def stream_store_then_commit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the app topic for the archiver group, committing after each stored batch."""
    log, lake = _setup(spark, folder, "stream-commit")
    starts = SJ.group_starts(T.read_commits(spark, folder), log, ARCHIVER_GROUP, [APP_TOPIC])
    store, commits = lake.dir("stream/store"), lake.control("stream_commits")
    ck = lake.control("checkpoints/store_then_commit")
    _twice(lambda: SJ.store_then_commit(SJ.from_offsets(log_stream(spark, folder), starts, [APP_TOPIC]),
                                        ARCHIVER_GROUP, store, commits, ck))
    paths = SJ.stored_batches(spark, store)
    stored = spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LOG_SCHEMA)
    n = stored.groupBy("topic", "partition").agg(F.count("*").alias("n_stored"))
    committed = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(commits)
                 .groupBy("topic", "partition").agg(F.max("offset").alias("committed")))
    parts = simple_bounds(log, APP_TOPIC).select("topic", "partition")
    out = parts.join(starts, ["topic", "partition"]).join(n, ["topic", "partition"], "left") \
        .join(committed, ["topic", "partition"], "left")
    return out.select("topic", "partition", F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"),
                      F.coalesce("committed", "offset").alias("committed_offset"))


STREAM_STORE_THEN_COMMIT_SQL = f"""
WITH {RECORDS_CTE},
cc AS (SELECT DISTINCT group_id, topic, "partition", "offset", metadata, commit_ts FROM consumer_commits
       WHERE group_id = '{ARCHIVER_GROUP}' AND topic = '{APP_TOPIC}'),
cur AS (SELECT topic, "partition", "offset" AS c FROM (
          SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                       ORDER BY commit_ts DESC, "offset" DESC, metadata DESC NULLS LAST) AS rn FROM cc)
        WHERE rn = 1),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS e FROM recs WHERE topic = '{APP_TOPIC}' GROUP BY 1, 2),
s AS (SELECT b.*, CASE WHEN cur.c IS NULL THEN lo ELSE least(greatest(cur.c, lo), e) END AS st
      FROM b LEFT JOIN cur USING (topic, "partition"))
SELECT s.topic, s."partition",
       (SELECT count(*) FROM recs x WHERE x.topic = s.topic AND x."partition" = s."partition" AND x."offset" >= s.st) AS n_stored,
       CASE WHEN s.st < s.e THEN s.e ELSE s.st END AS committed_offset
FROM s
"""


def stream_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ad topic as a restartable stream and count what landed."""
    log, lake = _setup(spark, folder, "stream-archive")
    base, ck = lake.dir("stream/archive"), lake.control("checkpoints/archive")
    stream = log_stream(spark, folder).where(F.col("topic") == AD_TOPIC)
    _twice(lambda: SJ.archive_stream(stream, base, ck))
    got = SJ.read_archive(spark, base, LOG_SCHEMA)
    return got.groupBy("topic", "partition").agg(
        F.count("*").alias("n_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


STREAM_ARCHIVE_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset
FROM recs WHERE topic = '{AD_TOPIC}' GROUP BY 1, 2
"""


def stream_json_to_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously convert the ad topic's JSON payloads into typed Parquet rows."""
    log, lake = _setup(spark, folder, "stream-json")
    out, report, ck = lake.dir("stream/json"), lake.control("stream_json_report"), lake.control("checkpoints/json")
    stream = log_stream(spark, folder).where(F.col("topic") == AD_TOPIC)
    _twice(lambda: SJ.json_to_parquet(stream, out, report, ck))
    schema = ("partition int, offset bigint, event string, event_time bigint, device_id string, "
              "campaign_id bigint, price_micros bigint, country string")
    paths = SJ.stored_batches(spark, out)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _stream_json_sql() -> str:
    from lakeferry.plans.convert_jobs import _AD_JSON_CTE
    return f"""
WITH {_AD_JSON_CTE}
SELECT "partition", "offset", event, event_time, device_id, campaign_id, price_micros, country FROM e
"""


STREAM_JSON_TO_PARQUET_SQL = _stream_json_sql()
