"""Archive jobs: sinks with read-back, time-window backfills, replays and
reconciliation of an archive against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import run_dir_for, to_epoch_ms
from lakeferry.operators import audit as A
from lakeferry.operators.bounds import offsets_at_time, simple_bounds
from lakeferry.operators.records import distinct_records, of_topic
from lakeferry.operators.scans import ranges_frame, records_in_ranges, scan_ranges
from lakeferry.plans.ingest import DEFAULT_RUN, ingest_ranges_cte, plan_ranges, run_feed
from lakeferry.plans.lake import LEDGER_SCHEMA, Lake
from lakeferry.plans.ledger_jobs import COMMIT_HISTORY_CTE
from lakeferry.plans.sqlparts import RECORDS_CTE, committed_cte
from lakeferry.session import prepare
from lakeferry.sinks.archive import (claim_run_dir, read_sequence_file, read_text, write_sequence_file,
                                     write_text)
from lakeferry.sources import checkpoints as C
from lakeferry.sources import tables as T
from lakeferry.sources.feeds import load_feed

APP_TOPIC = "app_activity_pb"
BEACON_TOPIC = "device_beacons"
BEACON_FEED = "beacon_archive"
SNAPSHOT_FEED = "ad_archive"
WINDOW_START = "2026-03-03 00:00:00"
WINDOW_END = "2026-03-06 00:00:00"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return T.read_log(spark, folder)


def sink_sequence_file_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Write the app topic's payloads as gzip SequenceFiles (nulls dropped and
    counted) and read them back."""
    lake = lake or Lake.scratch(spark, "seqfile")
    recs = distinct_records(of_topic(_log(spark, folder), APP_TOPIC), "value")
    path = lake.dir("archive/app_activity")
    rep = write_sequence_file(recs.select("value"), path, on_null="drop")
    spark.createDataFrame([(rep.written, rep.dropped.get("null", 0))], "written bigint, dropped_null bigint") \
        .write.mode("append").parquet(lake.control("sink_report"))
    return read_sequence_file(spark, path)


SINK_SEQUENCE_FILE_SQL = f"""
WITH {RECORDS_CTE}
SELECT "value" FROM recs WHERE topic = '{APP_TOPIC}' AND "value" IS NOT NULL
"""


def sink_text_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Write the beacon topic's payloads as text lines (bad ones dropped and
    counted by reason) and read them back."""
    lake = lake or Lake.scratch(spark, "text")
    recs = distinct_records(of_topic(_log(spark, folder), BEACON_TOPIC), "value")
    path = lake.dir("archive/device_beacons")
    rep = write_text(recs.select("value"), path, on_bad="drop")
    spark.createDataFrame([(rep.written, rep.dropped.get("null", 0), rep.dropped.get("line_break", 0))],
                          "written bigint, dropped_null bigint, dropped_line_break bigint") \
        .write.mode("append").parquet(lake.control("sink_report"))
    return read_text(spark, path)


def backfill_between_times(spark: SparkSession, log: DataFrame, topic: str, t1, t2, run_ms: int,
                           base_dir: str, lake: Lake) -> DataFrame:
    """Archive every record of ``topic`` between two times under the run's
    dated directory, record the ranges in the ledger, report per partition."""
    a = offsets_at_time(log, topic, t1).withColumnRenamed("offset", "from_offset")
    b = offsets_at_time(log, topic, t2).withColumnRenamed("offset", "_p2")
    r = a.join(b, ["topic", "partition"]).select(
        "topic", "partition", "from_offset", F.greatest("_p2", "from_offset").alias("until_offset"))
    ranges = r.collect()
    rdf = ranges_frame(spark, [(x.topic, x.partition, x.from_offset, x.until_offset) for x in ranges])
    recs = records_in_ranges(log, rdf, "value", n_ranges=len(ranges))
    run_id = f"backfill:{topic}@{run_ms}"
    out = claim_run_dir(spark, run_dir_for(lake.dir(base_dir), run_ms), run_id)
    write_sequence_file(recs.select("value"), out, on_null="drop")
    stats = {x.partition: (x.n, x.nn) for x in recs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("value").isNull(), 1)).alias("nn")).collect()}
    from datetime import datetime, timezone
    run_ts = datetime.fromtimestamp(run_ms / 1000, tz=timezone.utc)
    spark.createDataFrame([(run_id, run_ms, run_ts, x.topic, x.partition, x.from_offset, x.until_offset, out, None)
                           for x in ranges], LEDGER_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(lake.control(f"ledger_backfill/{topic}/{run_ms}"))
    rows = [(x.topic, x.partition, x.from_offset, x.until_offset, *stats.get(x.partition, (0, 0))) for x in ranges]
    return spark.createDataFrame(rows, "topic string, partition int, from_offset bigint, until_offset bigint, "
                                       "n_records bigint, n_null_values bigint")


def backfill_between_times_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Backfill the beacon topic between two times into a dated run folder of a fresh lake."""
    lake = lake or Lake.scratch(spark, "backfill")
    return backfill_between_times(spark, _log(spark, folder), BEACON_TOPIC, WINDOW_START, WINDOW_END,
                                  to_epoch_ms(DEFAULT_RUN), "backfill/device_beacons", lake)


def _pos(topic, t):
    return f"""(SELECT "partition", coalesce(min(CASE WHEN "timestamp" >= TIMESTAMPTZ '{t}+00' THEN "offset" END),
                max("offset") + 1) AS pos FROM recs WHERE topic = '{topic}' GROUP BY 1)"""


BACKFILL_BETWEEN_TIMES_SQL = f"""
WITH {RECORDS_CTE}, a AS {_pos(BEACON_TOPIC, WINDOW_START)}, b AS {_pos(BEACON_TOPIC, WINDOW_END)},
r AS (SELECT a."partition", a.pos AS from_offset, greatest(b.pos, a.pos) AS until_offset FROM a JOIN b USING ("partition"))
SELECT '{BEACON_TOPIC}' AS topic, r."partition", r.from_offset, r.until_offset, count(x."offset") AS n_records,
       count(x."offset") FILTER (WHERE x."value" IS NULL) AS n_null_values
FROM r LEFT JOIN recs x ON x.topic = '{BEACON_TOPIC}' AND x."partition" = r."partition"
 AND x."offset" >= r.from_offset AND x."offset" < r.until_offset
GROUP BY ALL
"""


def replay_committed_run(lines: DataFrame, feeds: DataFrame, log: DataFrame, feed: str, file: str) -> DataFrame:
    """Exactly the records one past run copied: [previous file's offset, file's offset)."""
    led = C.ledger(lines.where(F.col("feed") == feed), feeds)
    r = (led.where((F.col("file") == file) & (F.col("from_offset") < F.col("until_offset")))
         .select("topic", "partition", "from_offset", "until_offset"))
    return scan_ranges(log, r).select("topic", "partition", "offset", "value")


def replay_committed_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the beacon feed's latest run."""
    log = _log(spark, folder)
    lines, feeds = T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder)
    cur = C.current_files(lines.where(F.col("feed") == BEACON_FEED)).collect()[0].file
    return replay_committed_run(lines, feeds, log, BEACON_FEED, cur)


REPLAY_COMMITTED_RUN_SQL = f"""
WITH {RECORDS_CTE}, {COMMIT_HISTORY_CTE},
lastf AS (SELECT file FROM checkpoint_lines WHERE feed = '{BEACON_FEED}' ORDER BY written_at DESC, file DESC LIMIT 1),
r AS (SELECT topic, "partition", from_offset, until_offset FROM history
      WHERE feed = '{BEACON_FEED}' AND file = (SELECT file FROM lastf) AND from_offset < until_offset)
SELECT x.topic, x."partition", x."offset", x."value" FROM recs x JOIN r USING (topic, "partition")
WHERE x."offset" >= r.from_offset AND x."offset" < r.until_offset
"""


def archive_ranges_parquet(log: DataFrame, ranges: DataFrame, path: str) -> None:
    """Archive the records of ranges with their envelope (topic, partition,
    offset, value) as Parquet, so the archive can be reconciled."""
    recs = records_in_ranges(log, ranges, "value")
    recs.select("topic", "partition", "offset", "value").write.mode("errorifexists").parquet(path)


def archive_reconciliation_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Archive the beacon feed's pending ranges with envelopes, then reconcile."""
    log = _log(spark, folder)
    lines, feeds = T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder)
    ranges = plan_ranges(log, lines, feeds, load_feed(feeds, BEACON_FEED)).select(
        "topic", "partition", "from_offset", "until_offset").collect()
    rdf = ranges_frame(spark, [tuple(r) for r in ranges])
    lake = lake or Lake.scratch(spark, "reconcile")
    path = lake.dir("archive/device_beacons_enveloped")
    archive_ranges_parquet(log, rdf, path)
    return A.archive_reconciliation(log, rdf, spark.read.parquet(path))


ARCHIVE_RECONCILIATION_SQL = f"""
WITH {ingest_ranges_cte(BEACON_FEED)}
SELECT (SELECT topic FROM f) AS topic, r."partition", r.from_offset, r.until_offset,
       count(x."offset") AS n_expected, count(x."offset") AS n_archived, CAST(0 AS BIGINT) AS n_missing,
       CAST(0 AS BIGINT) AS n_extra
FROM r LEFT JOIN recs x ON x.topic = (SELECT topic FROM f) AND x."partition" = r."partition"
 AND x."offset" >= r.from_offset AND x."offset" < r.until_offset
GROUP BY ALL
"""


def snapshot_ranges(log: DataFrame, lines: DataFrame, feeds: DataFrame, snapshots: DataFrame, feed: str) -> DataFrame:
    """Ranges that end at the newest snapshot instead of the live end.

    Start: the committed offset, or the log's least offset without one.  End:
    max(snapshot end, start), so a stale snapshot never moves a position back."""
    from lakeferry.operators.snapshots import newest_snapshot_end
    f = load_feed(feeds, feed)
    committed = C.committed_offsets(lines, feeds, feed).select("topic", "partition", F.col("offset").alias("committed"))
    snap = newest_snapshot_end(snapshots.where(F.col("topic") == f.topic)).select("topic", "partition", "snapshot_end")
    snap = snap.where((F.col("partition") >= 0) & (F.col("partition") < f.part_num))
    least = simple_bounds(log, f.topic).select("topic", "partition", "earliest")
    j = committed.join(snap, ["topic", "partition"], "full").join(least, ["topic", "partition"], "left")
    start = F.coalesce("committed", "earliest")
    until = F.when(F.col("snapshot_end").isNull(), start).otherwise(F.greatest("snapshot_end", start))
    return j.select("topic", "partition", start.alias("from_offset"), until.alias("until_offset"))


def ingest_to_snapshot_job(spark: SparkSession, folder: str, run=DEFAULT_RUN, lake: Lake | None = None) -> DataFrame:
    """Incremental archive of the ad feed bounded by the newest offset snapshot."""
    log = _log(spark, folder)
    lines, feeds = T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder)
    r = snapshot_ranges(log, lines, feeds, T.read_snapshots(spark, folder), SNAPSHOT_FEED)
    lake = lake or Lake.scratch(spark, "ingest-snapshot")
    res = run_feed(spark, log, lines, feeds, SNAPSHOT_FEED, to_epoch_ms(run), lake,
                   ends=r.where(F.col("from_offset").isNotNull()))
    return spark.createDataFrame([(t, p, a, b, n) for t, p, a, b, n, _ in res.report],
                                 "topic string, partition int, from_offset bigint, until_offset bigint, n_records bigint")


INGEST_TO_SNAPSHOT_SQL = f"""
WITH {RECORDS_CTE}, {committed_cte(SNAPSHOT_FEED)},
f AS (SELECT * FROM feeds WHERE feed = '{SNAPSHOT_FEED}'),
s AS (SELECT DISTINCT snapshot_id, snapshot_ts, topic, "partition", offsets FROM offset_snapshots
      WHERE len(offsets) > 0 AND topic = (SELECT topic FROM f)),
sn AS (SELECT "partition", offsets[1] AS snap_end,
              row_number() OVER (PARTITION BY "partition" ORDER BY snapshot_ts DESC, snapshot_id DESC, offsets[1] DESC) AS rn
       FROM s WHERE "partition" >= 0 AND "partition" < (SELECT part_num FROM f)),
se AS (SELECT "partition", snap_end FROM sn WHERE rn = 1),
lo AS (SELECT "partition", min("offset") AS earliest FROM recs WHERE topic = (SELECT topic FROM f) GROUP BY 1),
k AS (SELECT "partition" FROM committed UNION SELECT "partition" FROM se),
r AS (SELECT k."partition", coalesce(c.committed, lo.earliest) AS from_offset, se.snap_end
      FROM k LEFT JOIN committed c USING ("partition") LEFT JOIN se USING ("partition") LEFT JOIN lo USING ("partition")),
r2 AS (SELECT "partition", from_offset,
              CASE WHEN snap_end IS NULL THEN from_offset ELSE greatest(snap_end, from_offset) END AS until_offset
       FROM r WHERE from_offset IS NOT NULL)
SELECT (SELECT topic FROM f) AS topic, r2."partition", r2.from_offset, r2.until_offset, count(x."offset") AS n_records
FROM r2 LEFT JOIN recs x ON x.topic = (SELECT topic FROM f) AND x."partition" = r2."partition"
 AND x."offset" >= r2.from_offset AND x."offset" < r2.until_offset
GROUP BY ALL
"""
