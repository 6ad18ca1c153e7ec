"""Table-driven jobs over consumer-group commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators import consumers as K
from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.publish import ORDER_BUCKET, position_within
from lakeferry.operators.records import dedupe_for_layout
from lakeferry.plans.lake import Lake
from lakeferry.plans.sqlparts import RECORDS_CTE
from lakeferry.session import prepare
from lakeferry.sources import tables as T


def _load(spark: SparkSession, folder: str):
    prepare(spark)
    return T.read_commits(spark, folder), T.read_log(spark, folder)


def group_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current position, metadata and backlog of every group on every partition it committed."""
    return K.group_offsets(*_load(spark, folder))


_CURRENT_CTE = """cc AS (SELECT DISTINCT group_id, topic, "partition", "offset", metadata, commit_ts FROM consumer_commits),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY commit_ts DESC, "offset" DESC, metadata DESC NULLS LAST) AS rn
  FROM cc),
cur AS (
  SELECT group_id, topic, "partition", "offset" AS committed_offset, metadata, commit_ts
  FROM ranked WHERE rn = 1),
ends AS (SELECT topic, "partition", min("offset") AS least_offset, max("offset") + 1 AS "end",
                max("timestamp") AS newest_ts FROM log_records GROUP BY 1, 2)"""

GROUP_OFFSETS_SQL = f"""
WITH {_CURRENT_CTE}
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.metadata, c.commit_ts, e."end",
       e."end" - c.committed_offset AS lag
FROM cur c LEFT JOIN ends e USING (topic, "partition")
"""


def consumer_lag_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total and worst backlog of each group on each topic, to spot consumers falling behind."""
    return K.consumer_lag_summary(*_load(spark, folder))


CONSUMER_LAG_SUMMARY_SQL = f"""
WITH {_CURRENT_CTE},
g AS (SELECT c.group_id, c.topic, c."partition", e."end" - c.committed_offset AS lag,
             c.committed_offset > e."end" AS ahead
      FROM cur c JOIN ends e USING (topic, "partition"))
SELECT group_id, topic, CAST(count(*) AS INTEGER) AS n_partitions, sum(lag)::BIGINT AS total_lag,
       max(lag) AS max_lag, arg_min("partition", (-lag, "partition")) AS max_lag_partition,
       CAST(count(*) FILTER (WHERE ahead) AS INTEGER) AS n_ahead
FROM g GROUP BY 1, 2
"""


def commit_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards (resets, stale commits)."""
    prepare(spark)
    return K.commit_regressions(T.read_commits(spark, folder))


COMMIT_REGRESSIONS_SQL = """
WITH cc AS (SELECT DISTINCT group_id, topic, "partition", "offset", metadata, commit_ts FROM consumer_commits),
x AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_ts, "offset") AS prev
      FROM cc)
SELECT group_id, topic, "partition", commit_ts, prev AS previous_offset, "offset", prev - "offset" AS "drop"
FROM x WHERE "offset" < prev
"""


def consumer_time_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind in time each group is: newest record time minus the last consumed record's time."""
    return K.consumer_time_lag(*_load(spark, folder))


CONSUMER_TIME_LAG_SQL = f"""
WITH {_CURRENT_CTE},
d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM log_records),
lc AS (
  SELECT c.group_id, c.topic, c."partition", c.committed_offset,
         (SELECT max(d."offset") FROM d WHERE d.topic = c.topic AND d."partition" = c."partition"
            AND d."offset" < c.committed_offset) AS last_consumed_offset,
         e.newest_ts
  FROM cur c JOIN ends e USING (topic, "partition"))
SELECT lc.group_id, lc.topic, lc."partition", lc.committed_offset, lc.last_consumed_offset,
       (epoch_us(lc.newest_ts) - epoch_us(d."timestamp")) / 1e6 AS time_lag_seconds
FROM lc LEFT JOIN d ON d.topic = lc.topic AND d."partition" = lc."partition" AND d."offset" = lc.last_consumed_offset
"""


def consumer_lag_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every commit, how many records the group was behind at that moment."""
    return K.consumer_lag_history(*_load(spark, folder))


CONSUMER_LAG_HISTORY_SQL = """
WITH cc AS (SELECT DISTINCT group_id, topic, "partition", "offset", metadata, commit_ts FROM consumer_commits),
f AS (SELECT topic, "partition", min("offset") AS least_offset FROM log_records GROUP BY 1, 2),
x AS (
  SELECT cc.group_id, cc.topic, cc."partition", cc.commit_ts, cc."offset",
         CASE WHEN f.least_offset IS NULL THEN NULL
              ELSE coalesce((SELECT max(l."offset") + 1 FROM log_records l
                             WHERE l.topic = cc.topic AND l."partition" = cc."partition"
                               AND l."timestamp" <= cc.commit_ts), f.least_offset) END AS end_at_commit
  FROM cc LEFT JOIN f USING (topic, "partition"))
SELECT group_id, topic, "partition", commit_ts, "offset", end_at_commit, end_at_commit - "offset" AS lag FROM x
"""

# Reset applied by the set-positions job: the archiver group moves to the end
# of every device_beacons partition that has a leader, at this time.
SET_GROUP = "lake-archiver"
SET_TOPIC = "device_beacons"
SET_TIME = "2026-03-09 00:00:00"
SET_METADATA = "reset-to-end"


def set_group_offsets_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Move a group's positions, append the commits, read the positions back."""
    commits, log = _load(spark, folder)
    tp = T.read_topic_partitions(spark, folder)
    led = tp.where((F.col("topic") == SET_TOPIC) & F.col("leader").isNotNull()).select("topic", "partition")
    ends = simple_bounds(log, SET_TOPIC).join(led, ["topic", "partition"])
    positions = ends.select("topic", "partition", F.col("end").alias("offset"), F.lit(SET_METADATA).alias("metadata"))
    new, _ = K.set_group_offsets(commits, tp, SET_GROUP, SET_TIME, positions)
    lake = lake or Lake.scratch(spark, "commits")
    path = lake.control("consumer_commits")
    new.write.mode("append").parquet(path)
    appended = spark.read.parquet(path)
    _, readback = K.set_group_offsets(commits.unionByName(appended.select(*commits.columns)), tp,
                                      SET_GROUP, SET_TIME, spark.createDataFrame([], positions.schema))
    return readback


SET_GROUP_OFFSETS_SQL = f"""
WITH ends AS (SELECT l.topic, l."partition", max(l."offset") + 1 AS "end" FROM log_records l
              WHERE l.topic = '{SET_TOPIC}' AND EXISTS (SELECT 1 FROM topic_partitions t WHERE t.topic = l.topic
                    AND t."partition" = l."partition" AND t.leader IS NOT NULL) GROUP BY 1, 2),
allc AS (SELECT topic, "partition", "offset", metadata, commit_ts FROM consumer_commits WHERE group_id = '{SET_GROUP}'
         UNION ALL SELECT topic, "partition", "end", '{SET_METADATA}', TIMESTAMPTZ '{SET_TIME}+00' FROM ends)
SELECT topic, "partition", "offset", metadata FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                               ORDER BY commit_ts DESC, "offset" DESC, metadata DESC NULLS LAST) AS rn
  FROM allc) WHERE rn = 1
"""


def groups_behind_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose position has already expired from the log."""
    return K.groups_behind_retention(*_load(spark, folder))


GROUPS_BEHIND_RETENTION_SQL = f"""
WITH {_CURRENT_CTE}
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.least_offset AS earliest,
       e.least_offset - c.committed_offset AS expired_positions, c.commit_ts
FROM cur c JOIN ends e USING (topic, "partition") WHERE c.committed_offset < e.least_offset
"""


def migrate_groups(commits: DataFrame, log: DataFrame, folder: str) -> DataFrame:
    """Mirror the whole log with offsets from 0, then commit every group's position in the mirror.

    The mirror lies in ``<folder>/log``, laid out like the source, and the positions in ``<folder>/commits``: they are
    written once the mirror is complete, so a migration that stopped has none.  The source stays as it is."""
    spark = log.sparkSession
    by_block = dedupe_for_layout(log, "block", ORDER_BUCKET)
    records = position_within(by_block, ["topic", "partition"], "offset", "mirror_offset", bucket="block")
    records.select("topic", "partition", F.col("mirror_offset").alias("offset"), "key", "value", "timestamp").write.parquet(f"{folder}/log")
    # Shuffled into one file: coalesce would put the records' ranking into one task too.
    K.mirrored_positions(commits, log).repartition(1).write.parquet(f"{folder}/commits")
    return spark.read.parquet(f"{folder}/commits")


def migrate_groups_to_mirror_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Mirror all topics and carry every consumer group over to the same record of the mirror."""
    return migrate_groups(*_load(spark, folder), (lake or Lake.scratch(spark, "mirror")).dir("mirror"))


MIGRATE_GROUPS_TO_MIRROR_SQL = f"""
WITH {RECORDS_CTE}, {_CURRENT_CTE}
SELECT c.group_id, c.topic, c."partition", c.committed_offset, count(x."offset") FILTER (WHERE x."offset" < c.committed_offset) AS mirror_offset,
       count(x."offset") FILTER (WHERE x."offset" >= c.committed_offset) AS n_remaining
FROM cur c LEFT JOIN recs x USING (topic, "partition") GROUP BY ALL
"""
