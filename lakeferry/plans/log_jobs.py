"""Table-driven jobs that profile the log: traffic, payloads, keys, snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators import keys as KY
from lakeferry.operators import snapshots as SN
from lakeferry.operators import traffic as TR
from lakeferry.operators.records import dedupe_for_layout, removed_copies
from lakeferry.plans.lake import Lake
from lakeferry.plans.offset_jobs import LOOKUP_TIME, LOOKUP_TOPIC
from lakeferry.plans.sqlparts import RECORDS_CTE
from lakeferry.session import prepare
from lakeferry.sinks import fs
from lakeferry.sources import tables as T

# Parameters of the profiles below.
HOT_K = 20
HEAVY_PHI = 0.01
LATENESS_SECONDS = 60
FETCH_LIMIT_BYTES = 16384
SNAPSHOT_DEPTH = 3


def _log(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return T.read_log(spark, folder)


def throughput_per_minute_job(spark, folder):
    """Records, bytes and distinct keys per topic and minute of record time."""
    return TR.throughput_per_minute(_log(spark, folder))


THROUGHPUT_PER_MINUTE_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS n_records,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS n_bytes, count(DISTINCT "key") AS n_keys
FROM recs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def partition_skew_job(spark, folder):
    """How unevenly each topic's records and bytes spread over its partitions."""
    return TR.partition_skew(_log(spark, folder), T.read_topic_partitions(spark, folder))


PARTITION_SKEW_SQL = f"""
WITH {RECORDS_CTE},
per AS (SELECT topic, "partition", count(*) AS n, coalesce(sum(octet_length("value")), 0) AS b FROM recs GROUP BY 1, 2),
j AS (SELECT t.topic, t."partition", coalesce(per.n, 0) AS n, coalesce(per.b, 0) AS b
      FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) t LEFT JOIN per USING (topic, "partition"))
SELECT topic, CAST(count(*) AS INTEGER) AS n_partitions, max(n) AS max_records, min(n) AS min_records,
       avg(n) AS mean_records, CASE WHEN avg(n) <> 0 THEN max(n) / avg(n) END AS skew,
       arg_min("partition", (-n, "partition")) AS busiest_partition,
       CASE WHEN sum(b) > 0 THEN max(b) / sum(b) ELSE 0.0 END AS max_bytes_share
FROM j GROUP BY topic
"""


def payload_format_census_job(spark, folder):
    """Payload classes per topic and partition, to size quarantine and repair work."""
    return TR.payload_format_census(_log(spark, folder))


PAYLOAD_FORMAT_CENSUS_SQL = f"""
WITH {RECORDS_CTE},
c AS (SELECT topic, "partition", "value",
             CASE WHEN "value" IS NULL THEN 'null'
                  WHEN octet_length("value") = 0 THEN 'empty'
                  WHEN try(decode("value")) IS NULL THEN 'not_utf8'
                  WHEN contains(decode("value"), chr(10)) OR contains(decode("value"), chr(13)) THEN 'multiline'
                  ELSE 'ok' END AS class
      FROM recs)
SELECT topic, "partition", class, count(*) AS n_records, CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS n_bytes
FROM c GROUP BY 1, 2, 3
"""


def payload_size_quantiles_job(spark, folder):
    """Approximate payload size quantiles per topic, for choosing fetch and file sizes."""
    return TR.payload_size_quantiles(_log(spark, folder))


def oversized_records_job(spark, folder, max_bytes: int = FETCH_LIMIT_BYTES):
    """Records too large for the fetch size limit ``max_bytes``."""
    return TR.oversized_records(_log(spark, folder), max_bytes)


OVERSIZED_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT topic, "partition", "offset", CAST(octet_length("value") AS BIGINT) AS value_len, "key"
FROM recs WHERE octet_length("value") > {FETCH_LIMIT_BYTES}
"""


def late_records_job(spark, folder, lateness_seconds: float = LATENESS_SECONDS):
    """Records stamped more than ``lateness_seconds`` before an earlier record of their partition."""
    return TR.late_records(_log(spark, folder), lateness_seconds)


LATE_RECORDS_SQL = f"""
WITH {RECORDS_CTE},
x AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM recs WHERE "timestamp" IS NOT NULL)
SELECT topic, "partition", "offset", "timestamp", high,
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM x WHERE (epoch_us(high) - epoch_us("timestamp")) / 1e6 > {LATENESS_SECONDS}
"""


def hot_keys_top_k_job(spark, folder, k: int = HOT_K):
    """The ``k`` most frequent keys per topic with their share of records."""
    return KY.hot_keys_top_k(_log(spark, folder), k)


_KEY_COUNTS_CTE = f"""{RECORDS_CTE},
tot AS (SELECT topic, count(*) AS topic_records FROM recs GROUP BY 1),
kc AS (SELECT topic, "key", count(*) AS n_records, count(DISTINCT "partition") AS n_partitions,
              list_sort(list(DISTINCT "partition")) AS partitions
       FROM recs WHERE "key" IS NOT NULL GROUP BY 1, 2)"""

HOT_KEYS_TOP_K_SQL = f"""
WITH {_KEY_COUNTS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, "key" ASC) AS rank FROM kc)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, "key", n_records, CAST(n_partitions AS INTEGER) AS n_partitions,
       n_records / topic_records AS share
FROM r JOIN tot USING (topic) WHERE rank <= {HOT_K}
"""


def approx_heavy_keys_job(spark, folder, phi: float = HEAVY_PHI):
    """Keys carrying at least a share ``phi`` of their topic's records."""
    return KY.heavy_keys(_log(spark, folder), phi)


def approx_distinct_keys_job(spark, folder):
    """Estimated distinct keys per partition, for capacity planning."""
    return KY.approx_distinct_keys(_log(spark, folder))


def key_partition_consistency_job(spark, folder):
    """Keys found in more than one partition of a topic, which breaks per-key order."""
    return KY.key_partition_consistency(_log(spark, folder))


KEY_PARTITION_CONSISTENCY_SQL = f"""
WITH {_KEY_COUNTS_CTE}
SELECT topic, "key", CAST(n_partitions AS INTEGER) AS n_partitions, partitions, n_records FROM kc WHERE n_partitions >= 2
"""


def latest_value_per_key_job(spark, folder, topic: str = LOOKUP_TOPIC):
    """Compacted view of ``topic``: newest value per key and partition."""
    return KY.latest_value_per_key(_log(spark, folder), topic)


LATEST_VALUE_PER_KEY_SQL = f"""
WITH {RECORDS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY "partition", "key" ORDER BY "offset" DESC) AS rn
      FROM recs WHERE topic = '{LOOKUP_TOPIC}' AND "key" IS NOT NULL)
SELECT "partition", "key", "offset", "value", "timestamp" FROM r WHERE rn = 1 AND "value" IS NOT NULL
"""


def producer_retry_duplicates_job(spark, folder):
    """Records repeating an earlier record's key and payload, as producer retries create."""
    return KY.producer_retry_duplicates(_log(spark, folder))


PRODUCER_RETRY_DUPLICATES_SQL = f"""
WITH {RECORDS_CTE},
v AS (SELECT topic, "partition", "offset", "key", "value" FROM recs WHERE "value" IS NOT NULL AND octet_length("value") > 0),
g AS (SELECT *, min("offset") OVER w AS first_offset, count(*) OVER w AS n_copies FROM v
      WINDOW w AS (PARTITION BY topic, "partition", "key", "value"))
SELECT topic, "partition", "offset", first_offset, n_copies FROM g WHERE "offset" > first_offset
"""


def dedupe_log_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Write the de-duplicated log partitioned by topic and partition and read it back.

    The rows removed per partition are written beside it as a report."""
    log = _log(spark, folder)
    lake = lake or Lake.scratch(spark, "dedupe")
    out = lake.dir("log_dedup")
    dedupe_for_layout(log).write.mode("errorifexists").partitionBy("topic", "partition").parquet(out)
    removed_copies(log).coalesce(1).write.mode("errorifexists").parquet(lake.dir("log_dedup_report"))
    back = spark.read.parquet(out)
    return back.select("topic", "partition", "offset", "key", "value", "timestamp")


DEDUPE_LOG_SQL = f"""
WITH {RECORDS_CTE}
SELECT * FROM recs
"""


def snapshot_offsets_job(spark: SparkSession, folder: str, topic: str = LOOKUP_TOPIC, t: str = LOOKUP_TIME,
                         partitions: list[int] | None = None, n: int = SNAPSHOT_DEPTH, lake: Lake | None = None) -> DataFrame:
    """Snapshot the offsets that a topic's partitions had before a time, or at 'earliest' or 'latest'.

    Rows are added to the snapshot history, and the lake's current snapshot becomes this one; partitions
    that were skipped are noted beside them.  Nothing is written when no partition is left."""
    log = _log(spark, folder)
    lake = lake or Lake.scratch(spark, "snapshots")
    snap, skipped = SN.snapshot_offsets(log, T.read_topic_partitions(spark, folder), topic, t, partitions, n)
    if snap.isEmpty():
        return snap
    taken = F.current_timestamp() if t in ("earliest", "latest") else F.lit(t).cast("timestamp")
    name = uuid.uuid4().hex
    history = lake.control(f"snapshot_history/{name}")
    snap.withColumn("snapshot_ts", taken).coalesce(1).write.parquet(history)
    skipped.coalesce(1).write.parquet(lake.control(f"snapshot_skipped/{name}"))
    fs.write_small_text(spark, lake.control(f"current_snapshots/{topic}"), history)
    return spark.read.parquet(history).drop("snapshot_ts")


def read_current_snapshot(spark: SparkSession, lake: Lake, topic: str) -> DataFrame | None:
    """The newest snapshot of a topic (topic, partition, offsets, snapshot_ts), None before the first."""
    path = fs.read_small_text(spark, lake.control(f"current_snapshots/{topic}"))
    return spark.read.parquet(path) if path else None


SNAPSHOT_OFFSETS_SQL = f"""
WITH tp AS (SELECT topic, "partition", bool_or(leader IS NOT NULL) AS led FROM topic_partitions
            WHERE topic = '{LOOKUP_TOPIC}' GROUP BY 1, 2),
q AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records
      WHERE topic = '{LOOKUP_TOPIC}' AND "timestamp" < TIMESTAMPTZ '{LOOKUP_TIME}+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS rn FROM q),
a AS (SELECT topic, "partition", list("offset" ORDER BY "offset" DESC) AS offsets FROM r WHERE rn <= {SNAPSHOT_DEPTH} GROUP BY 1, 2)
SELECT tp.topic, tp."partition", coalesce(a.offsets, []::BIGINT[]) AS offsets
FROM tp LEFT JOIN a USING (topic, "partition") WHERE tp.led
"""


def snapshot_staleness_job(spark, folder):
    """Newest offset snapshot against the live end, per listed partition."""
    log = _log(spark, folder)
    return SN.snapshot_staleness(T.read_snapshots(spark, folder), log, T.read_topic_partitions(spark, folder))


SNAPSHOT_STALENESS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, snapshot_ts, topic, "partition", offsets FROM offset_snapshots WHERE len(offsets) > 0),
n AS (SELECT topic, "partition", offsets[1] AS snapshot_end, snapshot_ts,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY snapshot_ts DESC, snapshot_id DESC, offsets[1] DESC) AS rn
      FROM s),
live AS (SELECT topic, "partition", max("offset") + 1 AS live_end FROM log_records GROUP BY 1, 2),
tp AS (SELECT DISTINCT topic, "partition" FROM topic_partitions)
SELECT tp.topic, tp."partition", n.snapshot_end, n.snapshot_ts, live.live_end, live.live_end - n.snapshot_end AS gap,
       CASE WHEN n.snapshot_end IS NULL THEN 'missing' WHEN live.live_end IS NULL THEN 'no_records'
            WHEN live.live_end - n.snapshot_end < 0 THEN 'ahead' WHEN live.live_end - n.snapshot_end > 0 THEN 'stale'
            ELSE 'current' END AS status
FROM tp LEFT JOIN (SELECT * FROM n WHERE rn = 1) n USING (topic, "partition") LEFT JOIN live USING (topic, "partition")
"""


def snapshot_throughput_job(spark, folder):
    """Production rate per partition between consecutive snapshots."""
    prepare(spark)
    return SN.snapshot_throughput(T.read_snapshots(spark, folder))


SNAPSHOT_THROUGHPUT_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, snapshot_ts, topic, "partition", offsets FROM offset_snapshots WHERE len(offsets) > 0),
x AS (SELECT *, offsets[1] AS e, lag(offsets[1]) OVER w AS pe, lag(snapshot_ts) OVER w AS pts FROM s
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY snapshot_ts, snapshot_id))
SELECT topic, "partition", snapshot_id, e - pe AS delta, (epoch_us(snapshot_ts) - epoch_us(pts)) / 1e6 AS seconds,
       CASE WHEN epoch_us(snapshot_ts) <> epoch_us(pts) THEN (e - pe) / ((epoch_us(snapshot_ts) - epoch_us(pts)) / 1e6) END AS rate
FROM x WHERE pts IS NOT NULL
"""


def leaderless_partition_report_job(spark, folder):
    """Partitions without a leader, which lookups skip, with what they hold."""
    log = _log(spark, folder)
    return SN.leaderless_partitions(T.read_topic_partitions(spark, folder), log, T.read_snapshots(spark, folder))


LEADERLESS_PARTITION_REPORT_SQL = """
SELECT t.topic, t."partition", CAST(len(t.replicas) AS INTEGER) AS n_replicas,
       (SELECT count(DISTINCT "offset") FROM log_records l WHERE l.topic = t.topic AND l."partition" = t."partition") AS n_records,
       (SELECT count(DISTINCT snapshot_id) FROM offset_snapshots s WHERE s.topic = t.topic AND s."partition" = t."partition") AS n_snapshots,
       (SELECT count(DISTINCT snapshot_id) FROM offset_snapshots) AS n_snapshot_runs
FROM (SELECT DISTINCT * FROM topic_partitions WHERE leader IS NULL) t
"""


def retention_window_job(spark, folder):
    """How far back each partition still reaches and its record rate."""
    return TR.retention_window(_log(spark, folder))


RETENTION_WINDOW_SQL = f"""
WITH {RECORDS_CTE},
a AS (SELECT topic, "partition", count(*) AS n_records, min("timestamp") AS oldest_ts, max("timestamp") AS newest_ts
      FROM recs GROUP BY 1, 2)
SELECT *, (epoch_us(newest_ts) - epoch_us(oldest_ts)) / 3.6e9 AS span_hours,
       CASE WHEN epoch_us(newest_ts) > epoch_us(oldest_ts)
            THEN n_records / ((epoch_us(newest_ts) - epoch_us(oldest_ts)) / 3.6e9) END AS records_per_hour
FROM a
"""
