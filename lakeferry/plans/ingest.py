"""Incremental ingestion: copy every record since the last checkpoint to a
run directory, then commit the new positions.

One run of a feed:

1. reject an unknown payload reader before any I/O;
2. read the committed offsets from the feed's current checkpoint;
3. take partition bounds from the log and choose each partition's range
   (restart past expired data, start new partitions at ``on_missing``);
4. store the plan (ranges and run clock);
5. scan only those ranges, de-duplicate, and write the payloads under
   ``output_base_dir + yyyy/MM/dd/HH-mm`` of the run clock in UTC;
6. append the ledger entry and the new checkpoint, never rewriting old ones.

The ledger entry is the one commit point. A run that stopped between steps 4 and
6 is redone with the same ranges and run clock; one that stopped after its ledger
entry gets its checkpoint written from that entry, and nothing is copied again. A
run time that is in the ledger already returns its stored report and writes nothing.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import run_dir_for
from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.records import OFFSETS_PER_FILE
from lakeferry.operators.resume import ingest_ranges
from lakeferry.operators.scans import records_in_ranges
from lakeferry.plans.lake import LEDGER_SCHEMA, LINE_SCHEMA, PLAN_SCHEMA, Lake
from lakeferry.plans.sqlparts import RECORDS_CTE, committed_cte
from lakeferry.sinks import fs
from lakeferry.sinks.archive import claim_run_dir, write_payload_text, write_sequence_file
from lakeferry.sources.checkpoints import committed_offsets
from lakeferry.sources.feeds import Feed, FeedError, load_feed, load_feeds

# Feeds ingested at the same time by ingest_all_feeds.
MAX_CONCURRENT_FEEDS = 4
REPORT_SCHEMA = ("topic string, partition int, from_offset bigint, until_offset bigint, "
                 "n_records bigint, n_bytes bigint")
# Offsets of a run's ranges that one task archives.
OFFSETS_PER_TASK = 1 << 14
RUN_ROWS = "topic string, partition int, offset bigint, value binary"


@dataclass
class RunResult:
    feed: Feed
    run_ms: int
    output_dir: str
    report: list           # rows: topic, partition, from_offset, until_offset, n_records, n_bytes
    dropped: dict
    records: DataFrame     # the run's distinct records (lazy), for follow-up conversions


def _ms_ts(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000.0, tz=timezone.utc)


def plan_ranges(log: DataFrame, lines: DataFrame, feeds: DataFrame, feed: Feed,
                skip_rule: bool = True, on_missing: str = "earliest",
                committed: DataFrame | None = None, bounds: DataFrame | None = None) -> DataFrame:
    """The ranges the next run of ``feed`` copies (one row per partition).

    ``bounds`` (topic, partition, earliest, end) spares a look at the whole log,
    for example those of a :class:`lakeferry.plans.landings.FileIndex`."""
    if committed is None:
        committed = committed_offsets(lines, feeds, feed.feed)
    bounds = simple_bounds(log, feed.topic) if bounds is None else bounds.where(F.col("topic") == feed.topic)
    return ingest_ranges(committed, bounds, feed.part_num, feed.skip if skip_rule else None, on_missing)


def _store_plan(spark: SparkSession, lake: Lake, feed: Feed, run_ms: int, ranges: list) -> None:
    rows = [(feed.feed, run_ms, r.topic, r.partition, r.from_offset, r.until_offset) for r in ranges]
    spark.createDataFrame(rows, PLAN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        lake.plan_path(feed.feed, run_ms))


def write_payloads(records: DataFrame, reader: str, path: str, counts: tuple[int, int] | None = None) -> dict:
    """Archive payloads with the feed's reader; null payloads, and only those, are dropped and counted."""
    values = records.select("value")
    if reader == "bytebuffer":
        rep = write_sequence_file(values, path, on_null="drop", counts=counts)
    elif reader == "string":
        rep = write_payload_text(values, path)
    else:
        raise FeedError(f"unknown reader {reader!r}")
    return rep.dropped


def commit_run(spark: SparkSession, lake: Lake, feed: Feed, run_ms: int, ranges: list,
               output_dir: str, counts: dict) -> None:
    """Append the ledger entry, which commits the run."""
    run_ts = _ms_ts(run_ms)
    ledger = [(feed.feed, run_ms, run_ts, r.topic, r.partition, r.from_offset, r.until_offset,
               output_dir, json.dumps(counts.get(r.partition, {}))) for r in ranges]
    spark.createDataFrame(ledger, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        lake.ledger_path(feed.feed, run_ms))


def write_checkpoint(spark: SparkSession, lake: Lake, feed: Feed, run_ms: int, ranges: list, carried: list) -> None:
    """Append the checkpoint of a committed run: its text file, then the control rows."""
    positions = {r.partition: r.until_offset for r in ranges}
    for p, off in carried:
        positions.setdefault(p, off)
    text = [f"{p}{feed.delimiter}{off}" for p, off in sorted(positions.items())]
    text.append(f"100{feed.delimiter}{run_ms}")
    ck_dir = f"{lake.dir(feed.output_base_dir)}/offsets/{run_ms}"
    # One line per partition: a small file the driver writes directly.
    fs.write_small_text(spark, f"{ck_dir}/part-00000", "".join(t + "\n" for t in text))
    written_at = datetime.now(timezone.utc)
    rows = [(feed.feed, f"{ck_dir}/part-00000", written_at, i + 1, t) for i, t in enumerate(text)]
    lake.append_lines(spark.createDataFrame(rows, LINE_SCHEMA), feed.feed, run_ms)


def _committed(spark: SparkSession, lake: Lake, lines: DataFrame | None, feeds: DataFrame, feed: Feed) -> list:
    """The feed's committed positions, after finishing commits that stopped halfway."""
    for run in lake.unfinished_commits(feed.feed):
        entry = lake.read_entry(feed.feed, run)
        before = committed_offsets(lake.all_lines(lines), feeds, feed.feed).collect()
        write_checkpoint(spark, lake, feed, run, entry, [(c.partition, c.offset) for c in before])
    return committed_offsets(lake.all_lines(lines), feeds, feed.feed).collect()


def _stored_result(lake: Lake, log: DataFrame, feed: Feed, run_ms: int) -> RunResult:
    """What a committed run reported, from its ledger entry."""
    entry = lake.read_entry(feed.feed, run_ms)
    counts = [json.loads(r.metadata or "{}") for r in entry]
    report = [(r.topic, r.partition, r.from_offset, r.until_offset, c.get("n_records", 0), c.get("n_bytes", 0))
              for r, c in zip(entry, counts)]
    ranges = lake.ledger().where((F.col("group_id") == feed.feed) & (F.col("run_id") == run_ms))
    n_null = sum(c.get("n_null", 0) for c in counts)
    return RunResult(feed, run_ms, entry[0].output_dir if entry else "", report, {"null": n_null} if n_null else {},
                     records_in_ranges(log, ranges, "value", n_ranges=len(entry)))


def run_feed(spark: SparkSession, log: DataFrame, lines: DataFrame | None, feeds: DataFrame,
             feed_name: str, run_ms: int, lake: Lake, skip_rule: bool = True,
             on_missing: str = "earliest", ends: DataFrame | None = None,
             fail_after_data: bool = False, cap: int | None = None, bounds: DataFrame | None = None) -> RunResult:
    """One incremental run of a feed; see the module docstring.

    ``bounds`` are each partition's earliest offset and end, if known already.

    ``ends`` optionally replaces the live partition ends (topic, partition,
    from_offset, until_offset already chosen), as the snapshot-driven job does.
    ``cap`` limits each partition to ``cap`` offsets per run (the exact form of
    a rate-capped stream: repeated runs walk the backlog in capped steps).
    ``fail_after_data`` stops the run between the data write and the commit,
    as a crash would."""
    if cap is not None and cap < 1:
        raise FeedError("a cap below one offset per run never advances")
    feed = load_feed(feeds, feed_name)
    if not feed.reader_ok:
        raise FeedError(f"feed {feed.feed}: reader {feed.reader!r} is not one of bytebuffer, string")
    # One row per committed partition; reused by the plan and the carry-over.
    committed = _committed(spark, lake, lines, feeds, feed)
    if lake.is_committed(feed.feed, run_ms):
        return _stored_result(lake, log, feed, run_ms)
    all_lines = lake.all_lines(lines)
    committed_df = spark.createDataFrame(
        [(c.feed, c.topic, c.partition, c.offset) for c in committed],
        "feed string, topic string, partition int, offset bigint")
    pending = lake.pending_runs(feed.feed)
    if pending:
        run_ms = pending[0]
        ranges = (lake.read_plan(feed.feed, run_ms)
                  .select("topic", "partition", "from_offset", "until_offset").orderBy("partition").collect())
    else:
        planned = ends if ends is not None else plan_ranges(log, all_lines, feeds, feed, skip_rule, on_missing,
                                                            committed=committed_df, bounds=bounds)
        if cap is not None:
            planned = planned.withColumn("until_offset", F.least(F.col("until_offset"), F.col("from_offset") + cap))
        ranges = planned.select("topic", "partition", "from_offset", "until_offset").orderBy("partition").collect()
        _store_plan(spark, lake, feed, run_ms, ranges)
    in_plan = {r.partition for r in ranges}
    carried = [(c.partition, c.offset) for c in committed if c.partition not in in_plan]

    run_dir = run_dir_for(lake.dir(feed.output_base_dir), run_ms)
    out = claim_run_dir(spark, run_dir, f"{feed.feed}@{run_ms}")
    rdf = spark.createDataFrame([(r.topic, r.partition, r.from_offset, r.until_offset) for r in ranges],
                                "topic string, partition int, from_offset bigint, until_offset bigint")
    # The run's slice is read once from the log and kept (memory, spilling to
    # disk) for the statistics pass and the write; a lost block is recomputed
    # from the same deterministic ranges.  A kept table keeps all partitions of
    # its shuffle, so a small slice is put into few, and few files, beforehand.
    n_tasks = 1 + sum(max(r.until_offset - r.from_offset, 0) for r in ranges) // OFFSETS_PER_TASK
    records = records_in_ranges(log, rdf, "value", n_ranges=len(ranges)).coalesce(n_tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = {r.partition: (r.n, r.b, r.nn) for r in records.groupBy("partition").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("b"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("nn")).collect()}
        totals = (sum(v[0] for v in stats.values()), sum(v[2] for v in stats.values()))
        dropped = write_payloads(records, feed.reader, out, counts=totals)
    finally:
        records.unpersist()
    if fail_after_data:
        raise RuntimeError(f"run {feed.feed}@{run_ms} stopped before its commit")
    counts = {p: {"n_records": n, "n_bytes": b, "n_null": nn} for p, (n, b, nn) in stats.items()}
    commit_run(spark, lake, feed, run_ms, ranges, out, counts)
    write_checkpoint(spark, lake, feed, run_ms, ranges, carried)
    report = [(r.topic, r.partition, r.from_offset, r.until_offset,
               stats.get(r.partition, (0, 0, 0))[0], int(stats.get(r.partition, (0, 0, 0))[1] or 0)) for r in ranges]
    return RunResult(feed, run_ms, out, report, dropped, records)


def lay_out_by_run(log: DataFrame, starts: DataFrame, cap: int, folder: str) -> None:
    """Write the payloads of some partitions into one folder for each run that advances a partition by ``cap`` offsets.

    ``starts`` (topic, partition, start) says where a partition's first run begins.  One shuffle puts a run's rows into
    few files, however many runs there are, and copies of a record into the same one."""
    run = F.floor((F.col("offset") - F.col("start")) / F.lit(cap)).cast("bigint")
    rows = log.select("topic", "partition", "offset", "value").join(F.broadcast(starts), ["topic", "partition"])
    rows.withColumn("run", run).drop("start").repartition(
        "run", F.floor(F.col("offset") / F.lit(OFFSETS_PER_FILE))).write.partitionBy("run").parquet(folder)


def capped_runs(spark: SparkSession, log: DataFrame, feeds: DataFrame, feed: str, run_ms: int, lake: Lake,
                cap: int | None) -> DataFrame:
    """Archive a feed's topic into a new lake, from its first record to its present end, by runs of at most ``cap``
    offsets per partition; returns the ranges and records that each run read.

    Run folders are named by the minute, so the runs' clocks are a minute apart. If it takes several runs, the log is
    read once and laid out by run, so that each run reads its own records only."""
    left = [(r.topic, r.partition, r.earliest, r.end)
            for r in simple_bounds(log, load_feed(feeds, feed).topic).collect()]
    by_run = None
    if cap is not None and any(end - start > cap for _, _, start, end in left):
        by_run = lake.control(f"capped_runs/{uuid.uuid4().hex}")
        starts = spark.createDataFrame([r[:3] for r in left], "topic string, partition int, start bigint")
        lay_out_by_run(log, starts, cap, by_run)
    read, batch = [], 0
    while left:
        own = log
        if by_run is not None:
            # A run whose offsets are all missing from the log has no folder.
            path = f"{by_run}/run={batch}"
            own = spark.read.schema(RUN_ROWS).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], RUN_ROWS)
        ends = spark.createDataFrame(left, "topic string, partition int, from_offset bigint, until_offset bigint")
        res = run_feed(spark, own, None, feeds, feed, run_ms + batch * 60_000, lake, ends=ends, cap=cap)
        read += [(topic, p, batch, start, until, n) for topic, p, start, until, n, _ in res.report]
        reached = {p: until for _, p, _, until, _, _ in res.report}
        left = [(topic, p, reached[p], end) for topic, p, _, end in left if reached[p] < end]
        batch += 1
    if by_run is not None:
        fs.remove_dir(spark, by_run)
    return spark.createDataFrame(read, "topic string, partition int, batch int, from_offset bigint, "
                                       "until_offset bigint, n_records bigint")


def ingest_incremental(spark: SparkSession, log: DataFrame, lines: DataFrame, feeds: DataFrame,
                       feed: str, run_ms: int, lake: Lake, **kw) -> DataFrame:
    """Run one feed and return the copied range per partition."""
    res = run_feed(spark, log, lines, feeds, feed, run_ms, lake, **kw)
    return spark.createDataFrame(res.report, REPORT_SCHEMA)


def ingest_all_feeds(spark: SparkSession, log: DataFrame, lines: DataFrame, feeds: DataFrame,
                     run_ms: int, lake: Lake) -> tuple[DataFrame, list[str], dict]:
    """Run every feed with a valid reader.

    Returns the report (feed, topic, partition, from_offset, until_offset,
    n_records), the rejected feeds (known before any output) and the failures
    of feeds that raised; a failing feed leaves the others' commits intact."""
    all_feeds = load_feeds(feeds)
    rejected = [f.feed for f in all_feeds if not f.reader_ok]
    rows, failures = [], {}
    accepted = [f for f in all_feeds if f.reader_ok]
    report_ts = datetime.fromtimestamp(run_ms / 1000.0, tz=timezone.utc)
    # Rejected feeds are reported before any feed writes output.
    spark.createDataFrame([(f.feed, f.reader, report_ts) for f in all_feeds if not f.reader_ok],
                          "feed string, reader string, run_ts timestamp") \
        .coalesce(1).write.mode("append").parquet(lake.control(f"rejected_feeds/run_ms={run_ms}"))

    def one(f: Feed):
        return run_feed(spark, log, lines, feeds, f.feed, run_ms, lake)

    # Feeds are independent: their runs are submitted concurrently and share
    # the cluster; each keeps its own positions and commit.
    with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_FEEDS, len(accepted)))) as pool:
        futures = {f.feed: pool.submit(one, f) for f in accepted}
    for f in accepted:
        try:
            res = futures[f.feed].result()
        except Exception as exc:  # one feed's failure must not stop the others
            failures[f.feed] = repr(exc)
            continue
        rows += [(f.feed, t, p, a, b, n) for t, p, a, b, n, _ in res.report]
    if failures:
        spark.createDataFrame([(k, v, report_ts) for k, v in sorted(failures.items())],
                              "feed string, error string, run_ts timestamp") \
            .coalesce(1).write.mode("append").parquet(lake.control(f"failed_feeds/run_ms={run_ms}"))
    df = spark.createDataFrame(rows, "feed string, topic string, partition int, from_offset bigint, "
                                     "until_offset bigint, n_records bigint")
    return df, rejected, failures


def ingest_ranges_cte(feed: str, skip_rule: bool = True) -> str:
    """DuckDB statement of the ranges an incremental run of ``feed`` copies:
    ``r(partition, from_offset, until_offset)`` and the feed row ``f``."""
    resumed = ("CASE WHEN c.committed > earliest THEN c.committed "
               "ELSE least(earliest + (SELECT skip FROM f), \"end\") END") if skip_rule else \
        "greatest(c.committed, earliest)"
    return f"""{RECORDS_CTE}, {committed_cte(feed)},
f AS (SELECT * FROM feeds WHERE feed = '{feed}'),
bounds AS (
  SELECT "partition", min("offset") AS earliest, max("offset") + 1 AS "end"
  FROM recs WHERE topic = (SELECT topic FROM f)
    AND "partition" >= 0 AND "partition" < (SELECT part_num FROM f)
  GROUP BY 1),
r0 AS (
  SELECT b."partition", CASE WHEN c.committed IS NULL THEN earliest ELSE {resumed} END AS from_offset, "end"
  FROM bounds b LEFT JOIN committed c USING ("partition")),
r AS (SELECT "partition", from_offset, greatest("end", from_offset) AS until_offset FROM r0)"""


# Backlog report of one run of ad_archive: ranges by the skip rule, with the
# records and payload bytes they hold.
INGEST_INCREMENTAL_SQL = f"""
WITH {ingest_ranges_cte('ad_archive')}
SELECT (SELECT topic FROM f) AS topic, r."partition", from_offset, until_offset,
       count(x."offset") AS n_records,
       CAST(coalesce(sum(octet_length(x."value")), 0) AS BIGINT) AS n_bytes
FROM r LEFT JOIN recs x
  ON x.topic = (SELECT topic FROM f) AND x."partition" = r."partition"
 AND x."offset" >= from_offset AND x."offset" < until_offset
GROUP BY ALL
"""

# Run clock used by the table-driven jobs below: the end of the log's week.
DEFAULT_RUN = "2026-03-09T00:00:00Z"


def _tables(spark: SparkSession, folder: str):
    from lakeferry.session import prepare
    from lakeferry.sources import tables as T
    prepare(spark)
    return (T.read_log(spark, folder), T.read_checkpoint_lines(spark, folder), T.read_feeds(spark, folder))


def ingest_incremental_job(spark: SparkSession, folder: str, feed: str = "ad_archive",
                           run=DEFAULT_RUN, lake: Lake | None = None) -> DataFrame:
    """Archive the ad feed's backlog into a fresh lake and report its ranges."""
    from lakeferry.functions.paths import to_epoch_ms
    log, lines, feeds = _tables(spark, folder)
    lake = lake or Lake.scratch(spark, "ingest")
    return ingest_incremental(spark, log, lines, feeds, feed, to_epoch_ms(run), lake)


def ingest_all_feeds_job(spark: SparkSession, folder: str, run=DEFAULT_RUN, lake: Lake | None = None) -> DataFrame:
    """Run every valid feed into a fresh lake and report each feed's ranges."""
    from lakeferry.functions.paths import to_epoch_ms
    log, lines, feeds = _tables(spark, folder)
    lake = lake or Lake.scratch(spark, "ingest-all")
    df, rejected, failures = ingest_all_feeds(spark, log, lines, feeds, to_epoch_ms(run), lake)
    if failures:
        raise RuntimeError(f"feeds failed: {failures}")
    return df
