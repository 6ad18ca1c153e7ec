"""Bounded reads of a log by offset range or time.

Ranges are small control tables.  Each scan adds the ranges' extreme bounds as
literal predicates so Parquet row groups outside them are skipped, then joins
the surviving rows to the ranges (see :func:`join_ranges` for how the join
stays proportional to the records, not records times ranges).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.bounds import offsets_at_time, simple_bounds
from lakeferry.operators.pieces import cut_ranges, locate
from lakeferry.operators.records import LOG_COLUMNS, distinct_records, of_topic

PART = ["topic", "partition"]
RANGE_COLUMNS = ["topic", "partition", "from_offset", "until_offset"]
# Range lists up to this length are joined on (topic, partition) directly.
FEW_RANGES = 64
# Most rows of a range list's offset index that are broadcast; larger ones are shuffled.
BROADCAST_RANGES = 100_000
# Most offsets per bucket in the range index, and the width past which a range is
# cut into pieces.
RANGE_BUCKET = 1 << 16
WIDE_RANGE_BUCKETS = 1024
# Ranges whose widths differ by less than this factor share buckets of one size.
WIDTH_STEP = 8


class RangeError(ValueError):
    """A range list that a scan cannot honour."""


def ranges_frame(spark: SparkSession, ranges) -> DataFrame:
    """A ranges table from (topic, partition, from_offset, until_offset) tuples."""
    return spark.createDataFrame(
        [(str(t), int(p), int(a), int(b)) for t, p, a, b in ranges],
        "topic string, partition int, from_offset bigint, until_offset bigint")


def _check_not_inverted(ranges: DataFrame) -> None:
    bad = ranges.where(F.col("from_offset") > F.col("until_offset")).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r.topic}/{r.partition} [{r.from_offset}, {r.until_offset})" for r in bad)
        raise RangeError(f"inverted offset range: {shown}")


def within_bounds(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of the log between the lowest and the highest offset that the ranges name for their partition.

    The extremes over all partitions are literals, so the Parquet reader skips row groups; each partition's
    own bounds, one row each, then meet the scan as a broadcast. Only rows in reach go on to a shuffle."""
    bounds = ranges.where(F.col("from_offset") < F.col("until_offset")).groupBy(*PART).agg(
        F.min("from_offset").alias("lo"), F.max("until_offset").alias("hi")).collect()
    if not bounds:
        return log.limit(0)
    near = log.where(F.col("topic").isin(*sorted({b.topic for b in bounds}))
                     & F.col("partition").isin(*sorted({b.partition for b in bounds}))
                     & (F.col("offset") >= F.lit(min(b.lo for b in bounds)))
                     & (F.col("offset") < F.lit(max(b.hi for b in bounds))))
    own = log.sparkSession.createDataFrame(
        [(b.topic, b.partition, b.lo, b.hi) for b in bounds], "topic string, partition int, _lo bigint, _hi bigint")
    return near.join(F.broadcast(own), PART).where("offset >= _lo and offset < _hi").select(*log.columns)


def bucket_size() -> Column:
    """Offsets per index bucket for a range: about its width, in steps, and at most ``RANGE_BUCKET``."""
    width = (F.col("until_offset") - F.col("from_offset")).cast("double")
    return F.least(F.lit(RANGE_BUCKET), F.pow(F.lit(WIDTH_STEP), F.ceil(F.log(float(WIDTH_STEP), width)))).cast("bigint")


def join_ranges(records: DataFrame, ranges: DataFrame, n_ranges: int | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Rows of ``records`` inside each range, one row per (range, record).

    ``keep`` names range columns to carry along.  A short list is broadcast
    and joined on (topic, partition).  A longer list (e.g. years of run
    history) is indexed by offset bucket, so each record meets only the ranges
    overlapping its bucket.  Buckets are about as wide as their ranges, up to
    ``RANGE_BUCKET``, so most ranges that a record meets hold it, however many
    narrow ones the list has; a record looks into one bucket of each size in use.
    The index is broadcast while it has at most
    ``BROADCAST_RANGES`` rows and joined by a shuffle on (topic, partition,
    bucket) beyond that, which also spreads a hot partition over many tasks.
    Ranges wider than ``WIDE_RANGE_BUCKETS`` buckets are cut into disjoint pieces
    first, so that a record meets its own piece and not every wide range."""
    keep = keep or []
    r = ranges.where(F.col("from_offset") < F.col("until_offset")).select(*RANGE_COLUMNS, *keep)
    in_range = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    size = bucket_size()
    first, last = F.floor(F.col("from_offset") / size), F.floor((F.col("until_offset") - 1) / size)
    is_wide = (size == RANGE_BUCKET) & (last - first >= WIDE_RANGE_BUCKETS)
    if n_ranges is None or n_ranges > FEW_RANGES:
        n_ranges, rows, n_wide, sizes = r.agg(F.count(F.lit(1)), F.sum(F.when(~is_wide, last - first + 1)), F.count_if(is_wide),
                                              F.collect_set(F.when(~is_wide, size))).first()
    if n_ranges <= FEW_RANGES:
        return records.join(F.broadcast(r), PART).where(in_range)
    index = r.where(~is_wide).select("*", size.alias("_size"), F.explode(F.sequence(first, last)).alias("_bucket"))
    if (rows or 0) <= BROADCAST_RANGES:
        index = F.broadcast(index)
    recs = records.withColumn("_size", F.explode(F.lit(sorted(sizes)).cast("array<bigint>")))
    recs = recs.withColumn("_bucket", F.floor(F.col("offset") / F.col("_size")))
    by_bucket = recs.join(index, PART + ["_size", "_bucket"]).where(in_range).drop("_size", "_bucket")
    if not n_wide:
        return by_bucket
    own = ["from_offset", "until_offset", *keep]
    pieces = cut_ranges(r.where(is_wide), PART, ["from_offset", "until_offset"], own, every=True).drop("n_ranges")
    by_piece = locate(records, pieces, PART).select(*records.columns, F.inline("ranges"))
    return by_bucket.unionByName(by_piece)


def scan_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records of any list of ranges: one row per (range, record).

    Overlapping ranges repeat shared records, empty ranges give nothing and an
    inverted range fails the job."""
    _check_not_inverted(ranges)
    recs = distinct_records(within_bounds(log, ranges), *LOG_COLUMNS)
    return join_ranges(recs, ranges).select(*LOG_COLUMNS)


def _require_cover(log: DataFrame, topic: str, partitions: set[int], what: str) -> None:
    """Fail naming, in ascending order, the partitions with records but no entry."""
    have = [r.partition for r in of_topic(log, topic).select("partition").distinct().collect()]
    missing = sorted(p for p in have if p not in partitions)
    if missing:
        raise RangeError(f"{what} missing for partitions {missing} of topic {topic}")


def scan_topic(log: DataFrame, topic: str, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """Read [start, stop) of every partition of one topic.

    Every partition with records needs a range; ranges for partitions without
    records are ignored; an inverted range fails."""
    bad = sorted(p for p, (a, b) in ranges.items() if a > b)
    if bad:
        raise RangeError(f"inverted offset range for partitions {bad}")
    _require_cover(log, topic, set(ranges), "offset range")
    spark = log.sparkSession
    listed = [(topic, int(p), int(a), int(b)) for p, (a, b) in ranges.items()]
    r = ranges_frame(spark, listed)
    return records_in_ranges(log, r, *LOG_COLUMNS, n_ranges=len(listed)).select(*LOG_COLUMNS)


def scan_between_positions(log: DataFrame, topic: str, starts: DataFrame, stops: DataFrame) -> DataFrame:
    """Read [start, stop) per partition, given two per-partition offset tables
    (topic, partition, offset).  Partitions missing from either side give nothing."""
    r = (starts.select(*PART, F.col("offset").alias("from_offset"))
         .join(stops.select(*PART, F.col("offset").alias("until_offset")), PART))
    return records_in_ranges(of_topic(log, topic), r, *LOG_COLUMNS, n_ranges=0).select(*LOG_COLUMNS)


def positions_frame(spark: SparkSession, topic: str, positions: dict[int, int]) -> DataFrame:
    """A positions table (topic, partition, offset) from a partition -> offset map."""
    return spark.createDataFrame([(topic, int(p), int(v)) for p, v in positions.items()],
                                 "topic string, partition int, offset bigint")


def scan_until_time(log: DataFrame, topic: str, starts: dict[int, int], t) -> DataFrame:
    """From given start offsets up to the first offset at or after ``t``."""
    _require_cover(log, topic, set(starts), "start offset")
    s = positions_frame(log.sparkSession, topic, starts)
    return scan_between_positions(log, topic, s, offsets_at_time(log, topic, t))


def scan_between_times(log: DataFrame, topic: str, t1, t2) -> DataFrame:
    """Records between the positions of two times ('earliest'/'latest' allowed)."""
    return scan_between_positions(log, topic, offsets_at_time(log, topic, t1), offsets_at_time(log, topic, t2))


def scan_last_n(log: DataFrame, topic: str, positions: dict[int, int], n: int) -> DataFrame:
    """Replay [max(v - n, earliest), v) per partition."""
    if n < 0:
        raise ValueError("n must be >= 0")
    b = simple_bounds(log, topic)
    v = positions_frame(log.sparkSession, topic, positions).join(b, PART)
    starts = v.select(*PART, F.greatest(F.col("offset") - n, F.col("earliest")).alias("offset"))
    return scan_between_positions(log, topic, starts, v.select(*PART, "offset"))


def scan_next_n(log: DataFrame, topic: str, positions: dict[int, int], n: int) -> DataFrame:
    """Read [v, min(v + n, end)) per partition."""
    if n < 0:
        raise ValueError("n must be >= 0")
    b = simple_bounds(log, topic)
    v = positions_frame(log.sparkSession, topic, positions).join(b, PART)
    stops = v.select(*PART, F.least(F.col("offset") + n, F.col("end")).alias("offset"))
    return scan_between_positions(log, topic, v.select(*PART, "offset"), stops)


def records_in_ranges(log: DataFrame, ranges: DataFrame, *cols: str, n_ranges: int | None = None) -> DataFrame:
    """Distinct records inside the ranges with the range bounds attached:
    topic, partition, offset, from_offset, until_offset and ``cols``.

    Rows outside the ranges' reach leave before the de-duplication shuffle (:func:`within_bounds`). ``n_ranges``
    saves counting the ranges."""
    live = ranges.where(F.col("from_offset") < F.col("until_offset"))
    return join_ranges(distinct_records(within_bounds(log, live), *cols), live, n_ranges=n_ranges)
