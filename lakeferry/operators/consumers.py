"""Consumer-group positions against the log: current commits, lag, regressions.

The commit log is control data (one row per commit).  Lookups into the log
itself are built so their cost grows linearly with the log: the "last record
before an offset" is answered from the partition bounds and the table of
offset gaps, never by pairing every probe with every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.audit import offset_gaps
from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.records import RECORD_KEY, distinct_records

GROUP_PART = ["group_id", "topic", "partition"]
PART = ["topic", "partition"]
COMMIT_COLUMNS = ["group_id", "topic", "partition", "offset", "metadata", "commit_ts"]


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Exact repeats of a commit row count once."""
    return commits.select(*COMMIT_COLUMNS).distinct()


def _newest_first() -> F.Column:
    """Ordering key of commits: time, then offset, then metadata with null lowest."""
    return F.struct("commit_ts", "offset", F.col("metadata").isNotNull().alias("has_meta"), "metadata")


def current_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit with the greatest commit_ts,
    ties to the greater offset, then the greater metadata (null lowest)."""
    c = distinct_commits(commits)
    m = c.groupBy(*GROUP_PART).agg(F.max(_newest_first()).alias("m"))
    return m.select(*GROUP_PART, F.col("m.offset").alias("committed_offset"),
                    F.col("m.metadata").alias("metadata"), F.col("m.commit_ts").alias("commit_ts"))


def group_offsets(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Current position, metadata and backlog of every group on every partition it committed."""
    cur = current_commits(commits)
    ends = simple_bounds(log).select(*PART, "end")
    j = cur.join(ends, PART, "left")
    return j.select(*GROUP_PART, "committed_offset", "metadata", "commit_ts", "end",
                    (F.col("end") - F.col("committed_offset")).alias("lag"))


def consumer_lag_summary(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Total and worst backlog per (group, topic) over partitions with records."""
    g = group_offsets(commits, log).where(F.col("end").isNotNull())
    worst = F.min(F.struct((-F.col("lag")).alias("neg"), F.col("partition").alias("p")))
    agg = g.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).cast("int").alias("n_partitions"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
        worst.alias("_w"),
        F.count(F.when(F.col("committed_offset") > F.col("end"), 1)).cast("int").alias("n_ahead"))
    return agg.select("group_id", "topic", "n_partitions", "total_lag", "max_lag",
                      F.col("_w.p").alias("max_lag_partition"), "n_ahead")


def previous_in_order(df: DataFrame, part: list[str], order: list[str], carry: list[str],
                      bucket: F.Column) -> DataFrame:
    """Attach ``prev_<c>`` for each ``carry`` column: its value in the previous
    row of ``part`` ordered by ``order``.

    Rows are windowed per (part, bucket); the first row of a bucket takes the
    last row of the nearest earlier bucket, found with a window over one
    summary row per bucket.  A group holding a large share of all rows is
    thereby split across many tasks."""
    x = df.withColumn("_b", bucket)
    w = Window.partitionBy(*part, "_b").orderBy(*order)
    for c in carry:
        x = x.withColumn(f"prev_{c}", F.lag(c).over(w))
    x = x.withColumn("_first", F.row_number().over(w) == 1)
    last = x.groupBy(*part, "_b").agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last"))
    wb = Window.partitionBy(*part).orderBy("_b")
    last = last.withColumn("_pl", F.lag("_last").over(wb)).select(*part, "_b", "_pl")
    x = x.join(last, part + ["_b"])
    for c in carry:
        x = x.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_pl._c_{c}")).otherwise(F.col(f"prev_{c}")))
    return x.drop("_b", "_first", "_pl")


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the group's previous commit on the partition."""
    c = distinct_commits(commits)
    x = previous_in_order(c, GROUP_PART, ["commit_ts", "offset"], ["offset"],
                          F.date_trunc("hour", F.col("commit_ts")))
    return (x.where(F.col("offset") < F.col("prev_offset"))
            .select(*GROUP_PART, "commit_ts", F.col("prev_offset").alias("previous_offset"), "offset",
                    (F.col("prev_offset") - F.col("offset")).alias("drop")))


def last_record_before(log_offsets: DataFrame, probes: DataFrame) -> DataFrame:
    """For probes (topic, partition, probe, ...), the greatest record offset
    strictly below ``probe`` (null when none).

    Answered from partition bounds and the gap table: below the end, offset
    ``probe - 1`` is a record unless it falls inside a gap, in which case the
    record just before the gap is the answer."""
    b = simple_bounds(log_offsets)
    gaps = offset_gaps(log_offsets)
    p = probes.join(b, PART, "left")
    cand = F.least(F.col("probe") - 1, F.col("end") - 1)
    p = p.withColumn("_cand", F.when(F.col("probe") > F.col("earliest"), cand))
    # Gaps are a small fraction of the log; each probe matches at most one gap.
    hit = (p.select(*PART, "_cand").distinct()
           .join(gaps, PART)
           .where((F.col("_cand") >= F.col("gap_from")) & (F.col("_cand") < F.col("gap_until")))
           .select(*PART, "_cand", (F.col("gap_from") - 1).alias("_before_gap")))
    p = p.join(hit, PART + ["_cand"], "left")
    return p.withColumn("last_offset", F.coalesce("_before_gap", "_cand")).drop(
        "_cand", "_before_gap", "earliest", "end")


def consumer_time_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Newest record time minus the time of the last record each group consumed."""
    cur = current_commits(commits)
    offs = log.select(*RECORD_KEY)
    with_data = offs.select(*PART).distinct()
    cur = cur.join(with_data, PART, "left_semi")
    last = last_record_before(offs, cur.withColumn("probe", F.col("committed_offset")))
    ts = distinct_records(log, "timestamp")
    want = last.select(*PART, F.col("last_offset").alias("offset")).where(F.col("offset").isNotNull()).distinct()
    last_ts = ts.join(want, RECORD_KEY).select(
        *PART, F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_ts"))
    newest = log.groupBy(*PART).agg(F.max("timestamp").alias("newest_ts"))
    out = last.join(last_ts, PART + ["last_offset"], "left").join(newest, PART, "left")
    lag = F.unix_micros(F.col("newest_ts")) - F.unix_micros(F.col("last_ts"))
    return out.select(*GROUP_PART, "committed_offset", F.col("last_offset").alias("last_consumed_offset"),
                      (lag / F.lit(1e6)).alias("time_lag_seconds"))


def consumer_lag_history(commits: DataFrame, log: DataFrame) -> DataFrame:
    """For every distinct commit: the partition end as of the commit time and the lag.

    The end at time t is one past the greatest offset stamped at or before t.
    Records are first reduced to one row per partition and second (the
    greatest offset), a table bounded by the time span, not by the volume;
    a running maximum over it (per day, plus the maximum of earlier days)
    answers every commit, and records in the commit's own second are checked
    exactly."""
    c = distinct_commits(commits).select("group_id", "topic", "partition", "commit_ts", "offset")
    # Only maxima are taken, which landed copies don't change.
    recs = log.where(F.col("timestamp").isNotNull()).select(*RECORD_KEY, "timestamp")
    sec = F.date_trunc("second", F.col("timestamp"))
    per_sec = recs.groupBy(*PART, sec.alias("sec")).agg(F.max("offset").alias("m"))
    probes = c.select(*PART, F.date_trunc("second", "commit_ts").alias("sec")).distinct()
    marks = probes.select(*PART, "sec", F.lit(None).cast("bigint").alias("m"), F.lit(0).alias("kind"))
    both = per_sec.withColumn("kind", F.lit(1)).unionByName(marks).withColumn("_d", F.date_trunc("day", "sec"))
    # Running maximum within each day, stitched with the maximum of all earlier
    # days: window groups hold at most one day of seconds.
    w = (Window.partitionBy(*PART, "_d").orderBy("sec", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = both.where(F.col("kind") == 1).groupBy(*PART, "_d").agg(F.max("m").alias("_dm"))
    wd = Window.partitionBy(*PART).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    # Commit days without records still need the earlier days' maximum.
    all_days = both.select(*PART, "_d").distinct().join(days, PART + ["_d"], "left")
    earlier = all_days.withColumn("_pm", F.max("_dm").over(wd)).select(*PART, "_d", "_pm")
    before = (both.withColumn("_in", F.max("m").over(w)).where(F.col("kind") == 0)
              .join(earlier, PART + ["_d"], "left")
              .select(*PART, "sec", F.greatest("_in", "_pm").alias("prior_max")))
    same_sec = (recs.withColumn("sec", sec)
                .join(c.select(*PART, "commit_ts").distinct().withColumn("sec", F.date_trunc("second", "commit_ts")),
                      PART + ["sec"])
                .where(F.col("timestamp") <= F.col("commit_ts"))
                .groupBy(*PART, "commit_ts").agg(F.max("offset").alias("same_max")))
    firsts = log.groupBy(*PART).agg(F.min("offset").alias("least"))
    out = (c.withColumn("sec", F.date_trunc("second", "commit_ts"))
           .join(before, PART + ["sec"], "left")
           .join(same_sec, PART + ["commit_ts"], "left")
           .join(firsts, PART, "left"))
    top = F.greatest("prior_max", "same_max")
    end_at = F.when(F.col("least").isNull(), F.lit(None).cast("bigint")).when(top.isNull(), F.col("least")).otherwise(top + 1)
    return out.select("group_id", "topic", "partition", "commit_ts", "offset",
                      end_at.alias("end_at_commit"), (end_at - F.col("offset")).alias("lag"))


class UnresolvedPartition(ValueError):
    """A partition that is unknown or has no leader."""


def set_group_offsets(commits: DataFrame, topic_partitions: DataFrame, group: str, commit_ts,
                      positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and build new commit rows for ``group``.

    ``positions`` has topic, partition, offset, metadata.  Returns the rows to
    append and the group's positions afterwards.  Any partition that is not
    listed or has no leader fails the whole call before anything is built."""
    led = topic_partitions.where(F.col("leader").isNotNull()).select(*PART).distinct()
    bad = positions.select(*PART).join(led, PART, "left_anti").orderBy(*PART).collect()
    if bad:
        raise UnresolvedPartition("cannot resolve partitions: " + ", ".join(f"{r.topic}/{r.partition}" for r in bad))
    new = positions.select(F.lit(group).alias("group_id"), "topic", "partition", "offset", "metadata",
                           F.lit(commit_ts).cast("timestamp").alias("commit_ts"))
    after = commits.select(*COMMIT_COLUMNS).unionByName(new).where(F.col("group_id") == group)
    m = after.groupBy(*PART).agg(F.max(_newest_first()).alias("m"))
    readback = m.select(*PART, F.col("m.offset").alias("offset"), F.col("m.metadata").alias("metadata"))
    return new, readback


def groups_behind_retention(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Groups whose current position lies below the partition's first retained
    offset: resuming there skips data that has already expired."""
    cur = current_commits(commits)
    b = simple_bounds(log).select(*PART, "earliest")
    j = cur.join(b, PART).where(F.col("committed_offset") < F.col("earliest"))
    return j.select(*GROUP_PART, "committed_offset", "earliest",
                    (F.col("earliest") - F.col("committed_offset")).alias("expired_positions"), "commit_ts")


# Offsets per block when records below an offset are counted.
RANK_BLOCK = 1 << 16


def records_below(log: DataFrame, positions: DataFrame) -> DataFrame:
    """How many records each partition has below any offset: ``positions`` (topic, partition, offset) with
    ``n_below`` and ``n_records``, the partition's total.

    Records are counted by block of offsets.  A running sum over the blocks counts those in earlier blocks, and a
    window inside the block the rest, so neither a hot partition nor many positions meet in one task."""
    wanted = positions.select(*PART, "offset").distinct()
    rows = distinct_records(log).withColumn("_n", F.lit(1)).unionByName(wanted.withColumn("_n", F.lit(0)))
    rows = rows.withColumn("_block", F.floor(F.col("offset") / F.lit(RANK_BLOCK)))
    blocks = rows.groupBy(*PART, "_block").agg(F.sum("_n").alias("_size"))
    of_part = Window.partitionBy(*PART)
    blocks = blocks.select(*PART, "_block", F.sum("_size").over(of_part).alias("n_records"),
                           (F.sum("_size").over(of_part.orderBy("_block")) - F.col("_size")).alias("_before"))
    # A position comes before the record that has its offset.
    inside = F.sum("_n").over(Window.partitionBy(*PART, "_block").orderBy("offset", "_n").rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("_inside", inside).where("_n = 0").join(blocks, [*PART, "_block"])
    return found.select(*PART, "offset", (F.col("_before") + F.col("_inside")).alias("n_below"), "n_records")


def mirrored_positions(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Each group's position in a mirror whose partitions number the same records 0, 1, 2, ...

    A position in a gap moves to the next record, one before the log to 0 and one past
    its end to the mirror's end."""
    current = current_commits(commits)
    ranks = records_below(log, current.withColumnRenamed("committed_offset", "offset"))
    return current.join(ranks.withColumnRenamed("offset", "committed_offset"), [*PART, "committed_offset"]).select(
        *GROUP_PART, "committed_offset", F.col("n_below").alias("mirror_offset"), (F.col("n_records") - F.col("n_below")).alias("n_remaining"))
