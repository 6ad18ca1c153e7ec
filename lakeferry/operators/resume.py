"""Where the next run starts and ends: committed offsets against the live log.

Inputs are small control tables (one row per partition): committed offsets
from a checkpoint and partition bounds from :mod:`lakeferry.operators.bounds`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = ["topic", "partition"]


def pending_ranges(committed: DataFrame, bounds: DataFrame) -> DataFrame:
    """The backlog of each committed partition: [committed, end).

    A partition without records keeps its committed offset as an empty range;
    a commit past the end gives a negative lag."""
    c = committed.select(*PART, F.col("offset").alias("from_offset"))
    b = bounds.select(*PART, "end")
    j = c.join(b, PART, "left")
    until = F.coalesce(F.col("end"), F.col("from_offset"))
    return j.select(*PART, "from_offset", until.alias("until_offset"),
                    (until - F.col("from_offset")).alias("lag"))


def restart_offset(committed: F.Column, earliest: F.Column, end: F.Column, skip: F.Column) -> F.Column:
    """Restart past expired data: the commit if strictly above earliest, else
    earliest plus ``skip`` clamped to the end."""
    return F.when(committed > earliest, committed).otherwise(F.least(earliest + skip, end))


def resume_after_retention(committed: DataFrame, bounds: DataFrame, skip) -> DataFrame:
    """Per committed partition with records: committed, earliest, end, from_offset."""
    sk = F.lit(skip) if not isinstance(skip, F.Column) else skip
    j = committed.select(*PART, F.col("offset").alias("committed")).join(
        bounds.select(*PART, "earliest", "end"), PART)
    return j.select(*PART, "committed", "earliest", "end",
                    restart_offset(F.col("committed"), F.col("earliest"), F.col("end"), sk).alias("from_offset"))


def retention_loss(committed: DataFrame, log_offsets: DataFrame, bounds: DataFrame, skip) -> DataFrame:
    """Positions that expired before a resume and retained records the skip passes over.

    ``log_offsets`` holds distinct (topic, partition, offset) of the log."""
    r = resume_after_retention(committed, bounds, skip)
    # One row per committed partition: a proven bound for the broadcast.
    skipped_zone = r.where(F.col("committed") <= F.col("earliest")).select(*PART, "earliest", "from_offset")
    hits = (log_offsets.join(F.broadcast(skipped_zone), PART)
            .where((F.col("offset") >= F.col("earliest")) & (F.col("offset") < F.col("from_offset")))
            .groupBy(*PART).agg(F.count(F.lit(1)).alias("skipped_records")))
    out = r.join(hits, PART, "left")
    return out.select(
        *PART, "committed", "earliest", "from_offset",
        F.greatest(F.col("earliest") - F.col("committed"), F.lit(0)).alias("expired_positions"),
        F.coalesce("skipped_records", F.lit(0)).cast("bigint").alias("skipped_records"),
    )


def ingest_ranges(committed: DataFrame, bounds: DataFrame, part_num: int, skip: int | None,
                  on_missing: str = "earliest") -> DataFrame:
    """Ranges of an incremental run over partitions 0..part_num-1 with records.

    With ``skip`` set, a commit at or below earliest restarts at earliest +
    skip; with ``skip=None`` the restart is simply max(commit, earliest).  A
    partition without a committed line starts at ``on_missing``: 'earliest',
    'latest' or 'error'.  The end never falls below the start."""
    b = bounds.where((F.col("partition") >= 0) & (F.col("partition") < part_num))
    c = committed.select(*PART, F.col("offset").alias("committed"))
    j = b.join(c, PART, "left")
    if skip is None:
        resumed = F.greatest(F.col("committed"), F.col("earliest"))
    else:
        resumed = restart_offset(F.col("committed"), F.col("earliest"), F.col("end"), F.lit(skip))
    if on_missing == "earliest":
        missing = F.col("earliest")
    elif on_missing == "latest":
        missing = F.col("end")
    elif on_missing == "error":
        missing = F.raise_error(F.concat(F.lit("no committed offset for partition "), F.col("partition").cast("string")))
    else:
        raise ValueError("on_missing must be 'earliest', 'latest' or 'error'")
    start = F.when(F.col("committed").isNull(), missing).otherwise(resumed)
    return (j.withColumn("from_offset", start)
            .withColumn("until_offset", F.greatest(F.col("end"), F.col("from_offset")))
            .select(*PART, "from_offset", "until_offset", "committed", "earliest", "end"))
