"""Checkpoint files of past ingestion runs, read as tables.

A run of a feed writes one text file of ``partition<delimiter>next_offset``
lines plus a clock line ``100<delimiter>epoch_ms``; the run's directory name is
its epoch milliseconds.  Files arrive here one row per line (feed, file,
written_at, line_no, line).  This module classifies lines, picks each feed's
current file and rebuilds the ledger of all runs.  All of it is ordinary
DataFrame work keyed by feed and file, so any number of feeds and runs is
handled in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.text import trim_blanks_cr

# Partition numbers that checkpoint files use for clock lines, not positions.
CLOCK_PARTITIONS = (100, 200)
INT_PATTERN = r"^[+-]?[0-9]+$"


def read_checkpoint_files(spark, paths: list[str] | str, feed: str) -> DataFrame:
    """Checkpoint text files as line rows (feed, file, written_at, line_no, line).

    Files are small (one line per partition), so each is read whole and split
    into numbered lines; ``written_at`` is the file's modification time."""
    raw = (spark.read.text(paths, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_modification_time").alias("written_at"), "value"))
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return raw.select(F.lit(feed).alias("feed"), "file", "written_at",
                      F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")) \
        .select("feed", "file", "written_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def start_offset_lines(lines: DataFrame) -> DataFrame:
    """Start-offset files hold three tab-separated columns, the first ignored;
    drop that column so the lines read like ordinary checkpoint lines."""
    return lines.withColumn("line", F.regexp_replace(F.col("line"), r"^[^\t]*\t", ""))


def parse_lines(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Classify every checkpoint line.

    Adds ``trimmed`` (the raw line had surrounding blanks or CR), ``partition``,
    ``offset`` and ``status``, the first rule that applies: blank, malformed,
    clock, out_of_range, superseded (a later line of the same file names the
    same partition), ok.  ``counted`` marks lines that give two integers with a
    partition below the feed's ``part_num`` (clock lines included when in
    range); these are the lines positions are read from."""
    f = feeds.select("feed", "topic", "part_num", "delimiter")
    # feeds has one row per feed, a few rows in all.
    x = lines.join(F.broadcast(f), "feed")
    t = trim_blanks_cr("line")
    fields = F.split(t, F.col("delimiter"), -1)
    x = x.withColumn("_t", t).withColumn("_f", fields)
    two = F.size("_f") == 2
    p_txt, o_txt = F.element_at("_f", 1), F.element_at("_f", 2)
    p = F.when(two & p_txt.rlike(INT_PATTERN), p_txt.try_cast("int"))
    o = F.when(two & o_txt.rlike(INT_PATTERN), o_txt.try_cast("bigint"))
    x = x.withColumn("partition", p).withColumn("offset", o)
    parsed = F.col("partition").isNotNull() & F.col("offset").isNotNull()
    x = x.withColumn("counted", parsed & (F.col("partition") < F.col("part_num")))
    in_range = parsed & (F.col("partition") >= 0) & (F.col("partition") < F.col("part_num"))
    is_clock = parsed & F.col("partition").isin(*CLOCK_PARTITIONS)
    # A line is superseded by a later line of the same file naming the same
    # partition.  Files hold one line per partition, so the window is small.
    w = Window.partitionBy("file", "partition")
    last_line = F.max(F.when(parsed, F.col("line_no"))).over(w)
    superseded = parsed & (F.col("line_no") < last_line)
    status = (F.when(F.col("_t") == "", "blank")
              .when(~parsed, "malformed")
              .when(is_clock, "clock")
              .when(~in_range, "out_of_range")
              .when(superseded, "superseded")
              .otherwise("ok"))
    return (x.withColumn("status", status)
            .withColumn("trimmed", F.col("_t") != F.col("line"))
            .drop("_t", "_f"))


def run_ms(file_col) -> F.Column:
    """The run clock: the number in the file's parent directory name."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_extract(c, r"([0-9]+)/[^/]*$", 1).try_cast("bigint")


def file_positions(parsed: DataFrame) -> DataFrame:
    """Positions per (feed, file, partition): counted lines only, the highest
    line number winning for a repeated partition."""
    c = parsed.where("counted")
    return (c.groupBy("feed", "topic", "file", "written_at", "partition")
            .agg(F.max_by("offset", "line_no").alias("offset")))


def current_files(lines: DataFrame) -> DataFrame:
    """Each feed's current checkpoint file: latest written_at, ties to the greatest file."""
    return (lines.groupBy("feed")
            .agg(F.max(F.struct("written_at", "file")).alias("m"))
            .select("feed", F.col("m.file").alias("file")))


def committed_offsets(lines: DataFrame, feeds: DataFrame, feed: str | None = None) -> DataFrame:
    """feed, topic, partition, offset from each feed's current checkpoint file."""
    if feed is not None:
        lines = lines.where(F.col("feed") == feed)
        feeds = feeds.where(F.col("feed") == feed)
    cur = current_files(lines)
    mine = lines.join(cur, ["feed", "file"], "left_semi")
    pos = file_positions(parse_lines(mine, feeds))
    return pos.select("feed", "topic", "partition", "offset")


def ledger(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every past run of every feed as ranges.

    Runs of a feed are its files ordered by written_at (ties: file).  For each
    partition a run names, ``until_offset`` is the file's offset and
    ``from_offset`` the offset of that partition in the feed's previous file
    (null if absent).  ``moved_back`` flags runs whose position went down."""
    pos = file_positions(parse_lines(lines, feeds))
    files = lines.select("feed", "file", "written_at").distinct()
    w = Window.partitionBy("feed").orderBy("written_at", "file")
    order = files.withColumn("run_no", F.row_number().over(w))
    prev = order.select("feed", F.col("file").alias("prev_file"), (F.col("run_no") + 1).alias("run_no"))
    runs = order.join(prev, ["feed", "run_no"], "left")
    cur = pos.join(runs.select("feed", "file", "run_no", "prev_file"), ["feed", "file"])
    before = pos.select("feed", F.col("file").alias("prev_file"), "partition", F.col("offset").alias("from_offset"))
    out = cur.join(before, ["feed", "prev_file", "partition"], "left")
    return out.select(
        "feed", "file", "written_at", "topic", "partition", "run_no",
        "from_offset", F.col("offset").alias("until_offset"),
        (F.col("from_offset") > F.col("offset")).alias("moved_back"),
    )
