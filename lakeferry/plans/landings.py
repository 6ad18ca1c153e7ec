"""Jobs over a log that arrives in files: an index of the files, and an archive by the hour of each record.

``landings`` lists the files: file_id, landed_at and, for each partition, the offsets [from_offset, until_offset) that the
file held.  Files overlap and may land late.  A record belongs to the first file that holds it, by landed_at and file_id;
the ranges alone, cut into disjoint pieces, tell which one that is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.bounds import simple_bounds
from lakeferry.operators.pieces import cut_ranges, locate
from lakeferry.operators.records import distinct_records
from lakeferry.operators.scans import within_bounds
from lakeferry.plans.lake import Lake
from lakeferry.plans.sqlparts import RECORDS_CTE
from lakeferry.session import materialize, prepare
from lakeferry.sinks import fs
from lakeferry.sources import tables as T

PART = ["topic", "partition"]
LANDED = ["landed_at", "file_id"]
INDEX = ("file_id bigint, topic string, partition int, n_records bigint, n_new bigint, min_offset bigint, max_offset bigint, "
         "min_timestamp timestamp, max_timestamp timestamp")
HOURS = ("topic string, hour timestamp, n_records bigint, n_bytes bigint, n_updates bigint, complete_at timestamp, "
         "folders array<string>, run bigint")
STORED = ("partition int, offset bigint, key binary, value binary, timestamp timestamp, landed_at timestamp, file_id bigint, "
          "n_bytes int, run string, topic string, hour_of string")
# Folders that an hour's records may lie in before they are merged into one.
MOST_FOLDERS = 4
# How a folder's name gives a null hour.
NO_HOUR = "__HIVE_DEFAULT_PARTITION__"


def _complete_runs(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{d}" for d in fs.list_dirs(spark, folder) if fs.exists(spark, f"{folder}/{d}/_SUCCESS")]


class FileIndex:
    """Offset and time bounds of every landed file by partition; a folder that only grows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def rows(self) -> DataFrame:
        paths = _complete_runs(self.spark, self.folder)
        return self.spark.read.schema(INDEX).parquet(*paths) if paths else self.spark.createDataFrame([], INDEX)

    def extend(self, log: DataFrame, landings: DataFrame) -> None:
        """Index the files that are new; of the log, only rows within the reach of these are read.

        ``landings`` lists the earlier files too, whose ranges show which records aren't new.  Files are indexed in the
        order they landed, in any number of steps."""
        known = self.rows().select("file_id").distinct().withColumn("known", F.lit(True))
        files = landings.join(known, "file_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
        new = files.where(~F.col("known")).drop("known")
        pieces = cut_ranges(files, PART, LANDED, [*LANDED, "known"], every=True)
        pieces = pieces.where(F.exists("ranges", lambda r: ~r["known"])).withColumn("piece", F.col("from_offset"))
        records = locate(distinct_records(within_bounds(log, new), "timestamp"), pieces, PART)
        stats = records.groupBy(*PART, "piece").agg(
            F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.min("timestamp").alias("t1"),
            F.max("timestamp").alias("t2"), F.any_value("ranges").alias("ranges"))
        held = stats.select(*PART, "n", "lo", "hi", "t1", "t2", F.array_min("ranges")["file_id"].alias("first"),
                            F.explode("ranges").alias("r")).withColumn("file_id", F.col("r.file_id"))
        found = held.groupBy("file_id", *PART).agg(
            F.sum("n").alias("n_records"), F.sum(F.when(F.col("first") == F.col("file_id"), F.col("n")).otherwise(0)).alias("n_new"),
            F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"), F.min("t1").alias("min_timestamp"),
            F.max("t2").alias("max_timestamp"))
        rows = new.select("file_id", *PART).distinct().join(found, ["file_id", *PART], "left").fillna(0, ["n_records", "n_new"])
        rows.select(*self.rows().columns).coalesce(1).write.parquet(f"{self.folder}/{uuid.uuid4().hex}")

    def files_for_offsets(self, topic: str, partition: int, from_offset: int, until_offset: int) -> DataFrame:
        """Files that may hold offsets of a range."""
        mine = self.rows().where((F.col("topic") == topic) & (F.col("partition") == partition))
        return mine.where((F.col("max_offset") >= from_offset) & (F.col("min_offset") < until_offset)).select("file_id").distinct()

    def files_for_times(self, topic: str, t1, t2) -> DataFrame:
        """Files that may hold records stamped from ``t1`` up to, not including, ``t2``."""
        t1, t2 = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
        mine = self.rows().where(F.col("topic") == topic)
        return mine.where((F.col("max_timestamp") >= t1) & (F.col("min_timestamp") < t2)).select("file_id").distinct()

    def bounds(self, topic: str | None = None) -> DataFrame:
        """Each partition's least offset and end (topic, partition, earliest, end), without reading the log."""
        rows = self.rows().where("n_records > 0")
        rows = rows if topic is None else rows.where(F.col("topic") == topic)
        return rows.groupBy(*PART).agg(F.min("min_offset").alias("earliest"), (F.max("max_offset") + 1).alias("end"))


class HourlyArchive:
    """Records by topic and the hour of their own time, with a manifest that names each hour's folders.

    A run adds a folder and manifest rows for the hours it touches; other hours keep their files.  A run counts once its
    manifest is complete, and its files are then known and not taken again.  One run may change the archive at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: set[str] = set()  # data folders that this object wrote

    def hours(self) -> DataFrame:
        """The newest manifest row of each topic and hour."""
        paths = _complete_runs(self.spark, f"{self.folder}/manifest")
        rows = self.spark.read.schema(HOURS).parquet(*paths) if paths else self.spark.createDataFrame([], HOURS)
        names = [c for c in rows.columns if c not in ("topic", "hour")]
        newest = rows.groupBy("topic", "hour").agg(F.max_by(F.struct(*names), "run").alias("m"))
        return newest.select("topic", "hour", "m.*")

    def _taken(self) -> DataFrame:
        runs = [p.rsplit("/", 1)[1] for p in _complete_runs(self.spark, f"{self.folder}/manifest")]
        paths = [f"{self.folder}/files/{r}" for r in runs]
        return self.spark.read.schema("file_id bigint").parquet(*paths) if paths else self.spark.createDataFrame([], "file_id bigint")

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED).option("basePath", f"{self.folder}/data").parquet(*folders)

    def _write(self, records: DataFrame, name: str) -> None:
        self._made.add(f"run={name}")
        records.write.partitionBy("topic", "hour_of").parquet(f"{self.folder}/data/run={name}")

    def _rewrite(self, records: DataFrame, name: str) -> None:
        # Rebalancing gives a small hour one file and splits a large one.
        self._write(records.hint("rebalance", "topic", "hour_of"), name)

    def _next_run(self) -> tuple[int, str]:
        run = len(fs.list_dirs(self.spark, f"{self.folder}/manifest"))
        return run, f"{run}-{uuid.uuid4().hex[:8]}"

    def _hour_folder(self, name: str) -> Column:
        """Where a run put the records of the row's topic and hour."""
        return F.concat(F.lit(f"{self.folder}/data/run={name}/topic="), "topic", F.lit("/hour_of="),
                        F.coalesce("hour_of", F.lit(NO_HOUR)))

    def _commit(self, run: int, name: str, files: DataFrame, hours: DataFrame) -> None:
        """Note the files that a run took, then its hours; a reader sees all of these at once."""
        files.select("file_id").distinct().coalesce(1).write.parquet(f"{self.folder}/files/{name}")
        hours.withColumn("run", F.lit(run).cast("bigint")).coalesce(1).write.parquet(f"{self.folder}/manifest/{name}")

    def add(self, log: DataFrame, landings: DataFrame) -> None:
        """Archive the records of the files that are new; ``landings`` lists the earlier files too.

        Records without a timestamp go to a null hour.  Once an hour lies in more than a few folders, its records are
        written again as one."""
        taken = self._taken().distinct().withColumn("taken", F.lit(True))
        files = landings.join(taken, "file_id", "left").withColumn("taken", F.coalesce("taken", F.lit(False)))
        new = files.where(~F.col("taken"))
        if new.isEmpty():
            return
        pieces = cut_ranges(files, PART, LANDED, [*LANDED, "taken"]).where(~F.col("taken")).drop("taken", "n_ranges")
        run, name = self._next_run()
        hour = F.date_format(F.date_trunc("hour", "timestamp"), "yyyy-MM-dd-HH")
        # Payloads are shuffled once, into the order of the folders: an hour lies in few files, a large one in many tasks.
        # Spark would sort again for folder names that may be null.
        rows = locate(within_bounds(log, new), pieces, PART).withColumns(
            {"topic": F.coalesce("topic", F.lit("")), "hour_of": F.coalesce(hour, F.lit(NO_HOUR))})
        records = distinct_records(rows, "key", "value", "timestamp", *LANDED, "hour_of", order=["topic", "hour_of", "partition", "offset"])
        self._write(records.withColumn("n_bytes", F.coalesce(F.octet_length("value"), F.lit(0))), name)
        added = self._read([f"{self.folder}/data/run={name}"]).groupBy("topic", "hour_of").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b"), F.count_distinct("file_id").alias("u"), F.max("landed_at").alias("at"))
        added = added.select("topic", F.to_timestamp("hour_of", "yyyy-MM-dd-HH").alias("hour"), "n", "b", "u", "at",
                             self._hour_folder(name).alias("folder"))
        old = self.hours().withColumnsRenamed({"topic": "_topic", "hour": "_hour"})
        rows = added.join(old, (F.col("topic") == F.col("_topic")) & F.col("hour").eqNullSafe(F.col("_hour")), "left").select(
            "topic", "hour", (F.coalesce("n_records", F.lit(0)) + F.col("n")).alias("n_records"),
            (F.coalesce("n_bytes", F.lit(0)) + F.col("b")).alias("n_bytes"), (F.coalesce("n_updates", F.lit(0)) + F.col("u")).alias("n_updates"),
            F.greatest("complete_at", "at").alias("complete_at"),
            F.concat(F.coalesce("folders", F.array().cast("array<string>")), F.array("folder")).alias("folders"))
        scattered = [f for r in rows.where(F.size("folders") > MOST_FOLDERS).select("folders").collect() for f in r.folders]
        if scattered:
            self._rewrite(self._read(scattered).drop("run"), f"{name}-merged")
            merged = F.array(F.regexp_replace(F.element_at("folders", -1), f"run={name}/", f"run={name}-merged/"))
            rows = rows.withColumn("folders", F.when(F.size("folders") > MOST_FOLDERS, merged).otherwise(F.col("folders")))
        self._commit(run, name, new, rows)

    def erase_deleted(self) -> DataFrame:
        """Erase every record that a later tombstone of its key, in its partition, deletes.

        A key's last tombstone stays, and so does what follows it.  Hours that lose records are written again without
        them and change together; others keep their files.  Old files are then removed if this object wrote them.  Those of
        earlier runs are left to whoever owns the storage: :meth:`unused_folders` lists them.

        Returns topic, hour, n_erased, n_kept and bytes_erased of the hours that lost records."""
        same_key = ["topic", "partition", "key"]
        gone = F.coalesce(F.col("offset") < F.col("deleted_at"), F.lit(False))
        records = self.records(self.hours())
        deleted = materialize(records.where(F.col("key").isNotNull() & F.col("value").isNull()).groupBy(*same_key).agg(
            F.max("offset").alias("deleted_at")))
        lost = materialize(records.join(deleted, same_key, "left").groupBy("topic", "hour_of").agg(
            F.count_if(gone).alias("n_erased"), F.count_if(~gone).alias("n_kept"),
            F.sum(F.when(gone, F.col("n_bytes")).otherwise(0)).alias("bytes_erased")).where("n_erased > 0"))
        lost = lost.withColumn("hour", F.to_timestamp("hour_of", "yyyy-MM-dd-HH"))
        if not lost.isEmpty():
            run, name = self._next_run()
            old = self.hours().withColumnsRenamed({"topic": "_topic", "hour": "_hour"})
            rows = lost.join(old, (F.col("topic") == F.col("_topic")) & F.col("hour").eqNullSafe(F.col("_hour")))
            kept = self.records(rows).join(deleted, same_key, "left").where(~gone)
            self._rewrite(kept.drop("deleted_at", "run"), name)
            folders = F.when(F.col("n_kept") > 0, F.array(self._hour_folder(name))).otherwise(F.array().cast("array<string>"))
            self._commit(run, name, self._taken().limit(0), rows.select(
                "topic", "hour", F.col("n_kept").alias("n_records"), (F.col("n_bytes") - F.col("bytes_erased")).alias("n_bytes"),
                "n_updates", "complete_at", folders.alias("folders")))
        for folder in self.unused_folders():
            if folder.split("/")[-3] in self._made:
                fs.remove_dir(self.spark, folder)
        return lost.select("topic", "hour", "n_erased", "n_kept", "bytes_erased")

    def unused_folders(self) -> list[str]:
        """Folders of records that no hour refers to any more, left by merging, erasing or a stopped run."""
        used = {f for r in self.hours().select("folders").collect() for f in r.folders}
        found = fs.match_dirs(self.spark, f"{self.folder}/data/run=*/topic=*/hour_of=*")
        return [f for f in (f"{self.folder}/data/" + "/".join(path.split("/")[-3:]) for path in found) if f not in used]

    def records(self, hours: DataFrame) -> DataFrame:
        """The archived records of some of the manifest's hours."""
        folders = [f for r in hours.select("folders").collect() for f in r.folders]
        return self._read(folders) if folders else self.spark.createDataFrame([], STORED)


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return T.read_log(spark, folder), T.read_table(spark, folder, "log_landings")


def index_landed_files_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Index every landed file with its offset and time bounds and its number of new records."""
    log, landings = _tables(spark, folder)
    index = FileIndex(spark, (lake or Lake.scratch(spark, "file-index")).control("landed_files"))
    index.extend(log, landings)
    return index.rows()


# Each file and partition with the records in its range; a record is new in the first file that holds it.
_HELD_CTE = f"""{RECORDS_CTE},
held AS (
  SELECT l.file_id, l.landed_at, l.topic, l."partition", x."offset", x."timestamp", x."value",
         x."offset" IS NOT NULL AND row_number() OVER (PARTITION BY l.topic, l."partition", x."offset" ORDER BY l.landed_at, l.file_id) = 1 AS is_new
  FROM log_landings l LEFT JOIN recs x
    ON x.topic = l.topic AND x."partition" = l."partition" AND x."offset" >= l.from_offset AND x."offset" < l.until_offset)"""

INDEX_LANDED_FILES_SQL = f"""
WITH {_HELD_CTE}
SELECT file_id, topic, "partition", count("offset") AS n_records, count(*) FILTER (WHERE is_new) AS n_new,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM held GROUP BY ALL
"""


def archive_by_record_hour_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Archive all topics by record hour, first the files that landed in the log's first half, then the others."""
    log, landings = _tables(spark, folder)
    archive = HourlyArchive(spark, (lake or Lake.scratch(spark, "by-hour")).dir("by_hour"))
    first, last = landings.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is not None:
        archive.add(log, landings.where(F.col("landed_at") <= F.lit(first + (last - first) / 2)))
        archive.add(log, landings)
    return archive.hours().select("topic", "hour", "n_records", "n_bytes", "n_updates", "complete_at")


ARCHIVE_BY_RECORD_HOUR_SQL = f"""
WITH {_HELD_CTE}
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS n_records,
       CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS n_bytes, count(DISTINCT file_id) AS n_updates, max(landed_at) AS complete_at
FROM held WHERE is_new GROUP BY 1, 2
"""


def erase_deleted_keys_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Archive the whole log by record hour, then erase what later tombstones of the same key delete."""
    prepare(spark)
    log = T.read_log(spark, folder)
    archive = HourlyArchive(spark, (lake or Lake.scratch(spark, "erasure")).dir("by_hour"))
    archive.add(log, simple_bounds(log).select(
        F.lit(0).cast("bigint").alias("file_id"), F.current_timestamp().alias("landed_at"), *PART,
        F.col("earliest").alias("from_offset"), F.col("end").alias("until_offset")))
    return archive.erase_deleted()


ERASE_DELETED_KEYS_SQL = f"""
WITH {RECORDS_CTE},
deleted AS (
  SELECT topic, "partition", "key", max("offset") AS deleted_at FROM recs WHERE "key" IS NOT NULL AND "value" IS NULL GROUP BY ALL),
marked AS (
  SELECT r.topic, date_trunc('hour', r."timestamp") AS hour, coalesce(octet_length(r."value"), 0) AS n_bytes,
         coalesce(r."offset" < d.deleted_at, false) AS gone
  FROM recs r LEFT JOIN deleted d ON r.topic = d.topic AND r."partition" = d."partition" AND r."key" = d."key")
SELECT topic, hour, count(*) FILTER (WHERE gone) AS n_erased, count(*) FILTER (WHERE NOT gone) AS n_kept,
       CAST(sum(n_bytes) FILTER (WHERE gone) AS BIGINT) AS bytes_erased
FROM marked GROUP BY 1, 2 HAVING n_erased > 0
"""
