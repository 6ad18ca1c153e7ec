"""Where a deployment keeps archives, checkpoints, plans and the run ledger.

Every output path of a feed is resolved under one lake root, so the same feed
settings work on any file system.  Control data is append-only: a run first
stores its plan, then its data, then its ledger entry and checkpoint; nothing
earlier is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeferry.session import shared_dir
from lakeferry.sinks import fs

CONTROL = "_control"
LINE_SCHEMA = "feed string, file string, written_at timestamp, line_no int, line string"
PLAN_SCHEMA = ("feed string, run_ms bigint, topic string, partition int, "
               "from_offset bigint, until_offset bigint")
LEDGER_SCHEMA = ("group_id string, run_id bigint, run_ts timestamp, topic string, partition int, "
                 "from_offset bigint, until_offset bigint, output_dir string, metadata string")


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Lake":
        """A fresh lake under the cluster's shared checkpoint folder."""
        return cls(spark, f"{shared_dir(spark)}/lakes/{name}-{uuid.uuid4().hex[:12]}")

    def dir(self, base: str) -> str:
        return f"{self.root}/{base.strip('/')}"

    def control(self, name: str) -> str:
        return f"{self.root}/{CONTROL}/{name}"

    # Checkpoint lines written by runs of this lake, in the checkpoint_lines layout.
    def written_lines(self) -> DataFrame | None:
        p = self.control("checkpoint_lines")
        if not fs.exists(self.spark, p):
            return None
        return self.spark.read.schema(LINE_SCHEMA).parquet(p).select(
            "feed", "file", "written_at", "line_no", "line")

    def all_lines(self, given: DataFrame | None) -> DataFrame:
        mine = self.written_lines()
        if given is None:
            return mine if mine is not None else self.spark.createDataFrame([], LINE_SCHEMA)
        given = given.select("feed", "file", "written_at", "line_no", "line")
        return given if mine is None else given.unionByName(mine)

    def append_lines(self, rows: DataFrame, feed: str, run_ms: int) -> None:
        rows.coalesce(1).write.mode("append").parquet(
            f"{self.control('checkpoint_lines')}/feed_dir={feed}/run_ms={run_ms}")

    # Plans: a run's ranges, stored before any data is written.
    def plan_path(self, feed: str, run_ms: int) -> str:
        return f"{self.control('plans')}/{feed}/{run_ms}"

    def ledger_path(self, feed: str, run_ms: int) -> str:
        return f"{self.control('ledger')}/{feed}/{run_ms}"

    def pending_runs(self, feed: str) -> list[int]:
        """Runs of a feed that were planned but never committed."""
        planned = fs.list_dirs(self.spark, f"{self.control('plans')}/{feed}")
        done = set(fs.list_dirs(self.spark, f"{self.control('ledger')}/{feed}"))
        out = []
        for d in planned:
            if d in done and fs.exists(self.spark, f"{self.ledger_path(feed, int(d))}/_SUCCESS"):
                continue
            if fs.exists(self.spark, f"{self.plan_path(feed, int(d))}/_SUCCESS"):
                out.append(int(d))
        return sorted(out)

    def is_committed(self, feed: str, run_ms: int) -> bool:
        """True once a run's ledger entry is complete: that is its commit."""
        return fs.exists(self.spark, f"{self.ledger_path(feed, run_ms)}/_SUCCESS")

    def unfinished_commits(self, feed: str) -> list[int]:
        """Committed runs that stopped before their checkpoint was written, oldest first."""
        runs = (int(d) for d in fs.list_dirs(self.spark, f"{self.control('ledger')}/{feed}"))
        return sorted(r for r in runs if self.is_committed(feed, r) and not fs.exists(
            self.spark, f"{self.control('checkpoint_lines')}/feed_dir={feed}/run_ms={r}/_SUCCESS"))

    def read_entry(self, feed: str, run_ms: int) -> list:
        """Ledger rows of one committed run, by partition."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path(feed, run_ms)).orderBy("partition").collect()

    def read_plan(self, feed: str, run_ms: int) -> DataFrame:
        return self.spark.read.schema(PLAN_SCHEMA).parquet(self.plan_path(feed, run_ms))

    def ledger(self) -> DataFrame:
        p = self.control("ledger")
        if not fs.exists(self.spark, p):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{p}/*/*")
