"""Merkle manifest of a table: one digest that stands for every row, and short proofs for single rows.

Each group of rows has a tree, and one more tree stands on the groups' roots. Builders each take an aligned run of
items and append nodes to a log in the order in which they are complete. A node's place in the log then follows from
the sizes of the subtrees before it, so the siblings that prove a row are read from computed places. The roots of one
round's runs are the items of the next round.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from lakeferry.session import shared_dir
from lakeferry.sinks import fs

#: Children of a node, and levels that one builder completes: it takes up to FAN ** HEIGHT items.
FAN, HEIGHT = 8, 4
RUN = FAN**HEIGHT
PATH = "array<struct<before:string,after:string>>"
LOG = "tree string, run long, log array<string>, root string, size long, top int, n long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(n: int) -> int:
    """Levels that a builder adds above the items of a tree with n of them."""
    return next(k for k in range(HEIGHT + 1) if k == HEIGHT or n <= FAN**k)


def append_nodes(items: list[str], top: int) -> list[str]:
    """Log of an aligned run: its items, and each node up to the level `top` right after its last child."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(top + 1)]
    for done, item in enumerate(items, 1):
        log.append(item)
        waiting[0].append(item)
        for level in range(top):
            if done % FAN**(level + 1) and done < len(items):
                break
            log.append(digest("".join(waiting[level])))
            waiting[level].clear()
            waiting[level + 1].append(log[-1])
    return log


def place(level: int, index: int, size: int, top: int) -> int:
    """Where the log of a run of `size` items has the node with this number on this level."""
    start, end = index * FAN**level, min((index + 1) * FAN**level, size)
    return sum(-(-end // FAN**k) if k <= level else start // FAN**k for k in range(top + 1)) - 1


class Siblings:
    """Steps from items of a run to its root: the digests before and after each node on the way."""

    def __init__(self, log: list[str], size: int, top: int):
        self.log, self.size, self.top = log, size, top
        self.known: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def steps(self, index: int, level: int = 0) -> list[tuple[str, str]]:
        if level == self.top:
            return []
        parent = index // FAN
        if (level, parent) not in self.known:
            self.known[level, parent] = self.steps(parent, level + 1)
        first, until = parent * FAN, min((parent + 1) * FAN, -(-self.size // FAN**level))
        before, after = ("".join(self.log[place(level, i, self.size, self.top)] for i in some)
                         for some in (range(first, index), range(index + 1, until)))
        return [(before, after), *self.known[level, parent]]


def fold(item: str, steps: list[tuple[str, str]]) -> str:
    """The root that an item gives with its siblings."""
    for before, after in steps:
        item = digest(before + item + after)
    return item


def row_digest(columns: list[str]) -> Column:
    """Digest of a row: each value after its length in bytes, so that no two different rows are written alike."""
    def value(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[value(c) for c in columns]), 256)


def _with_key(rows: DataFrame) -> DataFrame:
    """What a row is found by: its id, or its digest if it has none, and its number among rows with the same."""
    rows = rows.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), "digest"))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("digest")))


def _build(run: pd.DataFrame) -> pd.DataFrame:
    run = run.sort_values("index")
    n = int(run["n"].iloc[0])
    log = append_nodes(run["digest"].tolist(), levels(n))
    return pd.DataFrame({"tree": run["tree"].iloc[0], "run": run["index"].iloc[:1] // RUN, "log": [log], "root": log[-1],
                         "size": len(run), "top": levels(n), "n": -(-n // RUN)})


def _item_paths(runs: pd.DataFrame) -> pd.DataFrame:
    """Each item of a run with its steps to the top of all trees."""
    out = []
    for run in runs.itertuples():
        siblings = Siblings(run.log, run.size_, run.top)
        above = [(s["before"], s["after"]) for s in run.path]
        out += [(run.tree, run.run * RUN + i, run.subroot, [{"before": b, "after": a} for b, a in siblings.steps(i) + above])
                for i in range(run.size_)]
    return pd.DataFrame(out, columns=["tree", "run", "subroot", "path"])


def _audit(rows: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    out = []
    if len(runs) and len(rows):
        run = next(runs.itertuples())
        siblings = Siblings(run.log, run.size_, run.top)
        above = [(s["before"], s["after"]) for s in run.path]
        for index, now in zip(rows["index"].astype("int64"), rows["now"]):
            steps = siblings.steps(index % RUN) + above
            out.append((run.subroot, digest("".join(b + a for b, a in steps)), None if now is None else fold(now, steps)))
    else:  # rows that were added
        out = [(None, None, None)] * len(rows)
    found = pd.DataFrame(out, columns=["subroot", "proof_sha256", "folded_root"], dtype=object)
    return pd.concat([rows[["id", "leaf"]].reset_index(drop=True), found], axis=1)


class Manifest:
    """A manifest in a folder of its own: the rows' digests, and the logs of the groups' trees and of the one above."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Manifest:
        """A new one in the cluster's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/manifests/{uuid.uuid4().hex}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _rounds(self, name: str) -> list[DataFrame]:
        return [self._read(f"{name}/{i}") for i in range(len(fs.list_dirs(self.spark, f"{self.folder}/{name}")))]

    def write(self, rows: DataFrame, columns: list[str], id_col: str, group_col: str) -> Manifest:
        """Build the manifest of a table; a row's digest covers `columns`.

        Rows of a group are in order of their ids, without an id first and ties by digest; groups are in order of their
        values as text, null first. A null value is not the same as an empty one. An empty table has no root."""
        tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
        rows.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), row_digest(columns).alias("digest")) \
            .write.parquet(f"{self.folder}/digests")
        self._number(_with_key(self._read("digests")), ["id", "digest"], "rows")
        roots = self._build("rows", "trees")
        self._number(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest")), ["id"], "groups")
        self._build("groups", "top")
        return self

    def _number(self, items: DataFrame, order: list[str], name: str) -> None:
        """Write items with their number in their tree, `index`, and the tree's number of items, `n`.

        They are sorted over all machines, as one tree may hold nearly all rows. The sorted rows are written before they
        are counted: another sort could part them elsewhere."""
        items.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
            .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{self.folder}/{name}/sorted")
        rows = self._read(f"{name}/sorted").withColumn("part", F.shiftright("at", 33))
        parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
        tree = Window.partitionBy("tree")
        parts = parts.select("tree", "part", F.sum("size").over(tree).alias("n"),
                             (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"))
        rows.join(parts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift") \
            .write.parquet(f"{self.folder}/{name}/numbered")

    def _build(self, items: str, name: str) -> DataFrame:
        """Write the logs of round after round, until each tree has one root; returns the last."""
        rows, left, i = self._read(f"{items}/numbered").select("tree", "index", "n", "digest"), 2, 0
        while left > 1:
            rows.groupBy("tree", F.floor(F.col("index") / RUN).alias("run")).applyInPandas(_build, LOG) \
                .write.parquet(f"{self.folder}/{name}/{i}")
            done = self._read(f"{name}/{i}")
            left, i = done.agg(F.max("n")).first()[0] or 1, i + 1
            rows = done.select("tree", F.col("run").alias("index"), "n", F.col("root").alias("digest"))
        return done

    def root(self) -> str | None:
        """The digest that stands for the whole table."""
        row = self._rounds("top")[-1].first()
        return row.root if row else None

    def _runs(self, name: str, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The first round's runs with the steps from their roots to the top, and its items with theirs.

        `paths` has the steps from the trees' roots on: `tree, run, subroot, path`, where `run` is 0."""
        for log in reversed(self._rounds(name)):
            runs = log.withColumnRenamed("size", "size_").join(paths, ["tree", "run"])
            paths = runs.select("tree", "run", "log", "size_", "top", "subroot", "path").mapInPandas(
                lambda frames: map(_item_paths, frames), f"tree string, run long, subroot string, path {PATH}")
        return runs, paths

    def audit(self, rows: DataFrame, columns: list[str], id_col: str) -> DataFrame:
        """Compare a table as it is now with the manifest, by folding each row's digest with the stored siblings.

        Returns `id, leaf, subroot, root, proof_sha256` (of the row's siblings) for each row in the manifest, with the
        `folded_root` that its present values give, and whether it is `verified`. A row that is missing now has no
        folded root, a row that was added has no leaf, and neither is verified. Rows are found by id. Rows that share
        one are taken in order of their digests, and rows without an id are found by their digest."""
        start = self.spark.createDataFrame([("", 0, None, [])], f"tree string, run long, subroot string, path {PATH}")
        _, top = self._runs("top", start)
        groups = self._read("groups/numbered").select(F.col("index").alias("run"), F.col("id").alias("of"), F.col("digest").alias("subroot"))
        runs, _ = self._runs("trees", top.drop("subroot", "tree").join(groups, "run").select(
            F.col("of").alias("tree"), F.lit(0).cast("long").alias("run"), "subroot", "path"))
        now = _with_key(rows.select(F.col(f"`{id_col}`").alias("id"), row_digest(columns).alias("digest")))
        listed = self._read("rows/numbered").withColumnRenamed("digest", "leaf").join(
            now.select("key", "copy", F.col("id").alias("now_id"), F.col("digest").alias("now")), ["key", "copy"], "full")
        # Added rows are in no run; they are spread over numbers that no run has.
        run = F.coalesce(F.floor(F.col("index") / RUN), -1 - F.pmod(F.xxhash64("key"), F.lit(1 << 16)))
        listed = listed.select(F.coalesce("id", "now_id").alias("id"), F.coalesce("tree", F.lit("")).alias("tree"), run.alias("run"),
                               "index", "leaf", "now")
        found = listed.groupBy("tree", "run").cogroup(runs.groupBy("tree", "run")).applyInPandas(
            _audit, f"id {listed.schema['id'].dataType.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string")
        root = F.when(F.col("leaf").isNotNull(), F.lit(self.root()))
        return found.select("id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
