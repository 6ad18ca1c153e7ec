"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the vectors.

One more coordinate gives all vectors the same length, after which the largest inner product is the smallest
Euclidean distance and the triangle inequality can rule out parts of a tree. A factor above one rules out more
than the inequality proves, which is faster and may miss neighbours; at one the search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

LEAF = 64


@dataclass
class Node:
    """Points of a subtree: a leaf holds them, else a vantage point and two halves with their distances from it."""
    points: np.ndarray
    vantage: np.ndarray | None = None
    near: Node | None = None
    far: Node | None = None
    bounds: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)


def build_tree(vectors: np.ndarray, points: np.ndarray) -> Node:
    if len(points) <= LEAF:
        return Node(points)
    # The point farthest from some point lies at the rim, where distances differ most.
    start = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
    vantage = vectors[points[start.argmax()]]
    distance = np.linalg.norm(vectors[points] - vantage, axis=1)
    order = distance.argsort(kind="stable")
    half, distance = len(order) // 2, distance[order]
    return Node(points, vantage, build_tree(vectors, points[order[:half]]), build_tree(vectors, points[order[half:]]),
                (distance[0], distance[half - 1], distance[half], distance[-1]))


class TreeSearch:
    """The k nearest different vectors of one shard for a block of queries; of equally near ones the first count."""

    def __init__(self, vectors: np.ndarray, longest: float, queries: np.ndarray, k: int, factor: float):
        extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.vectors, self.queries = np.column_stack((vectors, extra)), np.column_stack((queries, np.zeros(len(queries))))
        self.lengths = (queries**2).sum(1)
        self.size = self.lengths + longest**2
        self.k, self.factor = min(k, len(vectors)), factor
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.found = np.full((len(queries), self.k), -1)
        tree, every = build_tree(self.vectors, np.arange(len(vectors))), np.arange(len(queries))
        self.seen: dict[int, np.ndarray] = {}
        self.descend(tree, every)
        self.visit(tree, every)

    def reach(self, of: np.ndarray) -> np.ndarray:
        """Distance of the k-th nearest vector found so far."""
        return np.sqrt(np.maximum(self.size[of] - 2 * self.scores[of, -1], 0))

    def look(self, node: Node, of: np.ndarray) -> None:
        scores = self.queries[of] @ self.vectors[node.points].T
        better = (scores >= self.scores[of, -1:]).any(1)
        of, scores = of[better], np.hstack((self.scores[of[better]], scores[better]))
        found = np.hstack((self.found[of], np.broadcast_to(node.points, (len(of), len(node.points)))))
        best = np.argsort(-scores, axis=1, kind="stable")
        last = np.take_along_axis(scores, best[:, self.k - 1:self.k + 1], 1)
        tied = last[:, 0] == last[:, 1]  # the last one kept and the first one dropped
        best[tied] = np.lexsort((found[tied], -scores[tied]), axis=1)
        best = best[:, :self.k]
        self.scores[of], self.found[of] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)

    def distances(self, node: Node, of: np.ndarray) -> np.ndarray:
        squares = self.lengths[of] + (node.vantage**2).sum() - 2 * self.queries[of] @ node.vantage
        return np.sqrt(np.maximum(squares, 0))

    def descend(self, node: Node, of: np.ndarray) -> None:
        """First down to the leaf that a query itself would be in, for a short reach from the start."""
        if not len(of):
            return
        if node.vantage is None:
            self.look(node, of)
            self.seen[id(node)] = of
            return
        inside = self.distances(node, of) <= (node.bounds[1] + node.bounds[2]) / 2
        self.descend(node.near, of[inside])
        self.descend(node.far, of[~inside])

    def visit(self, node: Node, of: np.ndarray) -> None:
        """Then through all parts that the triangle inequality, times the factor, doesn't rule out."""
        if not len(of):
            return
        if node.vantage is None:
            self.look(node, np.setdiff1d(of, self.seen.get(id(node), of[:0]), assume_unique=True))
            return
        distance = self.distances(node, of)
        for child, low, high in ((node.near, *node.bounds[:2]), (node.far, *node.bounds[2:])):
            gap = np.maximum(distance - high, low - distance)
            self.visit(child, of[gap * self.factor <= self.reach(of) + 1e-9])


def _search(k: int, factor: float, longest: float):
    def run(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if shard.empty or asked.empty:
            return none
        # Equal vectors are one point of the tree; of their ids only the k + 1 smallest can matter.
        ids, queries = shard["id"].to_numpy(), np.stack(asked["vector"].to_numpy())
        order = ids.argsort(kind="stable")
        ids, vectors = ids[order], np.stack(shard["vector"].to_numpy())[order]
        different, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        by_id = first.argsort()  # the points are numbered by their smallest ids
        different, group = different[by_id], by_id.argsort()[group]
        members = np.split(ids[group.argsort(kind="stable")], np.cumsum(np.bincount(group))[:-1])
        search = TreeSearch(different, longest, queries, k + 1, factor)
        out = []
        for query, at, own in zip(queries, search.found, asked["id"].to_numpy()):
            at = at[at >= 0]
            scores = (different[at] * query).sum(1)  # summed alike wherever a copy lies
            copies = [members[i][:k + 1] for i in at]
            found = pd.DataFrame({"query_id": own, "vec_id": np.concatenate(copies),
                                  "score": np.repeat(scores, [len(c) for c in copies])})
            found = found[found["vec_id"] != own]
            out.append(found.iloc[np.lexsort((found["vec_id"], -found["score"]))[:k]])
        return pd.concat(out, ignore_index=True)

    return run


def nearest(vectors: DataFrame, wanted: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            factor: float = 1.0, shard_rows: int = 16384) -> DataFrame:
    """The k vectors with the largest inner product for each vector that `wanted` selects, by row.

    Returns `query_id, rank, vec_id, score`, nearest first and ties by id. All vectors are candidates, except
    that an id is never its own neighbour; fewer come back if there are fewer. Null and zero vectors and those
    with a null or non-finite component take no part, and only vectors of the same dimension are compared. An id
    that repeats is asked once, for the smallest of its vectors. Queries meet shards block by block: a task holds
    one shard and one block of queries of at most about the same size."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    usable = vectors.withColumn("_wanted", wanted).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), "_wanted").where(
        "id is not null and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, n_queries, longest = usable.agg(F.count("*"), F.count_if("_wanted"), F.max(F.sqrt(length))).first()
    shards, blocks = (max(1, -(-rows // shard_rows)) for rows in (n, n_queries))

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(of))

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)).cast("array<bigint>"))

    queries = usable.where("_wanted").groupBy("id").agg(F.min("vector").alias("vector"))
    keys = ["dimension", "shard", "block"]
    sides = [rows.withColumn("dimension", F.size("vector")) for rows in (
        usable.select("id", "vector", part(shards).alias("shard"), every(blocks).alias("block")),
        queries.select("id", "vector", every(shards).alias("shard"), part(blocks).alias("block")))]
    found = sides[0].groupBy(keys).cogroup(sides[1].groupBy(keys)).applyInPandas(
        _search(k, factor, longest or 0.0), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0, factor=1.25)
