"""Hard negatives for contrastive training: near vectors of another label, by exact integer scores.

Several candidates' components, made non-negative by a bias, stand in separate fields of one wide number. One product
with an anchor's component then serves all of them, and the sum over the components holds each candidate's score in its
own field. Fields are wide enough for the largest sum, so none runs over into the next.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

#: A double holds whole numbers of up to this many bits exactly.
WIDE_BITS = 53
#: Candidates in one number where a single score is wider than that, and Python's own integers are used.
LONG_FIELDS = 4
KEYS = ["dimension", "part", "block"]


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each candidate, exactly. Both are matrices of whole numbers."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    size = anchors.shape[1]
    a_bias, c_bias = (max(0, -int(m.min())) for m in (anchors, candidates))
    width = (size * (int(anchors.max()) + a_bias) * (int(candidates.max()) + c_bias)).bit_length() or 1
    fits = width <= WIDE_BITS
    fields = WIDE_BITS // width if fits else LONG_FIELDS
    a, c = ((m if fits else m.astype(object)) + bias for m, bias in ((anchors, a_bias), (candidates, c_bias)))
    groups = -(-len(c) // fields)
    packed = np.zeros((groups, size), np.int64 if fits else object)
    for i in range(fields):
        some = c[i * groups:(i + 1) * groups]
        packed[:len(some)] += some << width * i
    kind = np.float64 if fits else object
    products = a.astype(kind) @ packed.T.astype(kind)
    if fits:
        products = products.astype(np.int64)
    fields_of = [(products >> width * i) & ((1 << width) - 1) for i in range(fields)]
    biased = np.concatenate(fields_of, axis=1)[:, :len(c)]
    exact = biased - c_bias * a.sum(1)[:, None] - a_bias * c.sum(1)[None, :] + size * a_bias * c_bias
    return exact if fits else np.clip(exact, -2**63, 2**63 - 1).astype(np.int64)


def _sorted(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, with their labels and vectors."""
    order = rows["id"].to_numpy().argsort(kind="stable")
    return rows["id"].to_numpy()[order], rows["label"].to_numpy()[order], np.stack(rows["vector"].to_numpy()[order])


def _first_positives(k: int):
    def run(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(anchors):
            ids, _, vectors = _sorted(candidates)
            for own, found in zip(anchors["id"], scores(np.stack(anchors["vector"].to_numpy()), vectors)):
                best = np.argsort(-found, kind="stable")[:k + 1 + np.count_nonzero(ids == own)]
                out += [(own, ids[i], found[i]) for i in best[ids[best] != own][:k]]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    return run


def _first_negatives(k: int, percents: tuple[int, int]):
    def run(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(anchors):
            ids, labels, vectors = _sorted(candidates)
            found = scores(np.stack(anchors["vector"].to_numpy()), vectors)
            for own, label, positives, row in zip(anchors["id"], anchors["label"], anchors["positives"], found):
                others = np.flatnonzero((labels != label) & (ids != own))
                others = others[np.argsort(-row[others], kind="stable")]
                falling = -row[others]
                for p in positives:
                    low, high = -(-percents[0] * p["score"] // 100), percents[1] * p["score"] // 100
                    at = np.searchsorted(falling, -high)
                    for i in others[at:at + k]:
                        if row[i] < low:
                            break
                        out.append((own, p["id"], p["place"], ids[i], p["score"], row[i]))
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "place", "negative_id", "positive_score", "negative_score"])

    return run


def hard_negatives(vectors: DataFrame, wanted: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", n_positives: int = 5, n_negatives: int = 10, percents: tuple[int, int] = (30, 90),
                   scale: int = 256, part_rows: int = 16384) -> DataFrame:
    """For each vector that `wanted` selects, and each of its best positives, the best negatives in reach.

    Components become whole numbers, `floor(scale * x)`, and a score is an inner product of those. Positives are the
    `n_positives` best other vectors of the anchor's label. Negatives have another label and a score that is from the
    first to the second of `percents` of the positive's. Better scores come first, ties by id.

    Returns `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`. Rows without id, label or
    vector, or with a null or non-finite component, take no part; only vectors of the same dimension are compared. Rows
    that share an id are candidates each, but the id is an anchor once, with the smallest of its labels and vectors.
    A score beyond 64 bits is held at their limit.

    Every anchor meets all candidates, part by part and block by block; a task holds one part and one block of at most
    about `part_rows` rows each, whatever the sizes of the labels."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    usable = vectors.withColumn("_wanted", wanted).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
        vector.alias("vector"), "_wanted").where(
        "id is not null and label is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))).withColumn(
        "dimension", F.size("vector"))
    n, n_anchors = usable.agg(F.count("*"), F.count_if("_wanted")).first()
    parts, blocks = (max(1, -(-rows // part_rows)) for rows in (n, n_anchors))

    def one(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    def met(anchors: DataFrame, keys: list[str], search, schema: str) -> DataFrame:
        sides = (usable.withColumn("part", one(parts)).withColumn("block", every(blocks)),
                 anchors.withColumn("block", one(blocks)).withColumn("part", every(parts)))
        return sides[0].groupBy(keys).cogroup(sides[1].groupBy(keys)).applyInPandas(search, schema)

    def best(rows: DataFrame, of: list[str], score: str, other: str, k: int, rank: str) -> DataFrame:
        order = Window.partitionBy(of).orderBy(F.desc(score), other)
        return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)

    anchors = usable.where("_wanted").groupBy("id").agg(F.min(F.struct("label", "vector", "dimension")).alias("a")).select("id", "a.*")
    positives = best(met(anchors, [*KEYS, "label"], _first_positives(n_positives), "anchor_id long, positive_id long, positive_score long"),
                     ["anchor_id"], "positive_score", "positive_id", n_positives, "place")
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"), "place")).alias("positives"))
    # New names for the columns, as Spark can't tell the two sides apart otherwise.
    anchors = anchors.join(positives, "id").select(*[F.col(c).alias(c) for c in (*anchors.columns, "positives")])
    found = met(anchors, KEYS, _first_negatives(n_negatives, percents),
                "anchor_id long, positive_id long, place int, negative_id long, positive_score long, negative_score long")
    return best(found, ["anchor_id", "place"], "negative_score", "negative_id", n_negatives, "rank").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
