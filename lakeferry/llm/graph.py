"""Connected components of very large, sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeferry.session import materialize


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    The smallest neighbour is a combinable aggregate joined back to the edges, so a node with very
    many neighbours is neither gathered in one group nor bound to one task (adaptive skew join)."""
    if larger_only:  # every neighbour above the node moves to the node's smallest neighbour
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        moved = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:  # the node and its neighbours below it move to the smallest of them
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map every node of an undirected graph to the smallest node it can reach.

    `edges` has two long columns; nodes are their values. Returns `node, root` for every node other
    than the roots themselves. Alternates two star contractions until the edges no longer change,
    which takes a number of passes logarithmic in the graph's size; each pass is written to the
    shared checkpoint folder, so a lost executor costs one pass at most. Self-loops, repeated edges
    and an empty table are fine."""
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    now, before = materialize(now), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = materialize(_stars(_stars(now, True), False))
