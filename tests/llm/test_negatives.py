"""Hard negatives against plain sums over all pairs, on small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, part int, positives string"


@pytest.mark.parametrize("low, high, size", [(-300, 300, 64), (0, 5, 3), (-5, 0, 4), (7, 8, 1), (-2**20, 2**20, 64), (-2**31, 2**31, 9)])
def test_packed_products_are_exact(low, high, size):
    rng = np.random.default_rng(1)
    a, c = rng.integers(low, high, (5, size)), rng.integers(low, high, (37, size))
    want = [[min(max(sum(int(x) * int(y) for x, y in zip(p, q)), -2**63), 2**63 - 1) for q in c] for p in a]
    assert negatives.scores(a, c).tolist() == want


def plain(rows, anchors):
    rows = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
                  if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v))
    out = []
    for i, label, vector in rows:
        if not anchors(i):
            continue
        near = sorted((-sum(x * y for x, y in zip(vector, w)), j, other) for j, other, w in rows if j != i and len(w) == len(vector))
        for score, p, _ in [n for n in near if n[2] == label][:5]:
            fit = [(j, -s) for s, j, other in near if other != label and -30 * score <= -100 * s <= -90 * score]
            out += [(i, p, rank, j, -score, s) for rank, (j, s) in enumerate(fit[:10], 1)]
    return sorted(out)


def test_negatives_in_reach_of_each_positive(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 4, (400, 6)) / 4.0 + (rng.random((400, 6)) < 0.1) * rng.normal(size=(400, 6))  # many ties
    labels = np.where(rng.random(400) < 0.4, 0, rng.integers(0, 9, 400))
    rows = [(i, v.tolist(), int(k), 0, "p") for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [], [1.0, 2.0], [0.5, 2.0]]
    rows += [(500 + i * 20, v, 1, None, None) for i, v in enumerate(odd)] + [(900, [1.0] * 6, None, None, None), (None, [1.0] * 6, 1, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for part_rows in (90, 16384):
        got = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, part_rows=part_rows).collect()
        assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 20 == 0) and len(got) > 500
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_are_candidates_each(spark):
    rows = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (3, [0.5], 1), (1, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = negatives.hard_negatives(table, F.col("vec_id") == 1).collect()
    assert [tuple(r)[:4] for r in sorted(got)] == [(1, 2, 1, 3), (1, 2, 2, 3)]
