"""Overlapping offset ranges cut into disjoint pieces.

Runs copy some offsets again and landed files overlap, so a record can lie in many ranges.  A sweep over the ranges of
one partition cuts them where any of them starts or ends.  A record lies in one piece at most, and the piece knows how
many ranges cover it and which of them came first.  Only ranges pass through the sweep, never records.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lakeferry.session import materialize

# Executors need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most rows of a piece index that are sent to every task; larger ones are joined by a shuffle.
BROADCAST_PIECES = 200_000


def sweep(starts: np.ndarray, ends: np.ndarray, order: list) -> Iterator[tuple[int, int, int, set[int]]]:
    """Pieces in order: start, end, the covering range that is first by ``order``, and all that cover it."""
    points = np.unique(np.concatenate((starts, ends))).tolist()
    opening, closing = iter(np.argsort(starts, kind="stable").tolist()), iter(np.argsort(ends, kind="stable").tolist())
    opens, closes = next(opening, None), next(closing, None)
    active: set[int] = set()
    first: list[tuple] = []
    for at, until in zip(points, points[1:]):
        while opens is not None and starts[opens] <= at:
            active.add(opens)
            heapq.heappush(first, (order[opens], opens))
            opens = next(opening, None)
        while closes is not None and ends[closes] <= at:
            active.discard(closes)
            closes = next(closing, None)
        while first and first[0][1] not in active:
            heapq.heappop(first)
        if active:
            yield at, until, first[0][1], active


def cut_ranges(ranges: DataFrame, keys: list[str], order: list[str], keep: list[str], every: bool = False) -> DataFrame:
    """Disjoint pieces of [from_offset, until_offset) ranges for each combination of ``keys``.

    A piece has ``keys``, its own ``from_offset`` and ``until_offset``, ``n_ranges`` that cover it and the columns
    ``keep`` of the first of these by ``order``.  With ``every`` it has the ``keep`` columns of all of them instead, as
    the array ``ranges``.  Empty and inverted ranges cover nothing; ``order`` must not be null."""
    live = ranges.where(F.col("from_offset") < F.col("until_offset"))
    rows = live.select(*keys, F.col("from_offset").alias("_from"), F.col("until_offset").alias("_until"),
                       F.struct(*order).alias("_order"), F.struct(*keep).alias("_kept"))
    kept = rows.schema["_kept"].dataType
    fields = [rows.schema[k] for k in keys] + StructType.fromDDL("from_offset bigint, until_offset bigint, n_ranges bigint").fields
    schema = StructType(fields + [StructField("_kept", ArrayType(kept))])

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        order_of = [tuple(o.values()) if isinstance(o, dict) else tuple(o) for o in group["_order"]]
        kept_of, out = group["_kept"].tolist(), []
        for at, until, first, active in sweep(group["_from"].to_numpy(), group["_until"].to_numpy(), order_of):
            out.append((at, until, len(active), [kept_of[i] for i in (sorted(active) if every else [first])]))
        found = pd.DataFrame(out, columns=["from_offset", "until_offset", "n_ranges", "_kept"])
        for i, key in enumerate(keys):
            found.insert(i, key, group[key].iloc[0])
        return found

    pieces = materialize(rows.groupBy(*keys).applyInPandas(cut, schema))
    if every:
        return pieces.withColumnRenamed("_kept", "ranges")
    return pieces.select(*keys, "from_offset", "until_offset", "n_ranges", F.col("_kept")[0].alias("_first")).select(
        *keys, "from_offset", "until_offset", "n_ranges", "_first.*")


def locate(records: DataFrame, pieces: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Records with the columns of the piece that they lie in.

    With ``how='left'`` those in none come too, with ``how='left_anti'`` only those.

    Pieces are indexed by buckets as wide as an average piece, so the index has at most two rows for each and a record
    meets the few pieces of its bucket only.  The bucket is part of the join's key, which spreads a hot partition."""
    n, width = pieces.agg(F.count(F.lit(1)), F.sum(F.col("until_offset") - F.col("from_offset"))).first()
    size = F.lit(max(1, (width or 0) // max(n, 1)))
    buckets = F.sequence(F.floor(F.col("from_offset") / size), F.floor((F.col("until_offset") - 1) / size))
    index = pieces.select("*", F.explode(buckets).alias("_bucket"))
    index = index.withColumnsRenamed({k: f"_{k}" for k in keys} | {"from_offset": "_from", "until_offset": "_until"})
    if n <= BROADCAST_PIECES // 2:
        index = F.broadcast(index)
    same = [F.col(k) == F.col(f"_{k}") for k in keys] + [F.floor(F.col("offset") / size) == F.col("_bucket")]
    inside = (F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_until"))
    on = inside
    for equal in same:
        on = equal & on
    return records.join(index, on, how).drop(*[f"_{k}" for k in keys], "_bucket", "_from", "_until")
