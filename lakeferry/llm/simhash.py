"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded as counts of set bits per two-bit segment. The Manhattan distance of two such
count vectors never exceeds the number of differing bits, so a range join on a grid of the counts finds
every candidate pair; the lower bound and then the fingerprints themselves are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeferry.llm.graph import components
from lakeferry.llm.rows import ROW, field, packed, unpacked, whole_groups
from lakeferry.session import materialize

LOW_BITS = 0x5555555555555555
#: Fingerprints of one grid cell that are compared with each other in one piece of work.
CELL_BLOCK = 4096


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; zero for a null text or one without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """SimHash over word shingles of a text column, repeats included."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    # Otherwise the join on fingerprints would run it again, to leave out nulls.
    return of.asNondeterministic()(text.cast("binary"))


def bit_counts(x: Column) -> Column:
    """Set bits in each two-bit segment, in unary (00, 01, 11): bit_count of the exclusive or of two such
    numbers is the Manhattan distance of their count vectors."""
    half = F.shiftrightunsigned(x, 1)
    return x.bitwiseOR(half).bitwiseAND(F.lit(LOW_BITS)).bitwiseOR(
        F.shiftleft(x.bitwiseAND(half).bitwiseAND(F.lit(LOW_BITS)), 1))


def grid_masks(max_bits: int) -> list[int]:
    """Masks of the grid's coordinates: of max_bits + 3 blocks of segments, three at least have equal
    counts in any pair within the distance, so each choice of three blocks is one grid."""
    edges = np.linspace(0, 32, max_bits + 4).round().astype(int)
    blocks = [((1 << 2 * int(j)) - 1) ^ ((1 << 2 * int(i)) - 1) for i, j in zip(edges, edges[1:])]
    unsigned = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in unsigned]


def _counts(x: np.ndarray) -> np.ndarray:
    low, half = np.uint64(LOW_BITS), x >> np.uint64(1)
    return ((x | half) & low) | ((x & half & low) << np.uint64(1))


def cell_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a cell within the distance: a spanning forest, not all pairs."""
    left, out = prints, []
    counts = _counts(left)
    while len(left) > 1:
        todo, left, counts = [left[0]], left[1:], counts[1:]
        while todo and len(left):
            x = todo.pop()
            near = np.flatnonzero(np.bitwise_count(counts ^ _counts(x)) <= max_bits)  # lower bound first
            near = near[np.bitwise_count(left[near] ^ x) <= max_bits]
            if len(near):
                out.append((np.full(len(near), x), left[near]))
                todo.extend(left[near])
                left, counts = np.delete(left, near), np.delete(counts, near)
    return out


def _link_pieces(max_bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "piece"):
            prints = frame["fingerprint"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(frame["piece"].to_numpy())) + 1
            links = [x for piece in np.split(prints, cuts) for x in cell_links(np.unique(piece), max_bits)]
            if links:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
                yield pd.DataFrame({"a": a, "b": b})

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links `a, b` that connect all fingerprints at most `max_bits` bits apart.

    `prints` has distinct values in one long column, `fingerprint`. A grid cell with very many
    fingerprints is compared block by block, each pair of blocks in a piece of its own, so no task
    holds more than two blocks of a cell and nothing is left out."""
    counts = bit_counts(F.col("fingerprint"))
    cells = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(grid_masks(max_bits))])).alias("cell"))
    blocks = F.ceil(F.col("n") / CELL_BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    pieces = cells.join(shared, "cell").select(
        "fingerprint", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    pieces = pieces.select(
        "fingerprint", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("piece"))
    return pieces.repartition("piece").sortWithinPartitions("piece").mapInPandas(
        _link_pieces(max_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document: `id_col, fingerprint (long), component_id`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and a group is all that
    links reach; `component_id` is its smallest id. One row comes back per input row, repeated rows and
    null ids included (a group without any id has none). Null, empty and blank texts have fingerprint
    zero and are linked like any other. Copies share a fingerprint and are compared once."""
    prints = materialize(docs.select(F.col(f"`{id_col}`").alias("id"),
                                     fingerprint_column(F.col(f"`{text_col}`"), shingle).alias("fingerprint")))
    return prints.join(_groups(prints, max_bits), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """`fingerprint, root, component_id` for each distinct fingerprint; root names the group."""
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    firsts = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = firsts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return firsts.join(smallest, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group, whole and with its own columns: the one with the
    smallest id. Of rows that repeat that id within the group one stays; in a group without ids, one row."""
    rows = packed(docs).select(ROW, fingerprint_column(field(text_col), shingle).alias("fingerprint"))
    prints = materialize(rows.select(field(id_col).alias("id"), "fingerprint"))
    rows = rows.withColumn("id", field(id_col))
    # Only the first fingerprint, by value, among those that hold the group's smallest id is kept.
    kept = prints.join(_groups(prints, max_bits), "fingerprint").where("id <=> component_id").groupBy("root").agg(
        F.min("fingerprint").alias("fingerprint"), F.first("component_id").alias("id"), F.count("*").alias("n"))
    kept = rows.join(kept, (rows["fingerprint"] == kept["fingerprint"]) & rows["id"].eqNullSafe(kept["id"])).select(
        ROW, "root", "n")
    once, repeated = kept.where("n = 1"), kept.where("n > 1").dropDuplicates(["root"])
    return unpacked(once.unionByName(repeated), {})


def near_duplicate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every row of `documents`, with its fingerprint in hexadecimal."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
