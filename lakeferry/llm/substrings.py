"""Removal of long byte strings that occur more than once in a collection of texts.

Strings of 200 bytes are compared by fingerprints. Each such window has an anchor that its content determines, so
equal windows have equal anchors, and neighbouring windows share theirs. Spark groups equal fingerprints in three
rounds: of the 64 bytes at each anchor, then of the 189 bytes that up to 12 neighbouring windows share, then of single
windows. What is unique drops out, and only the rest is taken apart further. Within a task, fingerprints of long
strings are made by doubling: that of 2n bytes from those of their two halves.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeferry.llm.rows import ROW, field, packed, unpacked
from lakeferry.session import shared_dir

WINDOW = 200
#: Bytes after an anchor that its first name covers, and the places in a window where its anchor may be.
FIRST = 64
REACH = WINDOW - FIRST + 1
#: Windows that the later rounds take together, and bytes of a text that are in memory with their names at once.
ROUNDS = (12, 1)
CHUNK = 1 << 20
RANGE = "core long, block long, key long, place long"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


class Names:
    """Names of the byte strings of 1, 2, 4 ... 128 bytes that start at each place of a text."""

    def __init__(self, text: bytes):
        name = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.of, size = {}, 1
        while size < 128:
            name, size = _mix(name[:-size], name[size:]), 2 * size
            if size in (8, FIRST, 128):
                self.of[size] = name

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Names of longer strings, of 128 to 384 bytes, by three that cover them."""
        name = self.of[128]
        middle = np.minimum(start + 128, end - 128)
        return _mix(_mix(_mix(name[start], name[middle]), name[end - 128]), (end - start).astype(np.uint64))


def _place(anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """An anchor, and the first and last window that count here, as one number."""
    return anchor << 16 | (anchor - low) << 8 | (anchor - high)


def _windows(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    anchor = place >> 16
    return anchor, anchor - (place >> 8 & 255), anchor - (place & 255)


def anchored_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: the leftmost least name of 8 bytes in the window's reach.

    Gives the name after the anchor (`core`, part of every window of the run), the name of all bytes of the run
    (`block`) and its place."""
    names = Names(text)
    n = len(text) - WINDOW + 1
    least = (names.of[8] >> np.uint64(32) << np.uint64(32)) | np.arange(len(names.of[8]), dtype=np.uint64)
    size = 1
    while size < 128:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:len(least) - (REACH - size)], least[REACH - size:])[:n]
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.diff(anchor, prepend=-1))
    high = np.append(low[1:], n) - 1
    anchor = anchor[low]
    place = _place(anchor, low, high)
    block = _mix(names.between(low, high + WINDOW), (place & 0xFFFF).astype(np.uint64))
    return names.of[FIRST][anchor], block, place


def narrower_ranges(text: bytes, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for parts of ranges: windows whose distances to their anchor lie in one interval of `width`."""
    names = Names(text)
    anchor, low, high = (np.repeat(x, REACH // width + 1) for x in _windows(places))
    near = np.tile(np.arange(REACH // width + 1) * width, len(places))  # least distance of each interval
    first, last = np.maximum(low, anchor - near - width + 1), np.minimum(high, anchor - near)
    some = first <= last
    anchor, near, first, last = anchor[some], near[some], first[some], last[some]
    core = _mix(names.between(anchor - near, anchor - near - width + 1 + WINDOW), near.astype(np.uint64))
    place = _place(anchor, first, last)
    return core, _mix(names.between(first, last + WINDOW), (place & 0xFFFF).astype(np.uint64)), place


def _ranges(width: int | None):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[int] = Counter()
        for frame in frames:
            out, size = [], 0
            for row in frame.itertuples(index=False):
                seen[row.key] += 1
                if seen[row.key] > 2 or len(row.text) < WINDOW:  # two copies show that all of it is repeated
                    continue
                places = None if width is None else np.sort(row.places)
                for at in range(0, len(row.text) - WINDOW + 1, CHUNK):
                    if places is None:
                        found = anchored_ranges(row.text[at:at + CHUNK + WINDOW - 1])
                    else:
                        here = places[slice(*np.searchsorted(places, [at << 16, at + CHUNK << 16]))]
                        if not len(here):
                            continue
                        start = max(0, at - 256)  # windows start before their anchor
                        found = narrower_ranges(row.text[start:at + CHUNK + 512], here - (start << 16), width)
                        at = start
                    core, block, place = found
                    out.append((core, block, np.full(len(core), row.key), place + (at << 16)))
                    size += len(core)
                if size > 200_000:
                    yield _frame(out)
                    out, size = [], 0
            if out:
                yield _frame(out)

    return run


def _frame(parts: list[tuple]) -> pd.DataFrame:
    core, block, key, place = (np.concatenate(x) for x in zip(*parts))
    return pd.DataFrame({"core": core.view(np.int64), "block": block.view(np.int64), "key": key, "place": place})


def _repeated(ranges: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Ranges of which every window is repeated, and those of which some may be.

    Ranges with a unique core are neither. If all ranges with a core are equal, so are their windows. Otherwise
    ranges that occur once go on, and with them one of each that occurs more often, for comparison. Both counts are
    combinable and joined back, so a core that very many texts share is not gathered in one task."""
    cores = ranges.groupBy("core").agg(F.count("*").alias("n_core"), F.min("block").alias("least"),
                                       F.max("block").alias("most")).where("n_core > 1")
    rows = ranges.join(cores, "core")
    mixed = rows.where("least <> most").select("core", "block", "key", "place")
    blocks = mixed.groupBy("core", "block").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("first"))
    whole = rows.where("least = most").select("key", "place", F.lit(True).alias("whole"), F.lit(False).alias("open"))
    mixed = mixed.join(blocks, ["core", "block"]).select(
        "key", "place", (F.col("n") > 1).alias("whole"), (F.struct("key", "place") == F.col("first")).alias("open"))
    whole.unionByName(mixed).where("whole or open").write.parquet(folder)
    found = ranges.sparkSession.read.parquet(folder)
    return found.where("whole").select("key", "place"), found.where("open").select("key", "place")


def _by_text(places: DataFrame) -> DataFrame:
    """All places of each text; as many as the text is long at most."""
    return places.groupBy("key").agg(F.collect_set("place").alias("places"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Places of all windows of 200 bytes that also start anywhere else, by text: `key, places`.

    `texts` has the columns `key` (a hash of the text) and `text` (binary). Each round is written to the shared
    folder, so a lost executor costs a part of one round."""
    folder = f"{shared_dir(texts.sparkSession)}/substrings/{uuid.uuid4().hex}"
    long = texts.where(F.length("text") >= WINDOW)
    whole, open_ = _repeated(long.mapInPandas(_ranges(None), RANGE), f"{folder}/anchors")
    for width in ROUNDS:
        rows = long.join(_by_text(open_), "key")
        more, open_ = _repeated(rows.mapInPandas(_ranges(width), RANGE), f"{folder}/width={width}")
        whole = whole.unionByName(more)
    return _by_text(whole)


def removed_spans(places: np.ndarray | None) -> list[tuple[int, int]]:
    """Bytes that the windows at some places cover, as runs that don't touch."""
    if places is None or not len(places):
        return []
    _, low, high = _windows(np.asarray(places))
    order = low.argsort(kind="stable")
    low, end = low[order], np.maximum.accumulate(high[order] + WINDOW)
    new = np.concatenate(([True], low[1:] > end[:-1]))
    return list(zip(low[new].tolist(), end[np.append(new[1:], True)].tolist()))


def _cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for text, at in zip(texts, places):
        spans = removed_spans(at)
        starts, ends = [0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]
        rows.append((b"".join(text[a:b] for a, b in zip(starts, ends)), sum(b - a for a, b in spans), len(spans)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows, without the bytes that lie in a string of 200 bytes which also starts elsewhere.

    Every occurrence goes, the first too, and strings are judged on the texts as given. Adds `kept` (binary; it may
    end within a character), `n_removed` and `n_spans`. Null texts are empty; repeated rows are copies like any
    other. Texts are told apart by 64-bit hashes, as are strings."""
    text = F.coalesce(field(text_col).cast("binary"), F.lit(b""))
    rows = packed(docs).select(ROW, F.xxhash64(text).alias("key"), text.alias("text"))
    found = repeated_windows(docs.select(F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b"")).alias("text")).select(
        F.xxhash64("text").alias("key"), "text"))
    cut = rows.join(found, "key", "left").select(ROW, F.pandas_udf(_cut, "struct<kept:binary, n_removed:bigint, n_spans:bigint>")("text", "places").alias("cut"))
    return unpacked(cut, {c: F.col(f"cut.{c}") for c in ("kept", "n_removed", "n_spans")})


def repeated_substrings_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a checksum of what is left of it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
