"""Removal of benchmark items from training text.

The items' words form a generalised suffix automaton. Every document's words are streamed through it, which
gives the longest run of item words ending at each place; runs of a window or more mark the words as leaked.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field as attribute

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeferry.llm.credentials import content
from lakeferry.llm.rows import WORD_BYTES, field, packed, unpacked, words_of
from lakeferry.session import shared_dir

#: Bytes of item text, about, that one automaton holds; more items take several automata, one after the other.
AUTOMATON_BYTES = 1_000_000
MATCH = "struct<n_words:bigint, longest:bigint, spans:array<struct<first:bigint,until:bigint>>, items:array<string>>"


@dataclass
class ItemAutomaton:
    """Suffix automaton of all items: a state per class of word runs that end at the same places."""
    window: int
    step: list[dict[int, int]] = attribute(default_factory=lambda: [{}])
    link: list[int] = attribute(default_factory=lambda: [-1])
    length: list[int] = attribute(default_factory=lambda: [0])
    vocabulary: dict[bytes, int] = attribute(default_factory=dict)
    shortest: int = 0

    def state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.link) - 1

    def split(self, p: int, word: int) -> int:
        """The state for the run of p and one word; parted from longer runs where they shared a state."""
        q = self.step[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        part = self.state(self.length[p] + 1, self.link[q], dict(self.step[q]))
        self.link[q] = part
        while p >= 0 and self.step[p].get(word) == q:
            self.step[p][word] = part
            p = self.link[p]
        return part

    def extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self.split(last, word)
        new, p = self.state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.step[p]:
            self.step[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self.split(p, word)
        return new

    def add_items(self, items: list[tuple[str | None, bytes]]) -> None:
        texts = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)])
                 for name, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self.extend(last, word)
        self.shortest = min([self.window, *(len(words) for _, words in texts if words)])
        # The state that stands for the last `window` words of longer runs, and the items at each such state.
        self.ending = [0] * len(self.link)
        self.owners: dict[int, set] = {}
        self.whole: dict[int, list] = {}  # items shorter than a window: their length and name, by state
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ending[s] = self.ending[self.link[s]] if self.length[self.link[s]] >= self.window else s
        for name, words in texts:
            s = 0
            for i, word in enumerate(words):
                s = self.step[s][word]
                if i + 1 >= self.window:
                    self.owners.setdefault(self.ending[s], set()).add(name)
            if 0 < len(words) < self.window:
                self.whole.setdefault(s, []).append((len(words), name))
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if self.link[s] in self.whole:
                self.whole[s] = self.whole.get(s, []) + self.whole[self.link[s]]

    def match(self, words: list[bytes]) -> tuple[int, list[tuple[int, int]], set]:
        """Longest leaked run of one item's words, spans of leaked words and the items with a leaked window."""
        spans: list[list[int]] = []
        longest, items, get = 0, set(), self.vocabulary.get
        known = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known >= 0, [False])).astype(np.int8)))
        runs = edges.reshape(-1, 2)
        for first, until in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            s = size = 0
            for i, word in enumerate(known[first:until].tolist(), first):
                while s and word not in self.step[s]:
                    s = self.link[s]
                    size = self.length[s]
                s, size = (self.step[s][word], size + 1) if word in self.step[s] else (0, 0)
                hit = 0
                if size >= self.window:
                    hit = self.window
                    items |= self.owners[self.ending[s]]
                for n, name in self.whole.get(s, ()):
                    if n <= size:
                        hit = max(hit, n)
                        items.add(name)
                if hit:
                    longest = max(longest, size if size >= self.window else hit)
                    at = i + 1 - hit
                    while spans and spans[-1][1] >= at:
                        at = min(at, spans.pop()[0])
                    spans.append([at, i + 1])
        return longest, spans, items - {None}


def _matcher(items: list[tuple[str | None, bytes]], window: int, cut: bool = False):
    """Finds an item group's leaks in texts; with `cut` the match also has the text without them, `clean`, if there are any."""
    made: list[ItemAutomaton] = []

    @F.pandas_udf(MATCH[:-1] + ", clean:string>" if cut else MATCH)
    def match(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(ItemAutomaton(window))
            made[0].add_items(items)
        rows = []
        for text in texts:
            words = words_of(text)
            longest, spans, names = made[0].match(words)
            rows.append((len(words), longest, [{"first": a, "until": b} for a, b in spans], sorted(names),
                         _without(text, [tuple(s) for s in spans]) if cut and spans else None))
        return pd.DataFrame(rows, columns=["n_words", "longest", "spans", "items", "clean"]).iloc[:, :5 if cut else 4]

    return match.asNondeterministic()  # or filters on the result would run it twice


def _collected(items: DataFrame) -> list[tuple[str | None, bytes]]:
    return [(r.id, bytes(r.text)) for r in items.select("id", "text").collect()]


def leaked_spans(rows: DataFrame, text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = 10, cut: bool = False) -> DataFrame:
    """The rows with the leaks of benchmark items in a text of theirs, `match`: a struct of `n_words`, `longest` (the
    longest leaked run of words that one item has), `spans` (of leaked words, by word number) and `items` (their ids).

    A word is leaked if it lies in `window` consecutive words that an item has as well, or in an item of
    fewer words that occurs whole. Items without words match nothing; those without an id are found but
    not named. A null text has no words. With `cut`, `match` also has `clean`: the text without its leaks, null if it
    has none.

    Items that are too many for one automaton are taken in groups, one after the other: each is matched with all
    texts by a job of its own, so neither the driver nor a task ever holds more than one group."""
    items = items.select(F.col(f"`{id_col}`").cast("string").alias("id"),
                         F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b"")).alias("text")).distinct()
    n = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_BYTES) or 1
    if n == 1:
        return rows.withColumn("match", _matcher(_collected(items), window, cut)(text.cast("binary")))
    spark = rows.sparkSession
    folder = f"{shared_dir(spark)}/leaks/{uuid.uuid4().hex}"
    items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(n))).repartition("part") \
        .write.partitionBy("part").parquet(f"{folder}/items")
    texts = rows.select(content(text).alias("_blob"), text.cast("binary").alias("text"))
    for i in range(n):
        match = _matcher(_collected(spark.read.parquet(f"{folder}/items").where(F.col("part") == i)), window)
        found = texts.select("_blob", match("text").alias("match")).select("_blob", "match.*")
        # The first group notes every text, for its number of words.
        (found.where("longest > 0") if i else found).write.parquet(f"{folder}/found/part={i}")
    merged = spark.read.parquet(f"{folder}/found").groupBy("_blob").agg(
        F.max("n_words").alias("n_words"), F.max("longest").alias("longest"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    merged = merged.select("_blob", F.struct("n_words", "longest", "spans", "items").alias("match"))
    found = rows.withColumn("_blob", content(text)).join(merged, "_blob").drop("_blob")
    leaked = F.when(F.size("match.spans") > 0, text.cast("binary"))  # others aren't sent to Python again
    return found.withColumn("match", F.col("match").withField("clean", F.pandas_udf(_cut, "string")(leaked, F.col("match.spans")))) if cut else found


def leaked_words(match: Column) -> Column:
    """How many words lie in some span."""
    places = F.flatten(F.transform(match["spans"], lambda s: F.sequence(s["first"], s["until"] - 1)))
    return F.size(F.array_distinct(places)).cast("long")


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """A text without the words in the spans, and without what stands between those words.

    Spans that touch are one, whichever items they came from."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    keep, at, last = [], 0, -1
    for first, until in sorted(spans):
        if first > last:
            keep.append(text[at:words[first][0]])
        last = max(last, until)
        at = words[last - 1][1]
    return b"".join([*keep, text[at:]]).decode()


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else _without(t, [(x["first"], x["until"]) for x in s]) for t, s in zip(texts, spans)], dtype=object)


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10,
                  max_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark text: leaked spans are cut out, and a document of which more than
    `max_coverage` of the words is leaked goes altogether. Others come back unchanged, with all columns."""
    rows = leaked_spans(packed(docs), field(text_col), items, window=window, cut=True)
    rows = rows.withColumn("n_hit", leaked_words(F.col("match")))
    rows = rows.where(F.col("n_hit") <= max_coverage * F.col("match.n_words"))
    return unpacked(rows, {text_col: F.coalesce("match.clean", field(text_col))}).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def leaked_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which benchmark items leaked into each document, and how many of its words they cover."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    match = leaked_spans(docs, F.col("text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    found = match.select("doc_id", "match").withColumn("n_hit", leaked_words(F.col("match")))
    return found.select(
        "doc_id", "match.n_words", "n_hit", F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("match.items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.col("match.longest").alias("longest_run"))
