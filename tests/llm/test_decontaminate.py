"""Leaked benchmark words against plain comparison of word lists, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("group_bytes", [1_000_000, 400])
def test_hits_are_those_of_plain_windows(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", group_bytes)
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choices(["a", "B", "c7", "é"], k=n))
    items = [(i, some(rng.randrange(1, 30))) for i in range(60)] + [(60, None), (61, ""), (62, "?!"), (3, "a b c7 zz")]
    texts = [some(rng.randrange(1, 60)) for _ in range(150)] + [None, "", " .", items[0][1], "x, " + items[5][1] + "; y"]
    got = decontaminate.leaked_spans(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("text"),
        spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.match.n_words, r.n, sorted(r.match["items"]), r.match.longest)
           for r in got.withColumn("n", decontaminate.leaked_words(F.col("match"))).collect()}
    for i, text in enumerate(texts):
        doc, hit, found, longest = words(text), set(), set(), 0
        for name, item in items:
            item = words(item)
            for at in range(len(doc)):
                for j in range(len(item)):
                    run = next((k for k, (x, y) in enumerate(zip(doc[at:], item[j:])) if x != y), min(len(doc) - at, len(item) - j))
                    if run >= min(10, len(item)):
                        hit.update(range(at, at + run))
                        found.add(str(name))
                        longest = max(longest, run)
        assert got[i] == (len(doc), len(hit), sorted(found), longest)


def test_texts_do_not_depend_on_how_items_are_grouped(spark, monkeypatch):
    items = [" ".join(f"{c}{i}" for i in range(12)) for c in "pqrs"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    filler = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"{filler}: {items[0]}, {items[1]}; {items[2]}. The {items[3]}! End."), (2, filler)], "doc_id long, text string")
    for group_bytes in (1_000_000, 30):
        monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", group_bytes)
        clean = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, table).collect()}
        assert clean == {1: f"{filler}: . The ! End.", 2: filler}
