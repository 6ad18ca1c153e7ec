"""Licence notices against a plain search for each phrase, and expressions among prose; the texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import licenses as L

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    at = lambda phrase: [i for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    places = sorted(i for phrase in L.COMMON_PHRASES for i in at(phrase))
    common = {label for phrase, label in L.COMMON_PHRASES.items() if at(phrase)}
    return len(words), places, sorted(common), sorted(common | {label for phrase, label in L.OTHER_PHRASES.items() if at(phrase)})


def test_notices_equal_a_search_for_each_phrase(spark):
    rng = random.Random(3)
    pieces = [*L.COMMON_PHRASES, *L.OTHER_PHRASES, "cc", "by", "CC-BY", "General\nPublic", "license", "Ébène", "K", "all rights", "x1", "mit"]
    texts = [rng.choice((" ", "-", ", ")).join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(200)]
    texts += [None, "", "ccby", "cc by " * 20_000, "\x00cc\x7fby", texts[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for r in table.select("n", L.licenses(F.col("text")).alias("f")).collect():
        assert (r.f.n_words, r.f.places, r.f.common, r.f.labels) == expected(texts[r.n]), texts[r.n]
    assert table.limit(0).select(L.licenses(F.col("text"))).count() == 0


@pytest.mark.parametrize("expression, names", [
    ("is a tag", None), ("<see below>", None), ("MIT and so on", ["mit"]), ("MIT.", ["mit"]), ("GPL-2.0+ */", ["gpl-2.0+"]), ("(MIT and so on)", None),
    ("BSD-3-Clause OR LicenseRef-Own AND Zlib", ["bsd-3-clause", "licenseref-own", "zlib"]), ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4.0"]),
    ("LGPL-2.1-or-later WITH GCC-exception-3.1", ["lgpl-2.1-or-later"]), ("", None), ("OR MIT", None), ("MIT OR", None), ("Python-2.0.1", ["python-2.0.1"]),
])
def test_expressions_end_where_prose_begins(expression, names):
    found = L.evaluate(expression)
    assert (found and found[0]) == names
