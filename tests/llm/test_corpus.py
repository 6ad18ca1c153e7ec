"""Corpus operators against brute force on small rows made up for the test, odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import (archives, credentials, decontaminate, html_text, languages, licenses, neighbours, packing,
                           simhash, substrings)

DOCS = "doc_id long, text string, _row string, fingerprint string"
RNG = random.Random(5)


def words(n, vocabulary=400):
    return " ".join(f"w{RNG.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    copy, passage = words(80), words(60)
    near = copy.split()
    near[-1] = "end"
    texts = [copy, copy, " ".join(near), words(30) + " " + passage + " " + words(20), passage + " " + words(40),
             None, "", " \n", "é ñ", "x", "ab" * 400, words(3000)]
    return [(i, t, "r", "f") for i, t in enumerate(texts)] + [(0, copy, "r", "f"), (None, copy, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, none, rows):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {t: simhash.fingerprint(t.encode() if t else None, 3) for _, t, *_ in rows}
    different = sorted(set(prints.values()))
    group = {p: p for p in different}
    for _ in different:  # labels spread along links
        for a in different:
            group[a] = min(group[b] for b in different if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    first = {g: min(i for i, t, *_ in rows if i is not None and group[prints[t]] == g) for g in group.values()}
    assert sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id) for r in got) == sorted(
        (i is None, i or 0, prints[t], first[group[prints[t]]]) for i, t, *_ in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))
    assert simhash.drop_near_duplicates(none).count() == 0


def test_cell_blocks_lose_no_link():
    prints = np.unique(np.array([7 ^ 1 << a ^ 1 << b for a in range(12) for b in range(12)], np.uint64))
    links = simhash.cell_links(prints, 3)
    assert len({int(x) for a, b in links for x in (*a, *b)}) == len(prints) == sum(len(b) for _, b in links) + 1


def test_repeated_substrings(docs, none, rows, monkeypatch):
    texts = [(t or "").encode() for _, t, *_ in rows]
    counts = {}
    for t in texts:
        for i in range(len(t) - 199):
            counts[t[i:i + 200]] = counts.get(t[i:i + 200], 0) + 1
    want = []
    for t in texts:
        gone = {j for i in range(len(t) - 199) if counts[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        want.append((bytes(b for i, b in enumerate(t) if i not in gone), len(gone)))
    for chunk in (1 << 20, 1000):  # long texts are read in parts
        monkeypatch.setattr(substrings, "CHUNK", chunk)
        got = substrings.remove_repeats(docs).collect()
        assert sorted((bytes(r.kept), r.n_removed) for r in got) == sorted(want)
    assert substrings.remove_repeats(none).count() == 0


@pytest.mark.parametrize("group_bytes", [1_000_000, 60])
def test_leaked_items(spark, docs, none, rows, monkeypatch, group_bytes):
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", group_bytes)
    long = rows[3][1].split()
    items = [("a", " ".join(long[20:45])), ("b", "X"), ("c", None), ("d", "never seen"), (None, " ".join(long[40:52]))]
    table = spark.createDataFrame(items, "item_id string, text string")
    match = decontaminate.leaked_spans(docs, F.col("text"), table).select("doc_id", F.col("match").alias("m"))
    got = match.withColumn("n", decontaminate.leaked_words(F.col("m"))).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: (r.n, r.m["items"]) for r in got if r.n}
    assert found[3] == (32, ["a"]) and found[9] == (1, ["b"])
    kept = decontaminate.decontaminate(docs, table)
    # Several groups of items never meet in one job.
    assert ("match(" in kept._jdf.queryExecution().optimizedPlan().toString()) == (group_bytes > 60)
    clean = {r.doc_id: r.text for r in kept.collect()}
    assert 9 not in clean and clean[3].split() == long[:20] + long[52:] and clean[5] is None and clean[11] == rows[11][1]
    assert decontaminate.decontaminate(none, table).count() == 0
    assert decontaminate.decontaminate(docs, table.limit(0)).count() == len(rows)


def test_secrets_are_found_once_and_redacted(spark, none):
    # Made-up credentials.
    texts = ["é password: 'hunter22' x", "é password: 'hunter22' x", "token=ab", None, "0" * 30 + " AKIA" + "B" * 16]
    table = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    ledger = credentials.BlobLedger.scratch(spark)
    ledger.scan(table, "doc_id", "text")
    version = credentials.rules_version(credentials.RULES)
    assert ledger.entries(version).count() == 4  # contents, not rows
    ledger.scan(table, "doc_id", "text")
    assert ledger.entries(version).count() == 4
    clean = {r.doc_id: r.text for r in credentials.redact_secrets(table, ledger=ledger).collect()}
    assert clean == {0: "é password: '[secret]' x", 1: "é password: '[secret]' x", 2: "token=ab", 3: None,
                     4: "[secret] [secret]"}
    assert credentials.redact_secrets(none).count() == 0


def test_nothing_of_a_private_key_is_left(spark):
    # Made-up keys: random base64 between the lines that mark a key.
    lines = ["".join(RNG.choices("ABCDEFabcdef0123456789+/", k=64)) for _ in range(5)] + ["Qm9ndXM="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    keys = ["\n".join([begin, *lines, end]), "\r\n".join([begin, *head, *lines, end]), "\\n".join([begin, *lines, end]),
            " ".join([begin, *lines, end]), "\n> ".join([begin, *lines, end]), '\\n" +\n  "'.join([begin, *lines, end]),
            "\n".join([begin, "Qm9n", "dXM=", end]), "\n".join([begin, *lines]), "\n".join([begin, *head, *lines]),
            "\n".join([begin, *lines[:2], "Qm9ndXMx"]), "\n".join([begin, *lines[:5] * 5000])]
    texts = [f"before\n{key}\nSome words after it." for key in keys]
    prose = f"A file starts with {begin} and goes on.\nNote: read it"
    table = spark.createDataFrame([*enumerate(texts), (-1, prose), (-2, f"{keys[7]}\n{keys[0]}")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in credentials.redact_secrets(table).collect()}
    assert clean.pop(-1) == prose.replace(begin, "[secret]") and clean.pop(-2) == "[secret]\n[secret]"
    assert clean == dict.fromkeys(range(len(keys)), "before\n[secret]\nSome words after it.")


def test_languages(spark, docs, none):
    model = languages.fit_languages(spark.createDataFrame(
        [(f"the dog and the cat {i}", "en") for i in range(9)] + [(f"der Hund und die Katze {i}", "de") for i in range(9)]
        + [(f"le chien et la souris {i}", "fr") for i in range(9)] + [(None, "xx"), ("12", "yy"), ("text", None)],
        "text string, lang string"))
    table = spark.createDataFrame([("und die Hund",), ("the and cat",), ("et le chien",), ("12 !",), (None,)], "text string")
    got = {r.text: r.p.lang for r in table.select("text", model.predict(F.col("text")).alias("p")).collect()}
    assert got == {"und die Hund": "de", "the and cat": "en", "et le chien": "fr", "12 !": "und", None: "und"}
    nothing = languages.fit_languages(none, lang_col="fingerprint")
    assert {r.p.lang for r in docs.select(nothing.predict(F.col("text")).alias("p")).collect()} == {"und"}


def test_words_get_the_tokens_of_whole_texts():
    words = packing.WordTokens(packing.read_vocabulary())
    texts = ["", "  ", "a<|endoftext|> b|> c<|endoftext|>", "x_ y#' z'# q\"'s don't. it's|> c-d e-- f-", "x1# ab½# é́#.  Fuß;;",
             "İstanbul's Σας ΟΔΟΣ.", "a\x1cb#c# ", "... *** 12.5% ", "日本語。 中文# ไทย!"]
    for text, got in zip(texts * 2, words.encode(texts) + words.encode(texts[::-1])[::-1]):
        assert got.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(docs, none, rows):
    how = packing.Packing(packing.read_vocabulary(), length=128)
    encode = packing.Tokenizer.from_str(how.vocabulary).encode
    got = packing.pack(docs.repartition(2), how, keep=("doc_id", "text")).collect()
    for i, text, *_ in rows:
        pieces = sorted({(r.start, bytes(r.ids)) for r in got if r.doc_id == i and r.text == text})
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*encode(text or "").ids, how.end_token]
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128 and packing.pack(none, how).count() == 0


def test_cuts_cost_least():
    for _ in range(50):
        points = np.cumsum([0, *(RNG.randrange(1, 6) for _ in range(12))])
        costs = np.array([RNG.randrange(4) for _ in points])
        best = [0, *[10**9] * 12]
        for j in range(1, 13):
            best[j] = min(best[i] + 10 - points[j] + points[i] + costs[j] for i in range(j) if points[j] - points[i] <= 10)
        cuts = packing.choose_cuts(points, costs, 10)
        assert sum(10 - b + a + costs[list(points).index(b)] for a, b in zip(cuts, cuts[1:])) == best[12]


@pytest.mark.parametrize("factor, recall", [(1.0, 1.0), (1.25, 0.9)])
def test_nearest(spark, factor, recall):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).round(3)
    vectors[50:90] = vectors[50]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=7, factor=factor, shard_rows=200).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = {q: (vectors * vectors[q]).sum(1) for q in range(0, 600, 20)}
    want = {q: [i for i in np.lexsort((np.arange(600), -s)) if i != q][:7] for q, s in scores.items()}
    same = np.mean([len(set(got[q]) & set(w)) / 7 for q, w in want.items()])
    assert same >= recall and (factor > 1 or got == want)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_nearest_of_equal_scores_are_the_smallest_ids(spark):
    vectors = np.random.default_rng(4).integers(0, 3, size=(900, 7)).astype(float)
    vectors[:, 0] = 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 9 == 0, k=7, shard_rows=450).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i in np.lexsort((np.arange(900), -(vectors @ vectors[q]))) if i != q][:7] for q in range(0, 900, 9)}


def test_licenses(spark, none):
    text = "CC-BY 4.0. All rights reserved!\n// SPDX-License-Identifier: MIT OR (GPL-3.0-only AND Apache-2.0)"
    table = spark.createDataFrame([(text,), (None,), ("cc by cc by",)], "text string")
    a, b, c = (r.f for r in table.select(licenses.licenses(F.col("text")).alias("f")).collect())
    assert (a.places, a.common, "mit" in a.labels, a.restriction) == ([0, 4], ["cc-by", "reserved"], True, 1.0)
    assert (b.n_words, b.places, b.labels, c.places) == (0, [], [], [0, 2])
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == (["gpl-2.0-only"], pytest.approx(0.525))
    assert licenses.evaluate("(MIT") is None


def test_arc_versions_and_text_layout():
    head = "1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    file = f"filedesc://x 0 2007 text/plain {len(head)}\n{head}\nhttp://a b 1.2.3.4 20070101000000 text/html 5\na\nb\nc\n\n"
    assert list(archives.arc_records(file.encode()))[0][:6] == ("http://a b", "1.2.3.4", "20070101000000", "text/html", None, b"a\nb\nc")
    assert html_text.visible_text("<p>a<p>b<ul><li>x<li hidden>no</ul><table><tr><th>Name<th>N<tr><td>Al<td>3") == (
        "a\n\nb\n\n- x\n\nName  N\nAl    3")
    assert html_text.visible_text("") == html_text.visible_text("<!-- open") == ""


def test_a_head_ends_without_its_end_tag():
    for page in ("<html><head><title>T</title><meta name=a><p>Text <b>goes</b> on", "<head>\n<title>T</title>\nText <b>goes</b> on",
                 "<title>T</title><p>Text goes on", "<head><title>T <b></title></head><body>Text goes on",
                 "<head><link rel=a><div>Text</div><title>T</title> goes on"):
        assert html_text.visible_text(page).split() == ["Text", "goes", "on"]


def test_only_attributes_hide_elements():
    for shown in ('class="menu hidden wide"', 'title="A hidden gem"', "data-style='display:none'", "title=\"style='display:none'\"",
                  "aria-hidden=false", 'style="backface-visibility: hidden"', "class = hidden"):
        assert html_text.visible_text(f"<div {shown}>a <b>b</b></div>") == "a b"
    for hidden in ("hidden", "HIDDEN=''", 'class="a"hidden', "id=a hidden/", 'style="color:red; Display : none"', "style=visibility:hidden"):
        assert html_text.visible_text(f"<div {hidden}>a <b>b</b></div>") == ""


def test_code_keeps_its_lines_and_indentation():
    code = "def f(x):\n    if x:\n        return  1\n\n    return 2"
    marked = code.replace("return", "<span class=k>return</span>").replace("if", "<b><i>if</i></b>")
    for inner in (code, marked):
        assert html_text.visible_text(f"<p>See  this:<pre><code>{inner}</code></pre><p>and  <code>a  b</code>") == (
            f"See this:\n\n{code}\n\nand a b")
