"""Layout of pages made up for the test, very long and broken ones among them."""

from __future__ import annotations

import re
import time

import pytest

from lakeferry.llm import html_text
from lakeferry.llm.html_text import visible_text


@pytest.mark.parametrize("part", ["<a ", "<b>", "<!", "<a href=\"", "<b>x<h1>y</h1>", "<table><td>x", "</p>", "<!--", "<div><p>", "<li>", "<tr><td colspan=9>x",
                                  "<script", "<a '\"", "&amp", "<"])
def test_long_broken_pages_end_within_seconds(part):
    started = time.monotonic()
    visible_text(part * (5_000_000 // len(part)))
    assert time.monotonic() - started < 60  # each doubling took four times as long where time grew with the square


def test_words_of_plain_markup_all_show():
    words = [f"w{i}" for i in range(3000)]
    tags = ["p", "b", "div", "i", "li", "h2", "span", "td", "section"]
    page = "".join(f"<{tags[i % 9]} class='a>b'>{w}</{tags[i % 9]}> " for i, w in enumerate(words))
    assert [w for w in visible_text(page).split() if w != "-"] == words == re.findall(r"w\d+", re.sub("<[^>]*>", " ", page))


def test_cells_over_several_columns_keep_the_others_in_place():
    assert visible_text("<table><tr><th colspan=2>Name<th>N<tr><td>Al<td>Bo<td>3<tr><td colspan='1000'>x</table>") == (
        "Name      N\nAl    Bo  3\nx")


def test_a_tag_cut_off_by_the_end_shows_nothing():
    assert visible_text("1 < 2 > 0 <b>x</b> <a href='u") == "1 < 2 > 0 x"
    assert visible_text("a > b") == "a > b" and visible_text("<!-- a > b") == ""


def test_odd_tables(spark):
    rows = [("<p>a", 1), ("<p>a", 1), (None, None), ("", 2)]
    table = spark.createDataFrame(rows, "html string, text int")
    got = table.select("text", html_text.page_text(table.html).alias("shown")).collect()
    assert sorted((r.shown is None, r.shown or "") for r in got) == [(False, ""), (False, "a"), (False, "a"), (True, "")]
    assert table.limit(0).select(html_text.page_text(table.html)).count() == 0
