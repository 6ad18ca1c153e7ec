"""Visible text of HTML pages, laid out roughly as a browser shows it.

Tags build a stack of open elements, with the end tags that HTML implies. Blocks stand on lines of their own,
list items get their marks, and the cells of a table row are aligned in columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
COLUMNS = re.compile(r"""(?:^|\s)colspan\s*=\s*["']?\s*([0-9]{1,4})""", re.I)
MAY_HIDE = re.compile("hidden|style", re.I)
HIDDEN_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
HIDDEN = {"head", "title", "datalist", "object", "audio", "video", "canvas"}
#: Elements that may stand in a head; any other one, and text, ends it.
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Blank lines around a block: 2 line ends where a browser leaves a margin, else 1.
BLOCKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure fieldset hr".split(), 2) | dict.fromkeys(
    "html body address article aside dd details div dt figcaption footer form header legend li main nav option section "
    "summary caption".split(), 1)
# Elements that a start tag closes, and the elements beyond which it closes none.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}),
    "tfoot": ({"tbody", "thead"}, {"table"}), "body": ({"head"}, {"html"}),
} | {block: ({"p"}, {"td", "th", "li", "div", "table", "button", "blockquote", "section", "article"})
     for block in BLOCKS if block not in ("li", "dt", "dd", "option", "caption", "html", "body")}
#: Tables inside this many others aren't aligned; their text runs on.
DEEPEST = 8
#: Cells wider than this don't widen their column; their text stays whole.
WIDEST = 40


@dataclass
class Text:
    """Text under construction: white space runs become one blank, and line ends never pile up."""
    parts: list[str] = field(default_factory=list)
    ends: int = 2  # line ends the text has now
    blank: bool = False
    wanted: int = 0  # line ends due before the next word

    def line(self, n: int) -> None:
        self.wanted, self.blank = max(self.wanted, n), False

    def write(self, text: str, as_is: bool = False) -> None:
        if not as_is:
            words = " ".join(text.split())
            self.blank |= text[:1].isspace()
            if not words:
                return
        else:
            words = text
        if self.wanted > self.ends:
            self.parts.append("\n" * (self.wanted - self.ends))
        elif self.blank and not self.wanted and self.parts:
            self.parts.append(" ")
        self.parts.append(words)
        self.ends, self.wanted, self.blank = 0, 0, not as_is and text[-1:].isspace()

    def __str__(self) -> str:
        return "".join(self.parts)


@dataclass
class Element:
    tag: str
    hidden: bool
    text: Text  # where its content goes
    as_is: bool = False  # white space counts
    columns: int = 1  # that a cell spans
    rows: list[list[tuple[str, int]]] = field(default_factory=list)  # of a table: cells' texts and columns
    items: int = 0  # of a list


class Stack:
    """Open elements, the innermost last, and where those of each tag are."""

    def __init__(self) -> None:
        self.elements = [Element("", False, Text())]
        self.places: dict[str, list[int]] = {}

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.elements))
        self.elements.append(element)

    def pop(self) -> Element:
        element = self.elements.pop()
        self.places[element.tag].pop()
        return element

    def last(self, tags) -> int:
        """Place of the innermost element with one of these tags, 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def table(self) -> Element | None:
        at = self.last(("table",))
        return self.elements[at] if at else None


def aligned(cells: list[list[tuple[str, int]]]) -> str:
    """Rows of cells as lines, with columns of even width; a cell's own lines stay below each other."""
    most = max(map(len, cells))
    rows = [[part for text, columns in row for part in (text, *[""] * (min(columns, most) - 1))] for row in cells]
    widths = [max((len(line) for cell in column for line in cell.split("\n") if len(line) <= WIDEST), default=0)
              for column in zip_longest(*rows, fillvalue="")]
    lines = []
    for row in rows:
        for parts in zip_longest(*(cell.split("\n") for cell in row), fillvalue=""):
            lines.append("  ".join(part.ljust(width) for part, width in zip(parts, widths)).rstrip())
    return "\n".join(lines)


def _hides(attributes: str) -> bool:
    """Whether a tag's attributes hide its element: by the one named hidden or by style."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # of equal names the first counts
    return "hidden" in values or bool(HIDDEN_STYLE.search(unescape(values.get("style", ""))))


def _close(stack: Stack) -> None:
    element = stack.pop()
    outer = stack.elements[-1]
    if element.tag in ("td", "th") and element.text is not outer.text:
        table = stack.table()
        if table and not element.hidden:
            table.rows = table.rows or [[]]
            table.rows[-1].append((str(element.text), element.columns))
    elif element.tag == "table" and not element.hidden:
        if any(text for row in element.rows for text, _ in row):
            outer.text.line(2)
            outer.text.write(aligned([row for row in element.rows if row]), as_is=True)
    if element.tag in BLOCKS:
        outer.text.line(BLOCKS[element.tag])


def _close_to(stack: Stack, place: int) -> None:
    while len(stack.elements) > place:
        _close(stack)


def _open(stack: Stack, tag: str, attributes: str) -> None:
    if stack.elements[-1].tag == "head" and tag not in IN_HEAD:
        _close(stack)
    closes, within = IMPLIED.get(tag, ((), ()))
    while (place := stack.last(closes)) > stack.last(within):
        _close_to(stack, place)
    outer, table = stack.elements[-1], stack.table()
    hidden = outer.hidden or tag in HIDDEN or _hides(attributes)
    if not hidden:
        if tag in BLOCKS:
            outer.text.line(BLOCKS[tag])
        if tag == "br":
            outer.text.line(min(2, outer.text.wanted + 1))
        elif tag == "li":
            outer.items += 1
            outer.text.write(f"{outer.items}. " if outer.tag == "ol" else "- ", as_is=True)
        elif tag == "tr" and table:
            table.rows.append([])
    if tag not in VOID:
        cell = tag in ("td", "th") and table and len(stack.places["table"]) <= DEEPEST
        span = cell and COLUMNS.search(attributes)
        stack.push(Element(tag, hidden, Text() if cell else outer.text, outer.as_is or tag in ("pre", "textarea"),
                           max(1, int(span[1])) if span else 1))


def visible_text(html: str) -> str:
    """All text that a page shows; scripts, styles, comments, the head and hidden elements show none.

    A tag that the page's end cuts off shows nothing either."""
    stack, at = Stack(), 0
    page = html + ">"  # so that every tag has an end, and none is looked for in vain

    def write(text: str) -> None:
        if stack.elements[-1].tag == "head" and text.strip():
            _close(stack)
        inner = stack.elements[-1]
        if text and not inner.hidden:
            inner.text.write(unescape(text) if "&" in text else text, as_is=inner.as_is)

    for token in TOKEN.finditer(page):
        write(page[at:token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag and not token["end"]:
            _open(stack, tag, token["attributes"])
        elif place := stack.last((tag,)):
            _close_to(stack, place)
    write(page[at:-1])
    _close_to(stack, 1)
    return str(stack.elements[0].text).strip()


def _render(pages: pd.Series) -> pd.Series:
    return pages.map(visible_text, na_action="ignore")


def page_text(html: Column) -> Column:
    """Visible text of an HTML column; null for null. It depends on nothing but the page, so rows may repeat."""
    return F.pandas_udf(_render, "string")(html)


def page_texts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every row of `pages`."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
