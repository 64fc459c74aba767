"""The visible text of web pages, laid out as a reader sees it: blocks, lists and aligned table cells.

A tree is built with the end tags that HTML lets authors leave out; then one
walk over it, without recursion, writes the text.
"""

from __future__ import annotations

import re
import textwrap
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown.
UNSEEN = set("head script style template noscript title iframe object audio video canvas svg datalist".split())
#: Elements that a head can hold; anything else ends it.
IN_HEAD = set("base link meta noframes noscript script style template title".split())
#: Blank lines around a block: 2 line ends for paragraph-like ones, 1 for the rest.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote article section figure hr".split())
BLOCKS = SPACED | set("html body div li dt dd tr caption header footer nav main aside address form fieldset legend figcaption details summary option center".split())
#: A start tag ends an open element of these kinds, up to the element that holds them.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    **{x: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
PARAGRAPH_ENDS = BLOCKS - {"html", "body", "option", "tr", "caption", "legend", "summary"}
HOLDERS = {"td", "th", "table", "caption", "button", "object", "html"}
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")
#: Width of the widest column that has others to its right.
WIDEST = 60
#: Columns and rows that a cell can span in HTML.
WIDEST_SPAN, TALLEST_SPAN = 1000, 65534


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict) -> None:
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds the element tree; a stray end tag is passed over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _end(self, tags: set[str], holders: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in holders:
                return

    def _leave_head(self) -> None:
        """End a head that is left open before the page's content."""
        if self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in PARAGRAPH_ENDS:
            self._end({"p"}, HOLDERS)
        if tag in ENDS:
            self._end(*ENDS[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        # HTML's own elements stay open in spite of the slash.
        if tag in ("svg", "math"):
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag == "table" else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if _BLANKS.sub("", data):
            self._leave_head()
        self.open[-1].children.append(data)


class Writer:
    """Text with collapsed blanks, line ends between blocks, and indented lists."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.ends, self.blank, self.indent, self.marker = 0, False, "", ""

    def gap(self, ends: int) -> None:
        """At least so many line ends before the next text."""
        self.ends, self.blank = max(self.ends, ends), False

    def _start_line(self) -> None:
        if self.ends or not self.parts:
            if self.parts:
                self.parts.append("\n" * self.ends)
            self.parts.append(self.marker or self.indent)
            self.ends, self.marker = 0, ""

    def text(self, data: str) -> None:
        words = _BLANKS.sub(" ", data)
        if words == " " or not words:
            self.blank |= bool(words) and not self.ends and bool(self.parts)
            return
        fresh = self.ends or not self.parts
        lead = not fresh and (self.blank or words[0] == " ")
        self._start_line()
        self.parts.append((" " if lead else "") + words.strip(" "))
        self.blank = words[-1] == " "

    def lines(self, lines: list[str]) -> None:
        """Lines whose blanks stay."""
        for line in lines:
            self._start_line()
            self.parts.append(line)
            self.gap(1)

    def done(self) -> str:
        return "".join(self.parts)


def _wrapped(line: str) -> list[str]:
    """A line of prose cut between words to the widest column; lines laid out with several blanks stay whole."""
    text = line.lstrip(" ")
    if len(line) <= WIDEST or "  " in text:
        return [line]
    indent = line[: len(line) - len(text)]
    return textwrap.wrap(line, WIDEST, subsequent_indent=indent, expand_tabs=False, replace_whitespace=False,
                         break_long_words=False, break_on_hyphens=False)


def _span(node: Node, name: str, most: int) -> int:
    """How many columns or rows a cell covers; 0 rows means all that follow."""
    value = (node.attrs.get(name) or "").strip()
    n = int(value[:9]) if value.isascii() and value.isdigit() else 1
    return min(n, most) or (most if name == "rowspan" else 1)


def place_cell(rows: list[list[str]], held: dict[int, int], text: str, columns: int, height: int) -> None:
    """Put a cell into the last row, after the columns that cells of earlier rows still cover.

    ``held`` has the last row that each such column is covered in.
    """
    row, last = rows[-1], len(rows) - 1
    while held.get(len(row), -1) >= last:
        row.append("")
    if height > 1:
        held.update(dict.fromkeys(range(len(row), len(row) + columns), last + height - 1))
    row += [text, *[""] * (columns - 1)]


def table_lines(rows: list[list[str]]) -> list[str]:
    """Cells side by side, each column as wide as its widest cell.

    Long cells with others to their right go on over several lines. Where a
    line cannot be cut to fit, the cells to its right go on below it.
    """
    cells = [[c.split("\n") for c in row] for row in rows if row]
    for row in cells:
        for k in [k for k, cell in enumerate(row) if any(cell)][:-1]:
            row[k] = [part for line in row[k] for part in _wrapped(line)]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], *(len(x) for x in cell if len(x) <= WIDEST), 0)
    out = []
    for row in cells:
        left = [iter(cell) for cell in row]
        size = sum(map(len, row))
        while size:
            parts = []
            for cell, width in zip(left, widths):
                part = next(cell, None)
                size -= part is not None
                parts.append((part or "").ljust(width))
                if len(parts[-1]) > width:
                    break
            out.append("  ".join(parts).rstrip())
    return [x for x in out if x]


def _visible(node: Node) -> bool:
    return node.tag not in UNSEEN and "hidden" not in node.attrs and not _HIDDEN.search(node.attrs.get("style") or "")


def render(html: str) -> str:
    """The visible text of one page."""
    tree = TreeBuilder()
    tree.feed(html)
    tree.close()
    writers, tables, lists = [Writer()], [], []
    held: list[dict[int, int]] = []  # columns that tall cells of each open table cover
    stack: list[tuple[Node | str, bool]] = [(tree.root, True)]
    pre = 0
    while stack:
        node, enters = stack.pop()
        out = writers[-1]
        if isinstance(node, str):
            if pre:
                first, *more = node.split("\n")
                if first:
                    out._start_line()
                    out.parts.append(first)
                for line in more:
                    out.ends += 1
                    if line:
                        out._start_line()
                        out.parts.append(line)
            else:
                out.text(node)
            continue
        tag = node.tag
        if enters:
            if not _visible(node):
                continue
            stack.append((node, False))
            stack.extend((c, True) for c in reversed(node.children))
            if tag in ("td", "th"):
                if tables:
                    if not tables[-1]:
                        tables[-1].append([])
                    writers.append(Writer())
                continue
            if tag == "tr" and tables:
                tables[-1].append([])
                continue
            if tag in BLOCKS:
                out.gap(1 if lists and tag in ("ul", "ol", "p") else 2 if tag in SPACED else 1)
            if tag == "br":
                out.ends += 1
                out.blank = False
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append([])
                held.append({})
            elif tag in ("ul", "ol"):
                lists.append([tag, 0, out.indent])
            elif tag == "li" and lists:
                lists[-1][1] += 1
                sign = f"{lists[-1][1]}. " if lists[-1][0] == "ol" else "- "
                out.marker, out.indent = lists[-1][2] + sign, lists[-1][2] + " " * len(sign)
            continue
        if tag in ("td", "th"):
            if tables:
                place_cell(tables[-1], held[-1], writers.pop().done(), _span(node, "colspan", WIDEST_SPAN), _span(node, "rowspan", TALLEST_SPAN))
            continue
        if tag == "table":
            out.lines(table_lines(tables.pop()))
            held.pop()
        elif tag == "pre":
            pre -= 1
        elif tag in ("ul", "ol"):
            out.indent = lists.pop()[2]
        elif tag == "li" and lists:
            out.marker, out.indent = "", lists[-1][2]
        if tag in BLOCKS and not (tag == "tr" and tables):
            out.gap(1 if lists and tag in ("ul", "ol", "p") else 2 if tag in SPACED else 1)
    return writers[0].done()


def page_texts(pages: DataFrame) -> DataFrame:
    """Visible text of every whole page.

    Returns page_id, url, text and n_chars. Nothing visible is left out:
    navigation, notices and hidden-by-script parts count as visible, while
    heads, scripts, styles, and elements with ``hidden`` or an inline style
    that hides them do not. Broken markup gives the text that can be read; a
    null page gives nulls, an empty one empty text. Rows are read one by one;
    other columns are ignored.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [None if x is None else render(x) for x in batch["html"]]})

    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInPandas(rows, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
