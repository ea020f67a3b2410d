"""The visible text of web pages, laid out as a browser would.

A page is parsed into a tree, with the end tags that authors may leave out. Its
visible parts are then written block by block: paragraphs with a blank line
between them, list items with their marks, and table cells in columns.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A name and, after "=", a value in quotes or one that ends at white space. A quote elsewhere means nothing.
_ATTRIBUTE = (r"[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>][^\s>]*+)|(?=>))|(?!\s*+=))")
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.A)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:" + _ATTRIBUTE + r")*+)[\s/]*+>", re.S | re.A)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Elements without content, those whose content is no markup, and those that are never shown.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template title noscript iframe datalist object canvas svg noembed noframes".split())
# What may stand in a head; anything else ends it.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
# Blocks with a blank line around them, and those that just start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article aside nav header footer main address form li dt dd tr td th thead tbody tfoot "
    "caption figcaption details summary option legend".split())
# An opening tag ends these open elements, looking no further up than the last set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_CELLS = {"td", "th"}
# Visible elements nested deeper than this become siblings, so that no page is too deep to walk.
DEEPEST = 200
# The most columns or rows that a cell may span, as browsers have it.
WIDEST_SPAN, LONGEST_SPAN = 1000, 65534


@dataclass
class Element:
    """An element of a page; ``children`` are elements and strings, ``shown`` covers what it lies in."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    shown: bool = True


def parse(page: str) -> Element:
    """The page's tree. Unknown end tags are ignored; what is open at the end is closed."""
    root = Element("html")
    stack, at = [root], 0

    def close(tags: set[str], scope: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in scope:
                return

    def add_text(text: str) -> None:
        text = html.unescape(text)
        if stack[-1].tag == "head" and text.strip(" \t\n\f\r"):
            stack.pop()
        stack[-1].children.append(text)

    while match := _TOKEN.search(page, at):
        if match.start() > at:
            add_text(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            close({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if stack[-1].tag == "head" and tag not in HEAD:
            stack.pop()
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag in BLOCKS:
            close({"p"}, _CELLS | {"table", "li", "div", "section", "article", "blockquote"})
        element = Element(tag, _attributes(match[3]) if match[3] else {})
        element.shown = stack[-1].shown and _visible(element)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>|\\Z", re.I).search(page, at)
            element.children.append(html.unescape(page[at : end.start()]))
            at = end.end()
        elif tag not in VOID and (len(stack) < DEEPEST or not element.shown):
            stack.append(element)
    add_text(page[at:])
    return root


def _attributes(text: str) -> dict[str, str]:
    """Attributes by name in lower case; of those that repeat a name, the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTES.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _visible(element: Element) -> bool:
    own = element.attributes
    return not (element.tag in UNSEEN or "hidden" in own or own.get("type", "").lower() == "hidden"
                or _HIDDEN_STYLE.search(own.get("style", "")))


def _lines(element: Element, pre: bool = False) -> list[str]:
    """An element's content as lines of text; an empty line stands for space between blocks."""
    out: list[str] = []
    run: list[str] = []

    def flush() -> None:
        text = "".join(run)
        run.clear()
        lines = text.split("\n")
        if pre:
            out.extend(line.rstrip() for line in lines if text.strip())
        else:
            out.extend(line for line in (" ".join(part.split()) for part in lines) if line)

    def walk(node: Element) -> None:
        number = 0
        for child in node.children:
            if isinstance(child, str):
                run.append(child if pre else child.replace("\n", " "))
                continue
            if not child.shown:
                continue
            tag = child.tag
            if tag == "br":
                run.append("\n")
            elif tag == "img":
                run.append(child.attributes.get("alt", ""))
            elif tag in BLOCKS:
                flush()
                if tag == "li":
                    number += 1
                    lines = _marked(_lines(child), f"{number}. " if node.tag == "ol" else "- ")
                else:
                    lines = _table(child) if tag == "table" else _lines(child, pre or tag == "pre")
                out.extend(["", *lines, ""] if tag in SPACED and lines else lines)
            else:
                walk(child)

    walk(element)
    flush()
    return out


def _marked(lines: list[str], mark: str) -> list[str]:
    lines = [line for line in lines if line]
    return [(mark if not i else " " * len(mark)) + line for i, line in enumerate(lines)]


def _span(cell: Element, name: str, most: int) -> int:
    number = re.match(r"\s*\+?([0-9]+)", cell.attributes.get(name, ""))
    return min(most, max(1, int(number[1][:9]))) if number else 1


def _table(table: Element) -> list[str]:
    """A table's caption and its rows, each cell padded to the width of the columns that it spans."""
    out: list[str] = []
    # Per row: first column, columns spanned and text of each cell.
    rows: list[list[tuple[int, int, str]]] = []
    # For each column, how many further rows a cell from above takes up.
    taken: dict[int, int] = {}

    def add_row(row: Element) -> None:
        cells = [c for c in row.children if isinstance(c, Element) and c.shown]
        stray = Element("td", {}, [c for c in row.children if isinstance(c, str)])
        placed, at, below = [], 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in [*cells, *([stray] if any(s.strip() for s in stray.children) else [])]:
            while at in taken:
                at += 1
            text = " ".join(" ".join(_lines(Element("td", {}, [cell] if cell.tag not in _CELLS else cell.children))).split())
            wide, high = _span(cell, "colspan", WIDEST_SPAN), _span(cell, "rowspan", LONGEST_SPAN)
            placed.append((at, wide, text))
            below |= {c: high - 1 for c in range(at, at + wide) if high > 1}
            at += wide
        taken.clear()
        taken.update(below)
        rows.append(placed)

    def walk(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                out.extend([" ".join(child.split())] if child.strip() else [])
            elif child.shown:
                if child.tag == "tr":
                    add_row(child)
                elif child.tag in ("thead", "tbody", "tfoot"):
                    taken.clear()
                    walk(child)
                    taken.clear()
                else:
                    out.extend(line for line in _lines(Element("td", {}, [child])) if line)

    walk(table)
    # Where each column begins: after every cell that ends before it, and two blanks.
    ends: dict[int, list[tuple[int, int]]] = {}
    for at, wide, text in {c for row in rows for c in row}:
        ends.setdefault(at + wide, []).append((at, len(text) + 2 if text else 0))
    starts = [0]
    for column in range(1, max(ends, default=0) + 1):
        starts.append(max([starts[-1], *(starts[at] + size for at, size in ends.get(column, ()))]))
    for row in rows:
        line = ""
        for at, _, text in row:
            line = line.ljust(starts[at]) + text if text else line
        out.extend([line] if line else [])
    return out


def visible_text(page: str | None) -> str:
    """The text that a page shows; a null or empty page shows none."""
    lines: list[str] = []
    for line in _lines(parse(page or "")):
        if line or (lines and lines[-1]):
            lines.append(line)
    return "\n".join(lines).strip("\n")


@F.pandas_udf(T.StringType())
def visible_text_column(pages: pd.Series) -> pd.Series:
    """Column form of ``visible_text``."""
    return pages.map(visible_text)
