"""Visible text of HTML pages, laid out as a browser would order it.

A tree builder opens and closes elements, with the end tags that HTML lets authors leave out.
Each element is laid out when it closes: blocks go on lines of their own, paragraphs are set
apart by an empty line, list items get markers, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Both match at every start of a tag, closed or not, so that no later text is searched for its end twice.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>?", re.S)
_UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_REMOVED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title".split())
HIDDEN = set("head script style template title noscript datalist object iframe svg canvas audio video".split())
#: Elements that can stand in the head; any other start tag, and any text, ends it.
HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | set("html body article section nav aside header footer main address div form fieldset li dt dd tr td th thead tbody tfoot caption figcaption details summary hr legend option".split())
#: Elements that the start of another one closes, and those that stop the search for them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "tbody": {"tbody", "thead", "tr", "td", "th"}, "tfoot": {"tbody", "thead", "tr", "td", "th"}, "body": {"head"}}
BORDERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}


@dataclass
class _Element:
    tag: str
    shown: bool = True  # false: neither it nor what it holds takes part
    visible: bool = True  # false: its own text is blank, but elements in it can be visible again
    columns: int = 1  # of a table cell
    parts: list[tuple[str, str]] = field(default_factory=list)  # kind (inline, line, spaced) and text
    rows: list[list[str]] = field(default_factory=list)  # of a table, or of a row its one list of cells
    count: int = 0

    def text(self) -> str:
        """Lay out what the element holds."""
        out, inline, before = "", [], ""

        def put(text: str, kind: str) -> None:
            nonlocal out, before
            if text.strip():
                out += ("\n\n" if "spaced" in (kind, before) else "\n") * bool(out) + text
                before = kind

        for kind, text in [*self.parts, ("line", "")]:
            if kind == "inline":
                inline.append(text)
                continue
            put(re.sub(r" *\n *", "\n", re.sub(r" {2,}", " ", "".join(inline))).strip(), "line")
            inline.clear()
            put(text, kind)
        return out


def _table(rows: list[list[str]]) -> str:
    cells = [[cell.split("\n") for cell in row] for row in rows if row]
    widths = [max((len(line) for row in cells if i < len(row) for line in row[i]), default=0) for i in range(max(map(len, cells), default=0))]
    lines = []
    for row in cells:
        for at in range(max(map(len, row))):
            lines.append("  ".join((cell[at] if at < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return "\n".join(lines)


def visible_text(page: str | None) -> str:
    """Text of one page; null or text without markup is laid out as it is."""
    page = page or ""
    stack = [_Element("")]
    opened: Counter[str] = Counter()

    def close() -> None:
        element = stack.pop()
        parent, tag = stack[-1], element.tag
        opened[tag] -= 1
        if not element.shown or not (element.visible or element.parts or element.rows or tag in ("td", "th")):
            return
        if tag in ("td", "th") and (opened["tr"] or opened["table"]):
            row = next(e for e in reversed(stack) if e.tag in ("tr", "table"))
            row.rows = row.rows or [[]]
            row.rows[-1] += [element.text(), *[""] * (element.columns - 1)]
        elif tag == "tr":
            table = next((e for e in reversed(stack) if e.tag == "table"), None) if opened["table"] else None
            if table:
                table.rows += element.rows
            else:
                parent.parts.append(("line", _table(element.rows)))
            parent.parts += element.parts
        elif tag == "table":
            text = "\n".join(x for x in (element.text(), _table(element.rows)) if x)
            parent.parts.append(("spaced", text))
        elif tag == "li":
            parent.count += 1
            mark = f"{parent.count}. " if parent.tag == "ol" else "- "
            parent.parts.append(("line", mark + element.text().replace("\n\n", "\n").replace("\n", "\n" + " " * len(mark))))
        elif tag == "pre":
            parent.parts.append(("spaced", "".join(t for _, t in element.parts).strip("\n")))
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol") and opened["li"]
            parent.parts.append(("spaced" if tag in SPACED and not nested else "line", element.text()))

    def add(text: str) -> None:
        if stack[-1].tag == "head" and text.strip(" \t\r\n\f"):
            close()
        if text and stack[-1].shown and stack[-1].visible:
            text = html.unescape(text)
            stack[-1].parts.append(("inline", text if opened["pre"] else re.sub(r"[ \t\r\n\f]+", " ", text)))

    at, markup = 0, _MARKUP
    while found := markup.search(page, at):
        if not found[0].endswith(">") and not found[0].startswith("<!--"):
            if markup is _UNQUOTED or not found[2]:
                break  # no tag is closed any more: the rest is text
            markup = _UNQUOTED  # a quote is never closed: from here on, quotes mean nothing
            continue
        add(page[at : found.start()])
        at = found.end()
        ending, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if ending:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if stack[-1].tag == "head":
            if tag in ("html", "head"):
                continue
            if tag not in HEAD:
                close()
        if tag == "br":
            stack[-1].parts.append(("inline", "\n"))
        if tag in VOID:
            continue
        if tag in BLOCKS and stack[-1].tag == "p":
            close()
        closes, borders = CLOSES.get(tag, ()), BORDERS.get(tag, {"table"})
        for depth in range(len(stack) - 1, 0, -1) if any(opened[c] for c in closes) else ():
            if stack[depth].tag in borders:
                break
            if stack[depth].tag in closes:
                outer = depth
                while stack[outer - 1].tag in closes:
                    outer -= 1
                while len(stack) > outer:
                    close()
                break
        attributes = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(found[3])} if found[3] else {}
        style = attributes.get("style", "")
        shown = stack[-1].shown and tag not in HIDDEN and "hidden" not in attributes and not _REMOVED.search(style)
        own = _VISIBILITY.search(style)
        visible = own[1].lower() == "visible" if own else stack[-1].visible
        columns = attributes.get("colspan", "1").strip() if tag in ("td", "th") else "1"
        # Browsers read at most 1000 columns.
        element = _Element(tag, shown, visible, min(max(int(columns), 1), 1000) if columns.isdecimal() else 1)
        if shown and tag not in BLOCKS:
            element.parts = stack[-1].parts  # inline text belongs to the block around it
        stack.append(element)
        opened[tag] += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            add(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
            close()
    add(page[at:])
    while len(stack) > 1:
        close()
    return stack[0].text()


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([visible_text(x.as_py()) for x in batch.column(1)], pa.string())], ["page_id", "text"])


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Columns ``page_id`` and ``text``, one row per input row; a null or empty page has an empty text."""
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_render, "page_id long, text string")
