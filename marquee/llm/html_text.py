"""Visible text of web pages, laid out with plain characters.

A small tree builder follows the page's tags, closes elements whose end tags may
be left out, and hides what a browser would not show. Text is written to a canvas
while the tree is built: blocks start new lines, paragraphs and headings are set
off by blank lines, list items get a mark and an indent, and the cells of a table
are lined up in columns once the table ends. Only cells need a canvas of their own,
so deep nesting costs neither recursion nor copies.
"""

from __future__ import annotations

import re
import textwrap
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct

_HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "datalist", "audio",
           "video", "canvas"}
# Parts of drawings and formulas that are never shown where they stand.
_HIDDEN_IN = {"svg": {"defs", "metadata", "desc", "title", "symbol", "clippath", "mask", "pattern", "marker"},
              "math": {"annotation", "annotation-xml", "mphantom"}}
_RAW = {"script", "style", "iframe", "noscript"}
# What looks like tags in these is text.
_PLAIN = {"title", "textarea"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
_SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "figure"}
_BLOCKS = _SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog",
                     "div", "dl", "dt", "fieldset", "figcaption", "footer", "form", "header", "html",
                     "legend", "li", "main", "menu", "nav", "ol", "option", "section", "summary", "ul"}
# An opening tag ends these open elements, unless one of the barriers lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
         "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
         "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
         "body": ({"head"}, set())}
_SCOPES = {"table", "td", "th", "html"}

_TAG = re.compile(r"<(?:!--|(/?)([A-Za-z][^\s/>]*)|[!?])")
_ATTRIBUTES = re.compile(r"""(?:"[^"]*+"|'[^']*+'|[^>"'])*+>""")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Rules of a style sheet, without those that hold for some media only.
_NESTED_RULES = re.compile(r"/\*.*?\*/|@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", re.S)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_NAME = re.compile(r"[.#][\w-]+")
# White space that is not already a single blank.
_SPACES = re.compile(r"[\x20\t\n\r\f]{2,}|[\t\n\r\f]")

#: Longer lines of a cell are wrapped at this width if other columns follow.
COLUMN_WIDTH = 60


def _attributes(raw: str) -> dict[str, str]:
    """Values by lower-case name; the first of a repeated name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), "".join(values))
    return found


def _hides(raw: str) -> bool:
    """Whether an element with these attributes is invisible."""
    lowered = raw.lower()
    if "hidden" not in lowered and "none" not in lowered:
        return False
    attributes = _attributes(raw)
    return "hidden" in attributes or bool(_HIDING_STYLE.search(attributes.get("style", "")))


def _hidden_names(css: str) -> set[str]:
    """Classes (``.name``) and ids (``#name``) that a style sheet hides by themselves."""
    if "none" not in css and "hidden" not in css:
        return set()
    return {name for selectors, rules in _RULE.findall(_NESTED_RULES.sub("", css)) if _HIDING_STYLE.search(rules)
            for selector in selectors.split(",") if _NAME.fullmatch(name := selector.strip())}


def _names(raw: str) -> set[str]:
    """Classes and id of an element, as style sheets name them."""
    attributes = _attributes(raw)
    return {f".{name}" for name in attributes.get("class", "").split()} | {f"#{attributes.get('id', '')}"}


def _number(raw: str, name: str, default: int) -> int:
    value = _attributes(raw).get(name, "").strip() if name in raw.lower() else ""
    return int(value[:9]) if value.isascii() and value.isdigit() else default


class _Canvas:
    """Lines of text; blanks and line breaks are held back until text follows."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.blank, self.indent, self.mark = 0, False, 0, ""

    def line(self, breaks: int) -> None:
        self.breaks, self.blank = max(self.breaks, breaks), False

    def write(self, text: str, exact: bool = False) -> None:
        if exact:
            words, before, after = text, False, False
        else:
            words = _SPACES.sub(" ", text)
            before, after = words[:1] == " ", words[-1:] == " "
            words = words.strip(" ")
        if not words:
            self.blank |= before
            return
        margin = "  " * self.indent
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.parts:
            self.parts.append((margin[2:] if self.mark else margin) + self.mark)
        elif before or self.blank:
            self.parts.append(" ")
        self.parts.append(words.replace("\n", "\n" + margin) if exact else words)
        self.breaks, self.blank, self.mark = 0, after, ""

    def text(self) -> str:
        return "".join(self.parts)


def _aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of ``(text, columns spanned, rows spanned)`` with the columns lined up."""
    taken: dict[int, int] = {}  # columns that cells of earlier rows reach into, and for how many rows
    placed = []
    for row in rows:
        at, cells, reach = 0, [], {}
        for text, span, height in row:
            while at in taken:
                at += 1
            cells.append((at, span, text.split("\n")))
            reach.update(dict.fromkeys(range(at, at + span), height) if height > 1 else {})
            at += span
        placed.append(cells)
        taken = {column: left - 1 for column, left in (taken | reach).items() if left > 1}
    last = max((at for cells in placed for at, _, _ in cells), default=0)
    widths: dict[int, int] = {}
    grid = []
    for row in placed:
        cells = []
        for at, span, lines in row:
            if at < last and any(len(line) > COLUMN_WIDTH for line in lines):
                lines = [part for line in lines for part in
                         textwrap.wrap(line, COLUMN_WIDTH, break_long_words=False, break_on_hyphens=False) or [""]]
            if span == 1:
                widths[at] = min(COLUMN_WIDTH, max(widths.get(at, 0), *map(len, lines)))
            cells.append((at, lines))
        grid.append(cells)
    starts, left = {}, 0
    for column in range(max(widths, default=-1) + 1):
        starts[column] = left
        left += widths.get(column, 0) + 2 * (widths.get(column, 0) > 0)
    out = []
    for cells in grid:
        for number in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if number < len(lines) and lines[number]:
                    gap = starts.get(column, left) - len(line)
                    line += " " * (gap if gap > 0 or not line else 2) + lines[number]
            out.append(line.rstrip())
    return "\n".join(line for line in out if line)


class _Page:
    def __init__(self):
        self.open: list[dict] = []
        self.count: Counter[str] = Counter()  # open elements by tag
        self.canvas = _Canvas()
        self.hidden = self.exact = 0
        self.hidden_names: set[str] = set()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _ENDS:
            self._imply_ends(*_ENDS[tag])
        if tag in _BLOCKS:
            self._imply_ends({"p"}, _SCOPES)
        if tag in ("td", "th") and not self._inside("tr"):
            self.start("tr", "")
        if tag == "br" and not self.hidden:
            self.canvas.line(self.canvas.breaks + 1)
        elif tag == "hr" and not self.hidden:
            self.canvas.line(2)
        if tag in _VOID:
            return
        outer = self.foreign()
        if outer and attributes.endswith("/>"):
            return
        element = {"tag": tag, "hides": tag in _HIDDEN or tag in _HIDDEN_IN.get(outer, ()) or _hides(attributes)
                   or bool(self.hidden_names) and not self.hidden_names.isdisjoint(_names(attributes))}
        self.open.append(element)
        self.count[tag] += 1
        self.hidden += element["hides"]
        if self.hidden:
            return
        self.exact += tag in ("pre", "textarea")
        element["shown"] = True
        element["label"] = tag == "text" and outer == "svg"
        if tag in _BLOCKS or element["label"]:
            self.canvas.line(2 if tag in _SPACED else 1)
        if tag in ("ul", "ol", "menu"):
            element["next"] = _number(attributes, "start", 1) if tag == "ol" else None
            self.canvas.indent += 1
        elif tag == "li":
            owner = next((e for e in reversed(self.open) if "next" in e), None)
            self.canvas.mark = "- "
            if owner and owner["next"] is not None:
                self.canvas.mark = f"{owner['next']}. "
                owner["next"] += 1
        elif tag == "table":
            element["rows"] = []
        elif tag == "tr" and (table := self._inside("table")):
            table.setdefault("rows", []).append([])
        elif tag in ("td", "th") and (table := self._inside("table")):
            element["span"] = [min(1000, max(1, _number(attributes, name, 1))) for name in ("colspan", "rowspan")]
            element["outer"], self.canvas = self.canvas, _Canvas()

    def foreign(self) -> str | None:
        """The kind of drawing or formula that is open; there, tags can close themselves."""
        return "svg" if self.count["svg"] else "math" if self.count["math"] else None

    def _inside(self, tag: str) -> dict | None:
        """The nearest open ``tag`` of the current table."""
        for element in reversed(self.open if self.count[tag] else ()):
            if element["tag"] == tag:
                return element
            if element["tag"] == "table":
                return None
        return None

    def _imply_ends(self, tags: set[str], barriers: set[str]) -> None:
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth]["tag"]
            if tag in tags:
                self._close(depth)
                return
            if tag in barriers:
                return

    def end(self, tag: str) -> None:
        if tag == "p" or tag == "br":
            self.canvas.line(2 if tag == "p" else 1)
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth]["tag"] == tag:
                self._close(depth)
                return
            if self.open[depth]["tag"] in ("td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            tag = element["tag"]
            self.count[tag] -= 1
            self.hidden -= element["hides"]
            if not element.get("shown"):
                continue
            self.exact -= tag in ("pre", "textarea")
            if "outer" in element:
                text, self.canvas = self.canvas.text(), element["outer"]
                rows = self._inside("table")["rows"]
                (rows or [[]])[-1].append((text, *element["span"]))
            elif "rows" in element:
                self.canvas.write(_aligned(element["rows"]), exact=True)
            if "next" in element:
                self.canvas.indent -= 1
            if tag in _BLOCKS or element["label"]:
                self.canvas.line(2 if tag in _SPACED else 1)

    def text(self, raw: str) -> None:
        if raw and not self.hidden:
            self.canvas.write(unescape(raw) if "&" in raw else raw, exact=self.exact > 0)


def visible_text(html: str) -> str:
    """The page's visible text. An unclosed comment or tag hides the rest, as in a browser;
    after a quote that never closes, tags end at the next ``>``."""
    page, at, quotes = _Page(), 0, True
    while found := _TAG.search(html, at):
        page.text(html[at:found.start()])
        tag = found[2].lower() if found[2] else None
        if found[0] == "<!--":
            end = html.find("-->", found.end())
            at = end + 3 if end >= 0 else len(html)
            continue
        rest = _ATTRIBUTES.match(html, found.end()) if quotes else None
        quotes = rest is not None
        at = rest.end() if rest else html.find(">", found.end()) + 1
        if not at:
            at = len(html)
            break
        attributes = html[found.end():at]
        if tag and found[1]:
            page.end(tag)
        elif tag:
            page.start(tag, attributes)
            if tag in _RAW and not (page.foreign() and attributes.endswith("/>")):
                close = re.compile(f"</{tag}", re.I).search(html, at)
                end = close.start() if close else len(html)
                if tag == "style":
                    page.hidden_names |= _hidden_names(html[at:end])
                at = end
            elif tag in _PLAIN and not page.foreign():
                close = re.compile(f"</{tag}", re.I).search(html, at)
                end = close.start() if close else len(html)
                page.text(html[at:end])
                at = end
    page.text(html[at:])
    page._close(0)
    return page.canvas.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: the id and ``text``; empty for a null or empty page."""
    extract = text_struct(lambda: lambda html: (visible_text(html),), "text string")
    return pages.select(F.col(id_col), extract(F.col(html_col)).alias("_r")).select(id_col, "_r.text")
