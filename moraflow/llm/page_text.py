"""Render the visible text of HTML pages, laid out as a reader would see it."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title style script noscript template iframe object audio video canvas datalist".split())
#: Elements with a syntax of their own, in which a tag may close itself.
FOREIGN = frozenset(["svg", "math"])
#: Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("defs symbol desc metadata clippath mask pattern marker".split())
#: Signs between the parts of a formula that stand above, below or beside each other.
FORMULA_SIGNS = {
    "mfrac": "/", "msup": "^", "msub": "_", "msubsup": "_^", "mover": "^", "munder": "_", "munderover": "_^", "mtr": " ", "mtable": ";",
}
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
#: Blocks that stand apart from their neighbours by an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
#: Opening one of these ends an open element of the given kinds, up to the nearest of the limits.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = BLOCK - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
#: Content of an open head that shows it has ended, although no tag says so.
HEAD_ONLY = frozenset("head title style script noscript template link meta base".split())
_INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        if self.tag in HIDDEN or "hidden" in self.attributes:
            return False
        style = self.attributes.get("style")
        return not (style and _INVISIBLE.search(style)) and self.attributes.get("aria-hidden") != "true"


class TreeBuilder(HTMLParser):
    """Builds the element tree and supplies the end tags that authors may leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.within: Counter[str] = Counter()  # open elements of each kind
        self.deepest = 1

    def _leave(self, at: int) -> None:
        """End the open elements from this level on."""
        self.within.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def _close(self, tags: set[str] | frozenset[str], limits: set[str] | frozenset[str]) -> None:
        """End the outermost open element of these kinds within the nearest limit."""
        if not any(self.within[tag] for tag in tags):
            return
        found = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in limits:
                break
            if self.open[at].tag in tags:
                found = at
        if found:
            self._leave(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in HEAD_ONLY and self.open[-1].tag == "head":
            self._leave(-1)
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.within[tag] += 1
            self.deepest = max(self.deepest, len(self.open))
        if tag == "textarea":
            self.set_cdata_mode(tag)  # tags in it are text

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        within = next((e.tag for e in reversed(self.open[:-1]) if e.tag in FOREIGN or e.tag == "foreignobject"), "")
        if self.open[-1].tag == tag and (tag in FOREIGN or within in FOREIGN):
            self._leave(-1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Declarations that HTML doesn't know, such as ``<![if ...]>``, count as comments."""
        return super().parse_marked_section(i, report) if self.rawdata.startswith("<![CDATA[", i) else self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        if not self.within[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._leave(at)
                return
            if self.open[at].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._leave(-1)
        if self.cdata_elem == "textarea":
            data = unescape(data)
            if not self.open[-1].children:
                data = data.removeprefix("\n")
        self.open[-1].children.append(data)

    def close(self) -> None:
        super().close()
        if self.cdata_elem == "textarea" and self.rawdata:
            self.handle_data(self.rawdata)
            self.rawdata = ""


class Page:
    """Lines of text, with the white space between them still open."""

    def __init__(self, item: bool = False) -> None:
        self.item = item  # of a list, whose own lists need no empty line before them
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0  # line ends due before the next text

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._append(first)
            for line in rest:
                self.end_line()
                self._append(line)
            return
        text = _SPACES.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self._append(text)

    def _append(self, text: str) -> None:
        if text:
            if self.gap > 1 and self.lines:
                self.lines.append("")
            self.gap = 0
            self.line += text

    def end_line(self) -> None:
        self.lines.append(self.line.rstrip())
        self.line = ""

    def block(self, spaced: bool) -> None:
        if self.line.strip():
            self.end_line()
        self.line = ""
        self.gap = max(self.gap, 1 + spaced)

    def text(self) -> list[str]:
        self.block(False)
        return self.lines


def _width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF") for c in text)


def _number(value: str | None, default: int) -> int:
    return int(value) if value and re.fullmatch(r"-?\d{1,9}", value.strip()) else default


def _render(element: Element, page: Page, keep: bool = False, mark: str = "") -> None:
    tag = element.tag
    if tag == "br":
        page.end_line()
        return
    if tag == "table":
        page.block(True)
        for line in _table(element):
            page._append(line)
            page.end_line()
        page.block(True)
        return
    if tag == "svg":
        _drawing(element, page, False)
        return
    if tag == "math":
        page.write(_formula(element))
        return
    if tag == "select":
        page.write(" ".join(_options(element)))
        return
    block = tag in BLOCK
    spaced = tag in SPACED and not (page.item and tag in ("ul", "ol"))
    if block:
        page.block(spaced)
    if tag in ("li", "dd", "blockquote"):
        inner = Page(item=tag == "li")
        _children(element, inner, keep)
        lead = {"li": mark or "- ", "dd": "  ", "blockquote": "> "}[tag]
        for number, line in enumerate(inner.text()):
            start = lead if number == 0 or tag == "blockquote" else " " * len(lead)
            page._append((start + line).rstrip() or " ")
            page.end_line()
    else:
        _children(element, page, keep or tag in ("pre", "textarea"))
    if block:
        page.block(spaced)


def _children(element: Element, page: Page, keep: bool) -> None:
    number = _number(element.attributes.get("start"), 1)
    for child in element.children:
        if isinstance(child, str):
            page.write(child, keep)
        elif child.visible():
            mark = ""
            if child.tag == "li" and element.tag == "ol":
                number = _number(child.attributes.get("value"), number)
                mark = f"{number}. "
                number += 1
            _render(child, page, keep, mark)


def _drawing(element: Element, page: Page, drawn: bool) -> None:
    """Text of an SVG drawing; its labels stand apart by a space."""
    for child in element.children:
        if isinstance(child, str):
            if drawn:
                page.write(child)
        elif child.visible() and child.tag not in UNDRAWN:
            apart = child.tag in ("text", "foreignobject")
            if apart:
                page.write(" ")
            if child.tag == "foreignobject":
                _children(child, page, False)
            else:
                _drawing(child, page, drawn or apart)
            if apart:
                page.write(" ")


def _formula(element: Element) -> str:
    """A formula on one line, with signs for fractions, powers and indices."""
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(_SPACES.sub(" ", child).strip(" "))
        elif child.visible() and child.tag not in ("annotation", "annotation-xml", "mphantom"):
            parts.append(_formula(child))
    signs = FORMULA_SIGNS.get(element.tag)
    if element.tag == "msqrt":
        return "√" + _grouped("".join(parts))
    if not signs:
        return "".join(parts)
    parts = [part for part in parts if part]
    if element.tag not in ("mtr", "mtable"):
        parts = [_grouped(part) for part in parts]
    return "".join(part + sign for part, sign in zip(parts, signs.ljust(len(parts), signs[-1])[: len(parts) - 1] + " ", strict=False)).rstrip(" ")


def _grouped(part: str) -> str:
    return part if len(part) == 1 or part.isalnum() else f"({part})"


def _options(select: Element) -> list[str]:
    """What a selection shows: the chosen option, or all of them if it is a list."""
    found: list[Element] = []
    waiting = select.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, Element):
            if child.tag == "option":
                found.append(child)
            else:
                waiting += child.children[::-1]
    if "multiple" not in select.attributes and _number(select.attributes.get("size"), 1) <= 1:
        usable = [option for option in found if "disabled" not in option.attributes]
        found = [option for option in found if "selected" in option.attributes][-1:] or usable[:1]
    else:
        found = [option for option in found if option.visible()]
    texts = []
    for option in found:
        inner = Page()
        _children(option, inner, False)
        texts.append(option.attributes.get("label") or " ".join(inner.text()))
    return texts


def _rows(element: Element, captions: list[Element]) -> Iterator[tuple[Element, list[Element]]]:
    """The cells of every row, with the part of the table that the row stands in."""
    for child in element.children:
        if isinstance(child, str):
            if child.strip():
                captions.append(_wrapped(child))
        elif not child.visible():
            continue
        elif child.tag == "tr":
            cells = []
            for cell in child.children:
                if isinstance(cell, str):
                    if cell.strip():
                        cells.append(_wrapped(cell))
                elif cell.visible():
                    cells.append(cell if cell.tag in ("td", "th") else _wrapped(cell))
            yield element, cells
        elif child.tag in ("thead", "tbody", "tfoot"):
            yield from _rows(child, captions)
        elif child.tag not in ("colgroup", "col"):
            captions.append(_wrapped(child))


def _wrapped(content: Element | str) -> Element:
    cell = Element("td", {})
    cell.children.append(content)
    return cell


def _table(element: Element) -> list[str]:
    """Rows with their cells in aligned columns; what stands outside of cells comes first, as in a caption."""
    captions: list[Element] = []
    rows = []
    part = None
    for within, cells in _rows(element, captions):
        if within is not part:
            part, reach = within, {}  # how many more rows of this part each column is taken in
        row = []
        taken = {at for at, left in reach.items() if left > 0}
        reach = {at: reach[at] - 1 for at in taken}
        for cell in cells:
            while len(row) in taken:
                row.append([])
            first = len(row)
            inner = Page()
            _children(cell, inner, False)
            row.append(inner.text())
            row += [[] for _ in range(min(_number(cell.attributes.get("colspan"), 1), 1000) - 1)]
            more = (_number(cell.attributes.get("rowspan"), 1) or 65535) - 1
            if more > 0:
                reach |= {at: max(more, reach.get(at, 0)) for at in range(first, len(row))}
        rows.append(row)
    lines = []
    for caption in captions:
        inner = Page()
        _children(caption, inner, False)
        lines += inner.text()
    if any(len(row) > 1 for row in rows):
        count = max(map(len, rows))
        widths = [max((_width(line) for row in rows if at < len(row) for line in row[at]), default=0) for at in range(count)]
    else:
        widths = [0]
    for row in rows:
        for level in range(max(map(len, row), default=0)):
            parts = [cell[level] if level < len(cell) else "" for cell in row]
            lines.append("  ".join(part + " " * (width - _width(part)) for part, width in zip(parts, widths, strict=False)).rstrip())
    return lines


def visible_text(html: str) -> str:
    """All text of a page that a browser would show, one block or table row a line."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    # rendering goes down with the elements, which takes a few calls a level
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 6 * builder.deepest))
    page = Page()
    _render(builder.root, page)
    lines = page.text()
    while lines and not lines[-1].strip():
        lines.pop()
    while lines and not lines[0].strip():
        del lines[0]
    return "\n".join(lines)


def extract(pages: DataFrame) -> DataFrame:
    """The visible text of every page: ``page_id``, ``url``, ``text``.

    Elements hidden by their kind, the ``hidden`` attribute, ``aria-hidden`` or
    an inline style give no text.  Paragraphs, headings, lists and tables are
    set apart by an empty line; list items carry a dash or their number; table
    cells line up in columns.  Null HTML gives a null text, and HTML without
    visible text an empty one.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = [None if html is None else visible_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(render, "page_id long, url string, text string")
