"""All visible text of a page, laid out as plain text.

The page is parsed into a tree with its implied tags. Blocks start on lines of their
own with the blank lines that a reader would see, list items carry their mark and
indent, table cells stand in aligned columns, and hidden elements leave nothing.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from kosakata.functions.html import Element, parse
from kosakata.llm.texts import map_texts

UNSEEN = frozenset("script style template noscript title meta link datalist object iframe audio video canvas".split())
#: Blocks set off by a blank line, and those that only start a line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
LINES = frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hr html "
    "legend li main menu nav option section summary tr caption".split()
)
#: Elements of a drawing that show the text inside them.
DRAWN_TEXT = frozenset(("text", "foreignobject"))
COMMENT = re.compile(r"/\*.*?\*/", re.S)
SPACES = re.compile(r"[ \t\n\r\f]+")


def style_of(el: Element) -> dict[str, str]:
    """The properties of the element's own style; the last value counts, an important one first."""
    found: dict[str, tuple[bool, str]] = {}
    for part in COMMENT.sub("", el.attrs.get("style") or "").lower().split(";"):
        name, _, value = part.partition(":")
        value, mark, _ = value.partition("!")
        if value.strip() and (mark or not found.get(name.strip(), (False,))[0]):
            found[name.strip()] = bool(mark), value.strip()
    return {name: value for name, (_, value) in found.items()}


def is_removed(el: Element, style: dict[str, str]) -> bool:
    """Whether the element is left out with all that it holds."""
    a = el.attrs
    return (
        el.tag in UNSEEN or "hidden" in a or style.get("display") == "none"
        or el.tag == "input" or (el.tag == "dialog" and "open" not in a)
    )


class Layout:
    """Lines of text under construction."""

    def __init__(self):
        self.lines: list[str] = []
        self.current: list[str] = []
        self.indent = 0
        self.mark = ""  # of a list item, for its first line
        self.blank = False
        self.raw = 0  # open elements that keep white space

    def text(self, data: str) -> None:
        if self.raw:
            first, *rest = data.split("\n")
            self.current.append(first)
            for line in rest:
                self.end_line(keep=True)
                self.current.append(line)
            return
        data = SPACES.sub(" ", data)
        if data.startswith(" ") and (not self.current or self.current[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.current.append(data)

    def end_line(self, keep: bool = False) -> None:
        line = "".join(self.current)
        self.current = []
        line = line.rstrip() if self.raw else line.strip()
        if not line and not keep:
            return
        self._add(line)

    def _add(self, line: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        margin = " " * max(0, self.indent - len(self.mark)) + self.mark
        self.mark = ""
        self.lines.append((margin + line).rstrip())

    def start_block(self, apart: bool) -> None:
        self.end_line()
        self.blank |= apart

    def block(self, lines: list[str]) -> None:
        self.start_block(True)
        for line in lines:
            self._add(line)
        self.blank = True

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


class Cell:
    """A table cell: its lines and how many columns and rows it covers."""

    def __init__(self, lines: list[str], columns: int = 1, rows: int = 1):
        self.lines, self.columns, self.rows = lines, columns, rows


def span_of(el: Element, name: str, most: int) -> int:
    """A cell's ``colspan`` or ``rowspan``, within the bounds that the HTML standard sets."""
    value = (el.attrs.get(name) or "").strip()
    number = int(value) if re.fullmatch("[0-9]{1,9}", value) else 1
    return min(number, most) or (1 if name == "colspan" else most)


def align(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells as lines with aligned columns; a covered place stays empty."""
    placed: list[list[tuple[int, Cell]]] = []
    covered: dict[int, int] = {}  # column: rows still covered from above
    for row in rows:
        at, line = 0, []
        below = {c: n - 1 for c, n in covered.items() if n > 1}
        for cell in row:
            while at in covered:
                at += 1
            line.append((at, cell))
            if cell.rows > 1:
                below |= dict.fromkeys(range(at, at + cell.columns), cell.rows - 1)
            at += cell.columns
        placed.append(line)
        covered = below
    widths: dict[int, int] = {}
    # Narrow cells set the widths; a wider one then stretches its last column if it must.
    for at, cell in sorted((c for line in placed for c in line), key=lambda c: c[1].columns):
        last = at + cell.columns - 1
        inner = sum(widths.get(c, 0) + 2 for c in range(at, last)) if cell.columns > 1 else 0
        widths[last] = max([widths.get(last, 0), *(len(text) - inner for text in cell.lines)])
    starts = [0]
    for c in range(max(widths, default=0)):
        starts.append(starts[-1] + widths.get(c, 0) + 2)
    out = []
    for line in placed:
        for k in range(max((len(cell.lines) for _, cell in line), default=0)):
            text = ""
            for at, cell in line:
                text = text.ljust(starts[at]) + (cell.lines[k] if k < len(cell.lines) else "")
            out.append(text.rstrip())
    return out


def shown_children(el: Element) -> list[Element | str]:
    """What an element shows: all it holds, but of closed ``details`` only the summary."""
    if el.tag != "details" or "open" in el.attrs:
        return el.children
    return [c for c in el.children if not isinstance(c, str) and c.tag == "summary"][:1]


def render(html: str) -> str:
    """The visible text of a page; empty for an empty page."""
    layouts, tables, lists = [Layout()], [], []
    # Elements are entered and left from a stack, as pages may nest deeper than Python's calls.
    # Each inherits whether it is visible, and whether text is shown at its place in a drawing.
    todo: list[tuple[bool, Element | str, bool, bool]] = [(True, c, True, True) for c in reversed(parse(html).root.children)]
    while todo:
        entering, node, visible, drawn = todo.pop()
        page = layouts[-1]
        if isinstance(node, str):
            if visible and drawn:
                page.text(node)
        elif entering:
            style = style_of(node)
            if is_removed(node, style):
                continue
            visibility = style.get("visibility", "inherit")
            if visibility in ("visible", "initial", "hidden", "collapse"):
                visible = visibility in ("visible", "initial")
            drawn = node.tag != "svg" and (drawn or node.tag in DRAWN_TEXT)
            _enter(node, layouts, tables, lists, visible)
            todo.append((False, node, visible, drawn))
            todo += [(True, c, visible, drawn) for c in reversed(shown_children(node))]
        else:
            _leave(node, layouts, tables, lists)
    return "\n".join(layouts[0].finish())


def _enter(el: Element, layouts: list[Layout], tables: list, lists: list, visible: bool) -> None:
    page, tag = layouts[-1], el.tag
    if tag == "br":
        page.end_line(keep=True)
    elif tag == "img":
        page.text(el.attrs.get("alt", "") if visible else "")
    elif tag == "text":  # stands apart from others in its drawing
        page.text(" ")
    elif tag in ("td", "th") and tables:
        layouts.append(Layout())
    elif tag in APART or tag in LINES:
        page.start_block(tag in APART and not (tag in ("ul", "ol") and lists))
    if tag in ("ul", "ol"):
        start = el.attrs.get("start", "1")
        lists.append(int(start) if tag == "ol" and re.fullmatch(r"[0-9]{1,9}", start) else None if tag == "ul" else 1)
        page.indent += 2 if tag == "ul" else 4
    elif tag == "li" and lists:
        page.mark = "" if not visible else "- " if lists[-1] is None else f"{lists[-1]}. "
        if lists[-1] is not None:
            lists[-1] += 1
    elif tag in ("blockquote", "dd"):
        page.indent += 4
    elif tag == "pre":
        page.raw += 1
    elif tag == "table":
        tables.append([])
    elif tag == "tr" and tables:
        tables[-1].append([])


def _leave(el: Element, layouts: list[Layout], tables: list, lists: list) -> None:
    page, tag = layouts[-1], el.tag
    if tag in ("td", "th") and tables:
        lines = layouts.pop().finish()
        if not tables[-1]:
            tables[-1].append([])
        tables[-1][-1].append(Cell(lines, span_of(el, "colspan", 1000), span_of(el, "rowspan", 65534)))
        return
    if tag == "table":
        layouts[-1].block(align(tables.pop()))
        return
    if tag in APART or tag in LINES:
        page.start_block(tag in APART and not (tag in ("ul", "ol") and len(lists) > 1))
    if tag == "text":
        page.text(" ")
    if tag in ("ul", "ol"):
        lists.pop()
        page.indent -= 2 if tag == "ul" else 4
    elif tag == "li":
        page.mark = ""
    elif tag in ("blockquote", "dd"):
        page.indent -= 4
    elif tag == "pre":
        page.raw -= 1


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Append ``visible_text``, the laid-out text of each page; a null page is an empty one."""

    def make():
        return lambda pages: [pa.array([render(p.decode("utf-8", "replace")) for p in pages], pa.string())]

    return map_texts(pages, "visible_text string", make, html, keep)
