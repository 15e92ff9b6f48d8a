"""A small HTML tree builder for extracting fields from stored pages.

It runs inside ``mapInArrow`` tasks, one page at a time, on top of the
standard library tokenizer (``html.parser``), and applies the parts of the
HTML5 tree-construction rules that matter for text extraction:

* a new ``p`` or block element (``div``, ``article``, headings, lists, tables,
  ...) closes an open ``p``; ``</p>`` with no open ``p`` makes an empty one;
* end tags of block elements close everything opened inside them; an end tag
  with no matching open element is ignored;
* ``li``, ``dd``/``dt``, ``tr`` and ``td``/``th`` close their open siblings;
* an end tag of a table or of one of its parts closes the cells left open inside;
* a comment ends a text node, and CR LF or CR is read as LF;
* void elements (``br``, ``img``, ``meta``, ...) never hold children;
* ``script`` and ``style`` content is kept out of the text;
* character references are decoded.

Elements are listed in document order, so "the first X after Y" is an index scan.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
    "header hgroup main menu nav ol p section summary ul h1 h2 h3 h4 h5 h6 pre listing form table hr xmp "
    "li dd dt plaintext".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
TABLE_PARTS = frozenset("table caption colgroup tbody thead tfoot tr td th".split())
TABLE_SCOPE = frozenset(("html", "table", "template"))
BUTTON_SCOPE = SCOPE_BOUNDARY | {"button"}
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption center col "
    "colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 "
    "h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav "
    "noembed noframes noscript object ol p param plaintext pre script section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "index", "end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent
        self.index = 0  # position in document order
        self.end = 0  # index of the last element inside it

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def strings(self):
        """Text nodes inside the element, in order; script and style text excluded."""
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, str):
                    yield c
                elif c.tag not in RAW_TEXT:
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()

    def text(self) -> str:
        return "".join(self.strings())


class Document:
    """The parsed tree with its elements in document order."""

    def __init__(self, root: Element, elements: list[Element]):
        self.root = root
        self.elements = elements

    def find_all(self, tag: str, within: Element | None = None, start: int = 0, **attrs) -> list[Element]:
        """Elements named ``tag`` in document order.

        ``within`` limits the search to an element's descendants; ``start`` skips
        elements before that index; ``class_`` matches one class token.
        """
        lo, hi = start, len(self.elements) - 1
        if within is not None:
            lo, hi = max(lo, within.index + 1), within.end
        cls = attrs.pop("class_", None)
        out = []
        for el in self.elements[lo : hi + 1]:
            if el.tag != tag:
                continue
            if cls is not None and not el.has_class(cls):
                continue
            if any(el.attrs.get(k) != v for k, v in attrs.items()):
                continue
            out.append(el)
        return out

    def find(self, tag: str, within: Element | None = None, start: int = 0, **attrs) -> Element | None:
        found = self.find_all(tag, within, start, **attrs)
        return found[0] if found else None

    def find_next(self, el: Element, tag: str, text: str | None = None) -> Element | None:
        """The first ``tag`` element after ``el`` starts (its descendants included)."""
        for cand in self.elements[el.index + 1 :]:
            if cand.tag == tag and (text is None or cand.text() == text):
                return cand
        return None

    def remove(self, el: Element) -> None:
        """Detach an element and its content from the tree (document order kept for the rest).

        Removed elements get index -1; removing one of them again does nothing.
        """
        if el.index < 0:
            return
        if el.parent is not None:
            el.parent.children = [c for c in el.parent.children if c is not el]
        lo, hi = el.index, el.end
        for e in self.elements[lo : hi + 1]:
            e.index = -1
        self.elements = self.elements[:lo] + self.elements[hi + 1 :]
        for i, e in enumerate(self.elements):
            e.index = i
        _renumber_ends(self.root, self.elements)


def _renumber_ends(root: Element, elements: list[Element]) -> None:
    # Descendants of an element are contiguous in document order, so walking
    # backwards lets every element pass its last index up to its parent.
    for e in elements:
        e.end = e.index
    for e in reversed(elements):
        p = e.parent
        if p is not None and p is not root and p.end < e.end:
            p.end = e.end


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]
        self.open: Counter[str] = Counter()  # open elements by name, so most searches of the stack are spared
        self.elements: list[Element] = []
        self.after_comment = False

    # -- helpers ---------------------------------------------------------
    def _pop(self) -> Element:
        el = self.stack.pop()
        self.open[el.tag] -= 1
        return el

    def _in_scope(self, tag: str, boundary=SCOPE_BOUNDARY) -> bool:
        if not self.open[tag]:
            return False
        for el in reversed(self.stack):
            if el.tag == tag:
                return True
            if el.tag in boundary:
                return False
        return False

    def _pop_until(self, tags) -> None:
        while len(self.stack) > 1:
            el = self._pop()
            if el.tag in tags:
                return

    def _close_p(self) -> None:
        if self._in_scope("p", BUTTON_SCOPE):
            self._pop_until({"p"})

    def _insert(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self.stack[-1]
        el = Element(tag, attrs, parent)
        el.index = len(self.elements)
        self.elements.append(el)
        parent.children.append(el)
        return el

    # -- tokenizer callbacks ---------------------------------------------
    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._pop()
        if tag == "li":
            self._close_siblings({"li"}, {"ul", "ol"})
        elif tag in ("dd", "dt"):
            self._close_siblings({"dd", "dt"}, {"dl"})
        elif tag == "tr":
            self._close_siblings({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"})
        elif tag in ("td", "th"):
            self._close_siblings({"td", "th"}, {"tr", "table"})
        el = self._insert(tag, attrs)
        if tag not in VOID:
            self.stack.append(el)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self._pop()

    def _close_siblings(self, tags, container) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        for el in reversed(self.stack):
            if el.tag in tags:
                self._pop_until({el.tag})
                return
            if el.tag in container or el.tag in SCOPE_BOUNDARY:
                return

    def handle_endtag(self, tag):
        if tag in ("html", "body", "head"):
            return
        if tag == "p":
            if not self._in_scope("p", BUTTON_SCOPE):
                self._insert("p", {})
                return
            self._pop_until({"p"})
            return
        if tag in HEADINGS:
            if any(self._in_scope(h) for h in HEADINGS):
                self._pop_until(HEADINGS)
            return
        if tag in SPECIAL or tag in FORMATTING:
            if self._in_scope(tag, TABLE_SCOPE if tag in TABLE_PARTS else SCOPE_BOUNDARY):
                self._pop_until({tag})
            return
        # Any other end tag: close the nearest open element of that name unless
        # a special element lies in between.
        if not self.open[tag]:
            return
        for el in reversed(self.stack):
            if el.tag == tag:
                self._pop_until({tag})
                return
            if el.tag in SPECIAL:
                return

    def handle_comment(self, data):
        self.after_comment = True

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str) and not self.after_comment:
            parent.children[-1] += data
        else:
            parent.children.append(data)
        self.after_comment = False


def parse(html: str) -> Document:
    """Parse one page into a ``Document``."""
    b = _Builder()
    b.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
    b.close()
    _renumber_ends(b.root, b.elements)
    return Document(b.root, b.elements)
