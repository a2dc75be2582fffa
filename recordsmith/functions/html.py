"""Per-page HTML helper: build a small element tree and read page features.

This runs inside Arrow UDF tasks, once per captured page.  It is deliberately
small: the standard library tokenizer, the handful of HTML tree-building rules
that result pages rely on (implied ``</td>``, ``</tr>``, ``<tbody>``, void
elements, ``<p>`` and ``<li>`` auto-closing, raw ``<script>``/``<style>``), and
one function, :func:`page_features`, that reads every structure the jobs use
from one parse.  All joining, deduplication and counting happens in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
TEXT_SKIP_TAGS = frozenset(("script", "style", "template"))
CELL_TAGS = frozenset(("td", "th"))
SECTION_TAGS = frozenset(("tbody", "thead", "tfoot"))
TABLE_PARTS = frozenset(("table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"))
# Start tags that close an open <p> (HTML "close a p element" rule).
P_CLOSERS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li dd dt".split())

# Whitespace removed by JavaScript's String.prototype.trim: ASCII space and
# controls, no-break space, the Unicode space separators, line and paragraph
# separators and the byte order mark.
JS_TRIM_CHARS = ("\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                 "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff")
_WS_RUN = re.compile(r"[ \t\n\r\x0c]+")
_WS_OTHER = re.compile(r"[\t\n\r\x0c]|  ")


def clean_text(text: str) -> str:
    """Collapse runs of HTML whitespace to one space, then trim like JavaScript."""
    if _WS_OTHER.search(text):
        text = _WS_RUN.sub(" ", text)
    return text.strip(JS_TRIM_CHARS)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "doc", "idx", "end")

    def __init__(self, tag, attrs, parent, doc, idx):
        self.tag = tag
        self.attrs = attrs  # shared between elements, so never changed
        self.children = []
        self.parent = parent
        # All elements of the document in creation (document) order.  An
        # element's descendants are exactly those created while it was open:
        # doc[idx + 1:end].
        self.doc = doc
        self.idx = idx
        self.end = None

    def has_class(self, name: str) -> bool:
        cls = self.attrs.get("class")
        return bool(cls) and name in cls and name in cls.split()  # few classes are worth splitting

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        end = self.end if self.end is not None else len(self.doc)
        return self.doc[self.idx + 1:end]

    def find_all(self, tag: str):
        return [e for e in self.iter() if e.tag == tag]

    def first(self, tag: str):
        for e in self.iter():
            if e.tag == tag:
                return e
        return None

    def raw_text(self) -> str:
        children = self.children
        if len(children) == 1 and type(children[0]) is str:
            return children[0]
        parts = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    parts.append(child)
                elif child.tag not in TEXT_SKIP_TAGS:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return "".join(parts)

    def text(self) -> str:
        return clean_text(self.raw_text())

    def next_sibling_div(self):
        """The first following sibling element that is a ``div``."""
        if self.parent is None:
            return None
        seen = False
        for child in self.parent.children:
            if child is self:
                seen = True
            elif seen and isinstance(child, Element) and child.tag == "div":
                return child
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = []
        self.root = Element("#document", {}, None, self.doc, -1)
        self.stack = [self.root]
        self.open_p = 0  # open <p> elements, so most tags skip the paragraph-closing scan

    # -- stack helpers -------------------------------------------------
    def _index_in_scope(self, tags, boundary):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in boundary:
                return -1
        return -1

    def _pop_to(self, index):
        n = len(self.doc)
        for el in self.stack[index:]:
            el.end = n
            if el.tag == "p":
                self.open_p -= 1
        del self.stack[index:]

    def _pop(self):
        el = self.stack.pop()
        el.end = len(self.doc)
        if el.tag == "p":
            self.open_p -= 1

    def _push(self, tag, attrs):
        parent = self.stack[-1]
        el = Element(tag, attrs, parent, self.doc, len(self.doc))
        self.doc.append(el)
        parent.children.append(el)
        if tag in VOID_TAGS:
            el.end = el.idx + 1
        else:
            self.stack.append(el)
            if tag == "p":
                self.open_p += 1
        return el

    # -- tokenizer callbacks -------------------------------------------
    def handle_starttag(self, tag, attrs):
        attr_map = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k] = "" if v is None else v
        if tag in CELL_TAGS:
            top = self.stack[-1].tag
            if top in CELL_TAGS:
                self._pop()
            elif top != "tr":
                i = self._index_in_scope(CELL_TAGS, ("table", "tr"))
                if i > 0:
                    self._pop_to(i)
            cur = self.stack[-1].tag
            if cur == "table":
                self._push("tbody", {})
                cur = "tbody"
            if cur in SECTION_TAGS:
                self._push("tr", {})
        elif tag == "tr":
            i = self._index_in_scope(("tr",), ("table",))
            if i > 0:
                self._pop_to(i)
            else:
                i = self._index_in_scope(CELL_TAGS, ("table",))
                if i > 0:
                    self._pop_to(i)
            if self.stack[-1].tag == "table":
                self._push("tbody", {})
        elif tag in SECTION_TAGS:
            i = self._index_in_scope(SECTION_TAGS | {"tr"} | CELL_TAGS, ("table",))
            if i > 0:
                j = self._index_in_scope(("table",), ())
                if j > 0:
                    self._pop_to(j + 1)
        elif tag == "a":
            i = self._index_in_scope(("a",), TABLE_PARTS)
            if i > 0:
                self._pop_to(i)
        elif tag == "li":
            i = self._index_in_scope(("li",), ("ul", "ol", "td", "th", "table"))
            if i > 0:
                self._pop_to(i)
        elif tag == "option":
            if self.stack[-1].tag == "option":
                self._pop()
        if self.open_p and tag in P_CLOSERS:
            i = self._index_in_scope(("p",), ("button", "td", "th", "table"))
            if i > 0:
                self._pop_to(i)
        self._push(tag, attr_map)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash; void elements end anyway

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        if tag in CELL_TAGS or tag in SECTION_TAGS or tag == "tr":
            boundary = ("table",)
        elif tag == "table":
            boundary = ()
        else:
            boundary = ("td", "th", "table") if tag not in ("body", "html") else ()
        i = self._index_in_scope((tag,), boundary)
        if i > 0:
            self._pop_to(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# One regular expression cuts a page at every markup token; text lies between tokens.
_REST = r"((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>"      # attributes; a quote matters only behind an equals sign
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                                   # comment (unterminated runs to EOF)
    r"|<![^>]*>?|<\?[^>]*>?"                                # doctype, processing instruction
    r"|</([a-zA-Z][^\s/>]*)[^>]*>"                          # end tag
    r"|<([sS][cC][rR][iI][pP][tT]|[sS][tT][yY][lL][eE])(?=[\s/>])" + _REST +
    r"(.*?)(?:(?i:</\2\s*>)|\Z)"                            # raw text, with its end tag
    r"|<([a-zA-Z][^\s/>]*)" + _REST,                        # start tag
    re.S)
_ATTR = re.compile(r"([^\s/>\"'=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
# Start tags that may close or open other elements wherever they stand.
_SHAPING = SECTION_TAGS | {"li", "option"}
_NO_ATTRS = {}


def _attributes(raw: str) -> dict:
    """Attributes of a start tag; of equal names the first counts."""
    found = {}
    for name, quoted, single, bare in _ATTR.findall(raw):
        value = quoted or single or bare
        found.setdefault(name.lower(), unescape(value) if "&" in value else value)
    return found


# Short ones, such as classes, come again and again.
_short_attributes = lru_cache(2048)(_attributes)


def _feed(builder: "_TreeBuilder", html: str) -> None:
    """Cut ``html`` into tokens and build their elements in document order.

    Where a tag cannot close or open other elements, which is nearly always,
    its element is made right here; ``builder`` has the rules for the others.
    """
    doc, stack = builder.doc, builder.stack
    cut = iter([*_TOKEN.split(html), *[None] * 6])
    for text, end, raw, raw_attrs, content, tag, attrs in zip(cut, cut, cut, cut, cut, cut, cut):
        top = stack[-1]
        if text:
            top.children.append(unescape(text) if "&" in text else text)
        if end is not None:
            if top.tag != end or end == "p":
                builder.handle_endtag(end.lower())
            else:
                top.end = len(doc)
                stack.pop()
            continue
        if raw is not None:
            tag, attrs = raw, raw_attrs
        elif tag is None:
            continue
        tag, under = tag.lower(), top.tag
        given = _NO_ATTRS if not attrs else _short_attributes(attrs) if len(attrs) < 40 else _attributes(attrs)
        if tag in CELL_TAGS:
            plain = under == "tr"
        elif tag == "tr":
            plain = under in SECTION_TAGS and stack[-2].tag == "table"
        elif tag == "a":
            plain = under in TABLE_PARTS
        else:
            plain = tag != "p" and tag not in _SHAPING and not (builder.open_p and tag in P_CLOSERS)
        if not plain:
            builder.handle_starttag(tag, given.items())
            continue
        el = Element(tag, given, top, doc, len(doc))
        doc.append(el)
        top.children.append(el)
        if raw is not None:
            el.children.append(content)
            el.end = len(doc)
        elif tag in VOID_TAGS:
            el.end = len(doc)
        else:
            stack.append(el)


def parse_html(html: str) -> Element:
    """Parse ``html`` into an element tree; unclosed elements end at EOF."""
    builder = _TreeBuilder()
    _feed(builder, html)
    return builder.root


@contextmanager
def opened(html: str) -> Iterator[Element]:
    """The tree of :func:`parse_html` while it is read.

    Its elements refer to each other, so it is taken apart afterwards: it would
    otherwise fill memory until the garbage collector finds it.
    """
    root = parse_html(html)
    try:
        yield root
    finally:
        for el in root.doc:
            el.parent = None
        root.doc.clear()


def parse_html_stdlib(html: str) -> Element:
    """The same tree built with the standard library tokenizer (slower; used to verify)."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# The labels of the licensee card, in output order.
PROFILE_LABELS = (
    "Licensee Name", "Profession Name", "License Number", "Expiration Date",
    "Original Issue Date", "Current Discipline Status", "Previous Disciplinary Actions",
    "City", "State", "Postal Code", "County",
)
CARD_MARKER = "licensee name"
POSTBACK_PREFIX = "javascript:__doPostBack"


def _cell(td: Element) -> dict:
    if len(td.children) == 1 and type(td.children[0]) is str:
        return {"text": clean_text(td.children[0]), "anchor_text": None, "href": None}
    a = td.first("a")
    if a is None:
        return {"text": td.text(), "anchor_text": None, "href": None}
    return {"text": td.text(), "anchor_text": a.text(), "href": a.attrs.get("href")}


def _grid_features(grid: Element, cells: bool) -> dict:
    trs = grid.find_all("tr")
    rows = []
    for pos, tr in enumerate(trs if cells else ()):
        if pos == 0:
            continue
        tds = tr.find_all("td")
        if tds:
            rows.append({"row_pos": pos, "cells": [_cell(td) for td in tds]})
    links = []
    for a in grid.iter():
        if a.tag != "a":
            continue
        href = a.attrs.get("href")
        if href is None or not href.startswith(POSTBACK_PREFIX):
            continue
        p = a.parent
        in_cell = False
        while p is not None and p is not grid:
            if p.tag == "td":
                in_cell = True
                break
            p = p.parent
        if in_cell:
            links.append({"href": href, "text": a.text()})
    header = []
    if trs:
        header = [c.text() for c in trs[0].iter() if c.tag in ("td", "th")]
    return {"tr_count": len(trs), "rows": rows, "links": links, "header": header}


def _action_features(table: Element) -> dict:
    body_rows = []
    for section in table.iter():
        if section.tag == "tbody":
            body_rows.extend(section.find_all("tr"))
    seen = set()
    ordered = []
    for tr in body_rows:
        if id(tr) not in seen:
            seen.add(id(tr))
            ordered.append(tr)
    rows = []
    for idx, tr in enumerate(ordered):
        tds = tr.find_all("td")
        if len(tds) > 5 and tds[5].first("button") is not None:
            rows.append({
                "row_idx": idx,
                "name": tds[0].text() if len(tds) > 0 else "",
                "number": tds[1].text() if len(tds) > 1 else "",
            })
    return {"tbody_tr_count": len(ordered), "rows": rows}


def _card_pairs(card: Element) -> list:
    pairs = []
    for el in card.iter():
        if el.tag != "#document" and el.has_class("label"):
            div = el.next_sibling_div()
            pairs.append({"label": el.text(), "value": None if div is None else div.text()})
    return pairs


def page_features(html, cells=True):
    """Every structure the jobs read from one captured page; without ``cells``, grids have no ``rows``.

    Returns ``None`` for a null page.  ``grid`` is the first element with id
    ``datagrid_results``; ``action`` the first ``table.licensee-table``;
    ``card`` the first ``article.slds-card`` whose text mentions the licensee
    name (``None`` when cards exist but none matches).
    """
    if html is None:
        return None
    with opened(html) as root:
        return _read_features(root, cells)


def _read_features(root: Element, cells: bool) -> dict:
    grid = action = None
    no_results = False
    next_enabled = False
    cards = []
    for el in root.doc:
        if not el.attrs:
            continue
        tag = el.tag
        if grid is None and el.attrs.get("id") == "datagrid_results":
            grid = el
        if tag == "table" and action is None and el.has_class("licensee-table"):
            action = el
        elif tag == "div" and not no_results and el.has_class("no-results-message"):
            no_results = True
        elif tag == "article" and el.has_class("slds-card"):
            cards.append(el)
        if not next_enabled and el.has_class("nextButtonClass"):
            for b in el.iter():
                if b.tag == "button" and b.attrs.get("title") == "next" and "disabled" not in b.attrs:
                    next_enabled = True
                    break
    chosen = None
    for card in cards:
        if CARD_MARKER in _WS_RUN.sub(" ", card.raw_text()).lower():
            chosen = card
            break
    return {
        "grid": None if grid is None else _grid_features(grid, cells),
        "action": None if action is None else _action_features(action),
        "no_results": no_results,
        "next_enabled": next_enabled,
        "card_count": len(cards),
        "card": None if chosen is None else {"pairs": _card_pairs(chosen)},
    }
