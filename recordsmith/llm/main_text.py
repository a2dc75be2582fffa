"""The main text of a web page, found by scoring the page's tree.

Every paragraph earns points for its length and its commas, discounted by how
much of it is link text, and passes them to its ancestors, less with each
level.  The container with most points is the article.  Whatever reads like
prose beside it belongs to it, however short; a surrounding ``article`` or ``main``
element names the whole article and wins over its parts.  Menus, headers,
footers, sidebars, forms, adverts, notices and reader comments never count.

Many names of such surroundings are ordinary words too ("discussion", "side
effects").  Inside the article, an element with such a name is left out only if
it also reads like boilerplate; a heading never is.  A form, or an element with a
plain name of surroundings, may also be a frame around the whole page.  What it
holds tells: an article of its own, or (for a form) most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from recordsmith.llm.text import read_table

# A quoted value may hold ">".  The possessive repeats never look back.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Names that sites give to what surrounds an article; compared with whole parts of class, id and role.
_ASIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar side aside menu "
    "nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead header comment comments comentarios "
    "disqus respond replies reply discussion cookie cookies consent gdpr notice notices popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended recommendations widget toolbar search "
    "complementary contentinfo dialog alert skip".split())
# Those that hardly name anything else: as part of a class, or as a whole id, since ids are often made from titles.
_CERTAIN = frozenset(
    "ad ads advert adverts advertisement sponsored sidebar navbar breadcrumb breadcrumbs pagination pager masthead comment comments "
    "comentarios disqus consent gdpr popup newsletter subscribe signup promo promotion".split())
# Beside one of those in a class, these say how a page is laid out: "no-sidebar", "comments-open".
_STATES = frozenset("no not none has have with without is are open closed enabled disabled layout".split())
_ROLES = frozenset("banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
_SENTENCE = re.compile(r"""[.!?…。！？؟।]["'”’»)\]]*(?:\s|\Z)|[。！？]""")
_RAW = frozenset(("script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "math", "select", "button",
                  "object", "canvas", "audio", "video", "xmp", "noembed", "noframes"))
_OUTSIDE = frozenset(("nav", "footer", "aside", "menu", "dialog", "head"))
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meta link base nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr area source track param embed".split())
_VOID = frozenset(("br", "hr"))
_TEXT = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd", "td", "th", "figcaption"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_TABLE_PARTS = frozenset(("tr", "thead", "tbody", "tfoot", "caption"))
# An opening tag on the left ends an open element on the right, up to the nearest container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset(("ul", "ol", "dl", "table"))


class Node:
    __slots__ = ("tag", "parent", "outside", "score", "chars", "linked", "named", "doubt", "sentence", "frame", "held",
                 "holds_article")

    def __init__(self, tag: str, parent: "Node | None", outside: bool, doubtful: bool = False, suspect: bool = False):
        self.tag, self.parent, self.outside = tag, parent, outside
        self.score = self.chars = self.linked = 0.0
        self.named = tag in ("article", "main") or bool(parent and parent.named)
        # The nearest element, from this one up, whose name may mean surroundings.
        self.doubt = self if doubtful else parent and parent.doubt
        self.sentence = False
        # The nearest element, from this one up, that is either a frame around the page or surroundings.
        self.frame = self if suspect else parent and parent.frame
        self.held, self.holds_article = 0, False
        if tag in ("article", "main") and not suspect:
            for frame in self.frames():
                frame.holds_article = True

    def frames(self) -> "Iterator[Node]":
        frame = self.frame
        while frame:
            yield frame
            frame = frame.parent and frame.parent.frame

    def boilerplate(self) -> bool:
        """Whether the content of an element with a doubtful name looks like surroundings: links, or hardly any prose."""
        prose = self.sentence or self.chars - self.linked >= 80 or self.tag in _TEXT or self.tag in _TABLE_PARTS
        return self.linked >= 0.5 * self.chars or not prose


def _place(tag: str, attributes: str, parent: Node) -> tuple[bool, bool, bool]:
    """Whether an element is outside of the article, has a name that leaves that in doubt, or must be judged by what it holds."""
    if parent.outside or tag in _OUTSIDE or tag == "header" and not parent.named:
        return True, False, False
    if tag in ("body", "html", "main") or tag in _HEADINGS:
        return False, False, False
    doubtful, suspect = False, tag == "form"
    for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        kind, value = kind.lower(), "".join(values).lower()
        if kind == "role" and value.strip() in _ROLES:
            return True, False, False
        for name in value.split():
            parts = [part for part in re.split(r"[^a-z]+", name) if part]
            if not _STATES.isdisjoint(parts):
                continue
            certain = parts if kind == "class" else ["".join(parts)] if kind == "id" else []
            # Two such words and no other name surroundings as well: "cookie-notice".
            suspect = suspect or not _CERTAIN.isdisjoint(certain) or len(parts) > 1 and _ASIDE.issuperset(parts)
            doubtful = doubtful or not _ASIDE.isdisjoint(parts)
    if tag == "article":
        return False, False, suspect
    return False, doubtful and not suspect, suspect


def _is_surrounding(frame: Node, total: int) -> bool:
    """Whether an element with a name of surroundings is no frame around the page; ``total`` is the page's text."""
    if frame.parent.named:
        return True
    return not frame.holds_article and (frame.tag != "form" or frame.held < 0.5 * total)


def _blocks(page: str) -> list[tuple[Node, str, int]]:
    """(element, text, characters inside links) of each block outside of menus and the like."""
    here = root = Node("", None, False)
    blocks, parts, linked, link, at = [], [], 0, 0, 0

    def end_block() -> None:
        nonlocal parts, linked
        if parts and not here.outside:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append((here, text, min(linked, len(text))))
                for frame in here.frames():
                    frame.held += len(text)
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if link:
            linked += len(text)

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
        elif tag in _INLINE:
            if tag == "a":
                link = not closing
        elif tag in _VOID:
            add(" ")
        elif closing:
            end_block()
            node = here
            while node is not root and node.tag != tag:
                node = node.parent
            here, link = (node.parent, 0) if node is not root else (here, link)
        else:
            end_block()
            link = 0
            if here.tag == "p":
                here = here.parent
            node, ends = here, _CLOSES.get(tag, ())
            while ends and node is not root and node.tag not in _SCOPES:
                if node.tag in ends:
                    here = node.parent
                node = node.parent
            here = Node(tag, here, *_place(tag, attributes, here))
    add(page[at:])
    end_block()
    total = sum(len(text) for _, text, _ in blocks)
    surroundings = {frame for node, _, _ in blocks for frame in node.frames() if _is_surrounding(frame, total)}
    return [block for block in blocks if surroundings.isdisjoint(block[0].frames())] if surroundings else blocks


def _container(node: Node) -> Node:
    while node.tag in _TEXT and node.parent:
        node = node.parent
    return node


def _doubts(node: Node) -> Iterator[Node]:
    """The elements around a block, itself included, whose names may mean surroundings."""
    while doubt := node.doubt:
        yield doubt
        if not (node := doubt.parent):
            return


def main_text(page: str | None) -> str:
    """The article's blocks joined by single spaces; empty if the page has none."""
    blocks = _blocks(page) if page else []
    for node, text, linked in blocks:
        sentence = linked < 0.5 * len(text) and bool(_SENTENCE.search(text)) if node.doubt else False
        for doubt in _doubts(node):
            doubt.chars += len(text)
            doubt.linked += linked
            doubt.sentence = doubt.sentence or sentence
    left_out = {doubt for node, _, _ in blocks for doubt in _doubts(node) if doubt.boilerplate()}
    blocks = [block for block in blocks if left_out.isdisjoint(_doubts(block[0]))]
    for node, _, _ in blocks:
        for doubt in _doubts(node):
            doubt.chars = doubt.linked = 0.0
    # Outside of an article element, doubtful parts cannot be the article, unless there is nothing else.
    clear = [block for block in blocks if all(doubt.named for doubt in _doubts(block[0]))] or blocks
    for node, text, linked in clear:
        points = (min(len(text) / 100, 3) + sum(map(text.count, ",،、，")) + 0.1) * (1 - linked / len(text))
        share, above = 1.0, _container(node)
        while above:
            above.score += points * share
            above.chars += len(text)
            above.linked += linked
            above, share = above.parent, share * 0.6
    if not blocks:
        return ""
    weigh = lambda node: node.score * (1 - node.linked / max(1, node.chars))
    best = max((_container(node) for node, _, _ in clear), key=weigh)
    named = best
    while named and named.tag not in ("article", "main"):
        named = named.parent
    best = named or best

    around, above = set(), best.parent
    while above:
        around.add(above)
        above = above.parent

    def belongs(node: Node, text: str, linked: int) -> bool:
        top = node
        while top is not best and top not in around and top.parent not in around:
            top = top.parent
        if top is best:
            return True
        if named or node.doubt:
            return False
        if top in around or top.tag in _TEXT:
            return linked < 0.25 * len(text)
        # Among links, only sentences are prose.
        return top.linked < 0.25 * top.chars or linked < 0.25 * len(text) and bool(_SENTENCE.search(text))

    return " ".join(text for node, text, linked in blocks if belongs(node, text, linked))


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    A null, empty or text-free page has an empty text.  Repeated rows and null
    ids stay as they are.
    """
    return pages.select("page_id", "url", F.arrow_udf(_main_texts, StringType())(F.col("html").cast("string")).alias("text"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
