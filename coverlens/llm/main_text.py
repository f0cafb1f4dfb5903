"""The main text of web pages, by composite text density.

Every node of a page's tree gets a density: its characters for each tag, lowered
where much of it is links. Text-heavy blocks collect dense children, menus don't, so
the node whose children's densities sum highest holds the article. From there the
subtree grows up to the topmost node below the body that is still as dense as the
body itself, and to the whole body where the rest of it is text as well. Elements that
are never part of an article (menus, headers, footers, adverts, comments and the like)
count for nothing and are left out of the text.

A null or empty page, or one without text, gives an empty text. Pages that stop in
the middle are read as far as they go, and repeated rows are read alike. Pages of any
length are read whole, one at a time, in time proportional to their length however deep
or broken their markup is. An empty table gives no texts. Other columns may have any name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.session import ship_package
from coverlens.sources.tables import Tables

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>?|(?P<text>[^<]++|<)""",
    re.S,
)
# The same for pages with an odd quotation mark in a tag: each tag ends at the next ">".
BROKEN_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>[^>]*+)>|<[!?/][^>]*+>?|(?P<text>[^<]++|<)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[a-z]+")

# Elements without content or an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
# Elements that hold no part of an article.
ASIDE = frozenset("head nav header footer aside form button select dialog menu script style textarea title noscript iframe template svg".split())
# A class, id or role that ends in one of these words says the same, like "post-comments"; "comments-open" says something else.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu "
    "nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
# Words that may follow them, as in "comment-list".
ASIDE_PARTS = frozenset("area block body box container form inner item links list section thread widget widgets wrap wrapper".split())
# Words before them that tell how the page around them looks, as in "has-sidebar".
STATES = frozenset("has hide is no show with without".split())
# Elements that hold the page or its article, whatever their class says.
HOLDERS = frozenset("html body main article".split())
# Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | ASIDE
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCK - {"td", "th", "tr", "tbody", "li", "dd", "dt"},
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "td": frozenset({"td", "th", "tr", "tbody"}),
    "th": frozenset({"td", "th", "tr", "tbody"}),
    "tr": frozenset({"tr", "tbody"}),
    "option": frozenset({"option"}),
}

REST = 0.5  # of the body's characters for each tag, from which the rest of it belongs to the article


class Node:
    __slots__ = ("tag", "parent", "children", "aside", "link", "chars", "tags", "link_chars", "link_tags", "first", "last", "closable")

    def __init__(self, tag: str, parent: Node | None, aside: bool, first: int):
        self.tag, self.parent, self.children = tag, parent, []
        self.aside = aside or (parent is not None and parent.aside)
        self.link = tag == "a" or (parent is not None and parent.link)
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.first = self.last = first  # pieces of text that begin and end it
        # the nearest block around it, itself included: another tag may end that without an end tag
        self.closable: Node | None = self if tag in BLOCK or tag in ENDED_BY else parent and parent.closable


def _tree(html: str) -> tuple[Node, list[tuple[str, bool]]]:
    """The page's elements, and its pieces of text in order; a piece ``("", True)`` is the edge of a block."""
    root = here = Node("", None, False, 0)
    pieces: list[tuple[str, bool]] = []
    opened: Counter[str] = Counter()
    token, at, last_end = TOKEN, 0, html.rfind(">")

    def close(node: Node) -> None:
        nonlocal here
        while here is not node.parent:
            opened[here.tag] -= 1
            here.last, here = len(pieces), here.parent

    while match := token.match(html, at):
        if match["text"] == "<" and html[at + 1 : at + 2].isalpha():
            if at > last_end:
                break  # the page stops in this tag
            token, match = BROKEN_TOKEN, BROKEN_TOKEN.match(html, at)
        at = match.end()
        if text := match["text"]:
            if not here.aside:
                pieces.append((text, False))
                size = len(text) - text.count(" ")
                here.chars += size
                here.link_chars += size if here.link else 0
        elif tag := match["tag"]:
            tag = tag.lower()
            if match["end"]:
                if opened[tag]:
                    node = here
                    while node.tag != tag:
                        node = node.parent
                    close(node)
            else:
                while here.closable and tag in ENDED_BY.get(here.closable.tag, ()):
                    close(here.closable)
                here.tags += 1
                here.link_tags += tag == "a"
                if tag == "br" or tag in VOID:
                    pieces.append((" ", False))
                else:
                    here = Node(tag, here, tag in ASIDE or (tag not in HOLDERS and _named_aside(match["attributes"])), len(pieces))
                    here.parent.children.append(here)
                    opened[tag] += 1
                    if tag in RAW:
                        stop = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
                        at = stop.start() if stop else len(html)
            if tag in BLOCK:
                pieces.append(("", True))
    while here:
        here.last, here = len(pieces), here.parent
    return root, pieces


def _named_aside(attributes: str) -> bool:
    if not attributes:
        return False
    names = (WORD.findall(name) for m in NAMED.finditer(attributes) for name in m[1].lower().split())
    return any(map(_says_aside, names))


def _says_aside(words: list[str]) -> bool:
    if not words or words[0] in STATES:
        return False
    last = len(words)
    while last > 1 and words[last - 1] in ASIDE_PARTS:
        last -= 1
    return words[last - 1] in ASIDE_NAMES


def _density(node: Node, link_share: float) -> float:
    """Characters for each tag, lowered by the part of them inside links; ``link_share`` is the whole page's."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
    return max(node.chars / tags * math.log(max(node.chars / links * tags / link_tags, 1.0) + 1) / math.log(base + 1), 0.0)


def _density_sum(node: Node, density: dict[int, float], top: Node) -> float:
    """How much dense text stands directly in a node; in the body, sections of their own don't count."""
    children = node.children
    if node is top:
        children = [child for child in children if BLOCK.isdisjoint(c.tag for c in child.children)]
    return sum(density.get(id(child), 0.0) for child in children) or density[id(node)] * 1e-6


def _text_beside(top: Node, part: Node) -> bool:
    """Whether the body holds text besides ``part``, one of its children, instead of links and scraps."""
    plain = top.chars - top.link_chars
    beside = plain - (part.chars - part.link_chars)
    tags = sum(child.tags + 1 for child in top.children if child is not part and not child.aside)
    return beside > 0 and beside / max(tags, 1) >= REST * plain / max(top.tags, 1)


def main_text(html: str) -> str:
    """The blocks of the main text, an empty line between them, with white space inside a block turned into single spaces."""
    root, pieces = _tree(html)
    nodes = [root]
    for node in nodes:
        nodes.extend(child for child in node.children if not child.aside)
    for node in reversed(nodes[1:]):
        for name in ("chars", "tags", "link_chars", "link_tags"):
            setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    share = root.link_chars / max(root.chars, 1)
    density = {id(node): _density(node, share) for node in nodes}
    top = next((node for tag in ("body", "html") for node in nodes if node.tag == tag), root)
    inside = [node for node in nodes if node is top or (node is not root and node.tag not in ("html", "body"))]
    best = max(inside, key=lambda n: _density_sum(n, density, top))
    chosen, node = best, best
    while node.parent and node is not top:
        if density[id(node)] >= density[id(top)]:
            chosen = node
        if node.parent is top and _text_beside(top, node):
            chosen = top
        node = node.parent
    return _joined(pieces[chosen.first : chosen.last])


def _joined(pieces: list[tuple[str, bool]]) -> str:
    blocks, parts = [], []
    for text, edge in [*pieces, ("", True)]:
        if edge:
            if block := " ".join(unescape("".join(parts)).split()):
                blocks.append(block)
            parts = []
        else:
            parts.append(text)
    return "\n\n".join(blocks)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            texts = [main_text(html.as_py() or "") for html in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole page and its length ``n_chars``."""
    ship_package(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = rows.mapInArrow(_extracted, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def corpus_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(Tables(spark, folder).read("pages"))
