"""Listing cards from one saved result page.

A card is any element carrying a ``data-item-id`` attribute. Its title,
region and price are the text of its first descendant whose ``data-marker``
is ``item-title``, ``item-location`` or ``item-price``. The page is parsed
leniently, the way a browser recovers from sloppy markup: ``<p>`` and
``<li>`` close implicitly, void elements never open, script and style bodies
are text, and end tags that match nothing are ignored.

This module is the per-row helper behind the extraction operators; Spark
partitions the pages and calls :func:`parse_cards` once per page inside an
Arrow batch.
"""

from __future__ import annotations

from bisect import bisect_right
from html.parser import HTMLParser
from typing import NamedTuple

CARD_ATTR = "data-item-id"
MARKER_ATTR = "data-marker"

# data-marker values of the card fields, and the field each one fills
FIELD_MARKERS = {"item-title": "title", "item-location": "region", "item-price": "price"}

# Elements that never have content or an end tag.
VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Elements whose body is text, not markup, and is left out of extracted text.
RAW_TEXT = frozenset(("script", "style"))

# Start tags that implicitly close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol "
    "p pre section summary table ul".split()
)

# Elements with their own structural role; an unmatched phrasing end tag stops at them.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script search section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)

# Elements that bound the search for an open element to close.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
# Open table parts that the start of another one ends.
TABLE_ENDS = {
    "td": frozenset(("td", "th", "caption")),
    "th": frozenset(("td", "th", "caption")),
    "tr": frozenset(("td", "th", "tr", "caption")),
    "tbody": frozenset(("td", "th", "tr", "tbody", "thead", "tfoot", "caption")),
    "thead": frozenset(("td", "th", "tr", "tbody", "thead", "tfoot", "caption")),
    "tfoot": frozenset(("td", "th", "tr", "tbody", "thead", "tfoot", "caption")),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Reasons a card yields no listing.
EMPTY_ID = "empty_id"
NO_TITLE = "no_title"
BLANK_TITLE = "blank_title"


class Card(NamedTuple):
    """One element carrying ``data-item-id``, in document order."""

    card_index: int
    card_pos: int | None
    ad_id: str
    title: str
    url: str
    region: str
    price: str
    reason: str | None


class _Element:
    __slots__ = ("tag", "first", "last", "link", "href")

    def __init__(self, tag: str):
        self.tag = tag
        self.first: int | None = None  # its pieces of text, if it is a field of a card
        self.last = 0
        self.link: _Element | None = None
        self.href: str | None = None


class _CardParser(HTMLParser):
    """Keeps, besides the open elements, where those of each tag are, and which cards and fields
    still lack something. So a tag costs the same however deep it is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.places: dict[str, list[int]] = {}  # of the open elements of each tag, in the stack
        self.special: list[int] = []
        self.walls: list[int] = []  # places that end the search for an open list item
        self.lacking: dict[str, list[tuple[int, dict]]] = {field: [] for field in FIELD_MARKERS.values()}
        self.unlinked: list[tuple[int, _Element]] = []
        self.open_fields = 0
        self.cards: list[dict] = []
        self.pending: list[str] = []
        self.texts: list[str] = []  # inside fields

    def updatepos(self, i: int, j: int) -> int:
        # Positions only serve error messages; skipping the line counting
        # saves a pass over every piece of the page.
        return j

    # text handling ---------------------------------------------------------

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1].tag in RAW_TEXT:
            return
        self.pending.append(data)

    def _flush(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending).strip()
        self.pending.clear()
        if text and self.open_fields:
            self.texts.append(text)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()

    # tree building ---------------------------------------------------------

    def _pop_through(self, index: int) -> None:
        for element in self.stack[index:]:
            self.places[element.tag].pop()
            if element.first is not None:
                element.last = len(self.texts)
                self.open_fields -= 1
        del self.stack[index:]
        for waiting in (*self.lacking.values(), self.unlinked):
            while waiting and waiting[-1][0] >= index:
                waiting.pop()
        for places in (self.special, self.walls):
            while places and places[-1] >= index:
                places.pop()

    def _last(self, tag: str) -> int:
        """The place of the innermost open element with the tag, -1 if there is none."""
        places = self.places.get(tag)
        return places[-1] if places else -1

    def _find_in_scope(self, tag: str, extra_bounds: frozenset = frozenset()) -> int:
        found = self._last(tag)
        return found if found >= 0 and all(self._last(bound) <= found for bound in SCOPE | extra_bounds) else -1

    def _close_p(self) -> None:
        i = self._find_in_scope("p", frozenset(("button",)))
        if i >= 0:
            self._pop_through(i)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._flush()
        if tag in CLOSES_P:
            self._close_p()
        if tag == "li":
            self._close_list_item(("li",))
        elif tag in ("dd", "dt"):
            self._close_list_item(("dd", "dt"))
        elif tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self._pop_through(len(self.stack) - 1)
        elif tag in TABLE_ENDS:
            self._close_in_table(TABLE_ENDS[tag])
        elif tag in ("option", "optgroup") and self.stack and self.stack[-1].tag == "option":
            self._pop_through(len(self.stack) - 1)
        elif tag == "a":
            i = self._find_in_scope("a")
            if i >= 0:
                self._pop_through(i)

        attributes: dict[str, str] = {}
        for name, value in attrs:
            if name not in attributes:
                attributes[name] = "" if value is None else value
        element = _Element(tag)
        place = len(self.stack)

        # The new element is a descendant of every open card.
        marker = attributes.get(MARKER_ATTR)
        field = FIELD_MARKERS.get(marker) if marker is not None else None
        is_field = field is not None and bool(self.lacking[field])
        if is_field:
            for _, card in self.lacking[field]:
                card[field] = element
            self.lacking[field].clear()
        if tag == "a":
            for _, open_element in self.unlinked:
                open_element.link = element
            self.unlinked.clear()
            element.href = attributes.get("href", "")
        if CARD_ATTR in attributes:
            card = {"ad_id": attributes[CARD_ATTR], "title": None, "region": None, "price": None}
            self.cards.append(card)

        if is_field:
            element.first = element.last = len(self.texts)
        if tag in VOID:
            return
        if is_field:
            self.open_fields += 1
            self.unlinked.append((place, element))
        if CARD_ATTR in attributes:
            for waiting in self.lacking.values():
                waiting.append((place, card))
        self.stack.append(element)
        self.places.setdefault(tag, []).append(place)
        if tag in SPECIAL:
            self.special.append(place)
            if tag not in ("address", "div", "p"):
                self.walls.append(place)

    def _close_in_table(self, names: frozenset[str]) -> None:
        """End the outermost open element of ``names`` inside the nearest table."""
        table = max(self._last("table"), self._last("template"))
        inside = []
        for places in (self.places.get(name, []) for name in names):
            at = bisect_right(places, table)
            inside += places[at : at + 1]
        if inside:
            self._pop_through(min(inside))

    def _close_list_item(self, names: tuple[str, ...]) -> None:
        found = max(map(self._last, names))
        if found >= 0 and (not self.walls or self.walls[-1] <= found):
            self._pop_through(found)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag in VOID:
            return
        if tag == "p":
            self._close_p()
            return
        if tag == "li":
            i = self._find_in_scope("li", frozenset(("ol", "ul")))
            if i >= 0:
                self._pop_through(i)
            return
        if tag in SPECIAL:
            i = self._find_in_scope(tag)
            if i >= 0:
                self._pop_through(i)
            return
        found = self._last(tag)
        if found >= 0 and (not self.special or self.special[-1] < found):
            self._pop_through(found)

    def close(self) -> None:
        super().close()
        self._flush()
        self._pop_through(0)

    def text(self, element: _Element | None) -> str:
        return "" if element is None or element.first is None else "".join(self.texts[element.first : element.last])


def _url(title_element: _Element | None) -> str:
    if title_element is None:
        return ""
    if title_element.tag == "a":
        return title_element.href or ""
    if title_element.link is not None:
        return title_element.link.href or ""
    return ""


def parse_cards(html: str) -> list[Card]:
    """Every card element of a page, kept or rejected, in document order.

    Windows line ends become ``\\n`` first. ``card_pos`` numbers the kept
    cards from 0 and is ``None`` for rejected ones, whose ``reason`` says why.
    """
    parser = _CardParser()
    parser.feed(html.replace("\r\n", "\n"))
    parser.close()
    out: list[Card] = []
    kept = 0
    for index, card in enumerate(parser.cards):
        title_element = card["title"]
        title = parser.text(title_element)
        if card["ad_id"] == "":
            reason = EMPTY_ID
        elif title_element is None:
            reason = NO_TITLE
        elif title == "":
            reason = BLANK_TITLE
        else:
            reason = None
        pos = None
        if reason is None:
            pos = kept
            kept += 1
        out.append(
            Card(
                card_index=index,
                card_pos=pos,
                ad_id=card["ad_id"],
                title=title,
                url=_url(title_element),
                region=parser.text(card["region"]),
                price=parser.text(card["price"]),
                reason=reason,
            )
        )
    return out
