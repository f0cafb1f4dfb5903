"""Card extraction from single pages, and through Spark on a small page table."""

from __future__ import annotations

import time

import pytest

from coverlens.operators.extract import extract_listings, rejected_cards, snapshot_health
from coverlens.operators.html_cards import parse_cards


def card(ad_id="42", title='<a data-marker="item-title" href="/item/42">Track roller</a>', rest=""):
    return f'<div data-item-id="{ad_id}">{title}{rest}</div>'


FULL = card(rest='<span data-marker="item-location">Казань</span><p data-marker="item-price">7 500₽</p>')


def kept(html):
    return [c for c in parse_cards(html) if c.reason is None]


def test_two_full_cards_in_document_order():
    cards = kept(FULL + card("43", '<a data-marker="item-title" href="/item/43">Idler</a>'))
    assert [(c.ad_id, c.title, c.url, c.card_pos) for c in cards] == [
        ("42", "Track roller", "/item/42", 0),
        ("43", "Idler", "/item/43", 1),
    ]
    assert cards[0].region == "Казань" and cards[0].price == "7 500₽"


def test_title_only_leaves_region_and_price_empty():
    (c,) = kept(card())
    assert (c.region, c.price) == ("", "")


def test_no_cards():
    assert parse_cards("<html><body><p>nothing here</body></html>") == []


def test_title_marker_on_div_wrapping_link():
    (c,) = kept(card(title='<div data-marker="item-title"><a href="/x/1">Pump</a></div>'))
    assert (c.title, c.url) == ("Pump", "/x/1")


def test_rejected_cards_and_reasons():
    html = card("", "<h3 data-marker='item-title'>x</h3>") + card("7", "") + card("8", "<h3 data-marker='item-title'> &nbsp;\n</h3>")
    assert [(c.ad_id, c.reason) for c in parse_cards(html)] == [
        ("", "empty_id"),
        ("7", "no_title"),
        ("8", "blank_title"),
    ]


def test_single_space_id_is_valid_and_kept_verbatim():
    (c,) = kept(card(" "))
    assert c.ad_id == " "


def test_unicode_is_preserved():
    title = '<h3 data-marker="item-title">Фильтр 密封件 Ке́</h3>'
    (c,) = kept(card(title=title))
    assert c.title == "Фильтр 密封件 Ке́"


def test_price_text_stays_as_written():
    (c,) = kept(card(rest='<p data-marker="item-price">1 500 000₽</p>'))
    assert c.price == "1 500 000₽"


def test_pieces_join_without_separator():
    (c,) = kept(card(title='<h3 data-marker="item-title">Pump <b>CAT</b></h3>'))
    assert c.title == "PumpCAT"


def test_enclosing_link_is_ignored():
    html = '<div data-item-id="5"><a href="/o"><span data-marker="item-title">T</span></a></div>'
    (c,) = kept(html)
    assert c.url == ""


def test_nested_cards_outer_first_and_outer_takes_inner_fields():
    html = (
        '<div data-item-id="o"><h3 data-marker="item-title">outer</h3>'
        '<div data-item-id="i"><h3 data-marker="item-title">inner</h3>'
        '<span data-marker="item-location">R</span></div></div>'
    )
    cards = kept(html)
    assert [(c.ad_id, c.title, c.region) for c in cards] == [("o", "outer", "R"), ("i", "inner", "R")]


def test_lenient_markup():
    html = (
        "<script>var s = '</p><div data-item-id=\"x\">';</script>"
        '<div data-item-id="9"><p data-marker="item-price">100<ul><li>a<li>b</ul>'
        '<h3 data-marker="item-title">A<!-- c -->B</h3></div>'
    )
    (c,) = kept(html)
    assert (c.ad_id, c.title, c.price) == ("9", "AB", "100")


def test_entities_and_crlf():
    html = card(title='<h3 data-marker="item-title">\r\n"A" &amp; K&deg;\r\n</h3>')
    (c,) = kept(html)
    assert c.title == '"A" & K°'


def test_extraction_through_spark_skips_unreadable_and_repeats(spark):
    # made-up pages for the test: a full page, its repeated save, an empty
    # file, an unreadable file and a page with only rejected cards
    rows = [
        (1, 10, FULL.replace("\n", "\r\n")),
        (2, 10, FULL),
        (3, 10, ""),
        (4, 10, None),
        (5, 11, card("", "<h3 data-marker='item-title'>x</h3>")),
    ]
    pages = spark.createDataFrame(rows, "snapshot_id bigint, run_id bigint, html string")
    got = sorted(tuple(r) for r in extract_listings(pages).collect())
    assert got == [
        (1, 10, 0, "42", "Track roller", "/item/42", "Казань", "7 500₽"),
        (2, 10, 0, "42", "Track roller", "/item/42", "Казань", "7 500₽"),
    ]
    assert [tuple(r) for r in rejected_cards(pages).collect()] == [(5, 11, 0, "", "empty_id")]
    health = {r.snapshot_id: (r.status, r.cards, r.listings, r.rejected, r.duplicate_of) for r in snapshot_health(pages).collect()}
    assert health == {
        1: ("ok", 1, 1, 0, None),
        2: ("ok", 1, 1, 0, 1),
        3: ("empty", 0, 0, 0, None),
        4: ("unreadable", 0, 0, 0, None),
        5: ("ok", 1, 0, 1, None),
    }


def test_quarantine_keeps_unreadable_and_repeated_pages(spark):
    from coverlens.operators.extract import quarantined_pages

    rows = [(1, 10, FULL), (2, 10, FULL), (3, 10, None), (4, 10, card("9"))]
    pages = spark.createDataFrame(rows, "snapshot_id bigint, run_id bigint, html string")
    got = sorted(r.snapshot_id for r in quarantined_pages(snapshot_health(pages)).collect())
    assert got == [2, 3]


@pytest.mark.parametrize("tags", ["<b>", "<div>", "<li><b>", "<b></i>x", '<div data-item-id="1"><b data-marker="item-price">'])
def test_time_grows_with_the_number_of_tags(tags):
    def seconds(n):
        start = time.perf_counter()
        parse_cards(tags * n)
        return time.perf_counter() - start

    seconds(2000)
    assert seconds(100_000) < 30 * max(seconds(10_000), 0.02)
