"""Pages read from HTML files: missing files are skipped, copies stay separate."""

from __future__ import annotations

import os

import pytest

from coverlens.operators.extract import extract_listings, union_listings
from coverlens.sources.pages import pages_from_files

PAGE = (
    '<div data-item-id="1"><a data-marker="item-title" href="/i/1">Roller</a>'
    '<span data-marker="item-location">Казань</span></div>\r\n'
    '<div data-item-id="2"><a data-marker="item-title" href="/i/2">Idler</a></div>'
)


def write(folder, name, content):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(content)
    return path


def test_same_page_in_two_files_and_missing_file(spark, scratch):
    a = write(scratch, "a.html", PAGE.encode("utf-8"))
    b = write(scratch, "b.html", PAGE.encode("utf-8"))
    pages = pages_from_files(spark, [a, b, os.path.join(scratch, "missing.html")])
    assert sorted(r.html for r in pages.collect()) == [PAGE.replace("\r\n", "\n")] * 2
    listings = extract_listings(pages, ("page_id",)).collect()
    assert len(listings) == 4
    assert sorted((r.ad_id, r.title, r.url, r.region) for r in listings)[:2] == [
        ("1", "Roller", "/i/1", "Казань"),
        ("1", "Roller", "/i/1", "Казань"),
    ]


def test_no_paths_give_no_rows(spark):
    assert pages_from_files(spark, []).count() == 0


def test_invalid_utf8_fails_the_job(spark, scratch):
    # deliberately corrupted bytes, made up for the test
    bad = write(scratch, "bad.html", b'<div data-item-id="1">\xff\xfe</div>')
    with pytest.raises(Exception):
        pages_from_files(spark, [bad]).collect()


def test_union_keeps_sets_apart(spark, scratch):
    a = write(scratch, "a.html", PAGE.encode("utf-8"))
    one = pages_from_files(spark, [a])
    rows = union_listings([one, one]).collect()
    assert len(rows) == 4
    assert len({(r.page_id, r.card_pos) for r in rows}) == 4
