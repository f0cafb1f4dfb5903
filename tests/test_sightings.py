"""Reports on listings seen over time, on a few listings made up for the test."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from coverlens.operators import registry

DAY1, DAY2, DAY4 = datetime(2026, 9, 1, 10), datetime(2026, 9, 2, 9), datetime(2026, 9, 4, 12)


@pytest.fixture(scope="module")
def sighted(spark):
    rows = [
        (1, 10, 0, DAY1, "a", "pump"),
        (1, 10, 1, DAY1, "b", "hose"),
        (1, 11, 0, DAY1, "a", "pump"),
        (2, 20, 0, DAY2, "a", "pump"),
        (2, 21, 0, DAY4, "c", "belt"),
        (2, 22, 0, DAY4, "d", "belt"),
    ]
    return spark.createDataFrame(rows, "run_id bigint, snapshot_id bigint, card_pos int, fetched_at timestamp, ad_id string, title string")


def test_new_listings_per_day(sighted):
    found = {tuple(r) for r in registry.new_listings_per_day(sighted).collect()}
    assert found == {(date(2026, 9, 1), 2, 2, 3), (date(2026, 9, 2), 0, 1, 1), (date(2026, 9, 4), 2, 2, 2)}


def test_listing_age(spark, sighted):
    crawls = spark.createDataFrame([(1, "pumps"), (2, "belts")], "run_id bigint, search_query string")
    found = registry.listing_age(sighted, crawls, F.lit(DAY4)).collect()
    # a day is over only after 24 hours
    assert {(r.ad_id, r.age_days, r.idle_days, r.runs, r.queries) for r in found} == {("a", 0, 2, 2, 2), ("b", 0, 3, 1, 1), ("c", 0, 0, 1, 1), ("d", 0, 0, 1, 1)}


def test_titles_to_classify_and_hit_rate(spark, sighted):
    known = spark.createDataFrame([("pump",), ("pump",), (None,)], "raw_item string")
    assert {tuple(r) for r in registry.titles_to_classify(sighted, known).collect()} == {("hose", 1, 10), ("belt", 2, 21)}
    rates = {r.run_id: (r.listings, r.known_listings, r.titles, round(r.hit_share, 3)) for r in registry.cache_hit_rate(sighted, known).collect()}
    assert rates == {1: (3, 2, 2, 0.667), 2: (3, 1, 2, 0.333)}
