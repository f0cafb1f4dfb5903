"""The crawl plan against choosing one crawl at a time."""

import os
from collections import defaultdict

import pytest

from coverlens.operators.crawl_plan import crawl_keys, crawl_plan
from coverlens.sources.tables import SCHEMAS, Tables


def one_at_a_time(covers):
    """``(step, query, region, new, covered)`` of the greedy plan; ``covers`` has the keys of each crawl."""
    done, plan = set(), []
    while True:
        crawl = min(covers, key=lambda c: (-len(covers[c] - done), c), default=None)
        if crawl is None or not covers[crawl] - done:
            return plan
        new = covers[crawl] - done
        done |= new
        plan.append((len(plan) + 1, *crawl, len(new), len(done)))


def planned(*tables):
    return sorted(tuple(r) for r in crawl_plan(*tables).collect())


def tables(spark, ads, runs, keys):
    """Invented rows: ``ads`` are (run_id, region, group0), ``runs`` are (run_id, search_query), ``keys`` group0 values."""
    return (
        spark.createDataFrame(ads, "run_id long, region string, group0 string").selectExpr("*", "'' group1", "cast(null as string) group2"),
        spark.createDataFrame(runs, "run_id long, search_query string"),
        spark.createDataFrame([(k,) for k in keys], "group0 string").selectExpr("*", "cast(null as string) group1", "'' group2"),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_of_stored_tables(spark, test_data_dir, scale):
    t = Tables(spark, os.path.join(test_data_dir, scale))
    covers = defaultdict(set)
    for query, region, *key in crawl_keys(t.enriched_ads, t.crawl_runs, t.catalog_entries).collect():
        covers[query, region].add(tuple(key))
    assert planned(t.enriched_ads, t.crawl_runs, t.catalog_entries) == one_at_a_time(covers)


def test_ties_unknown_runs_null_regions_and_repeated_rows(spark):
    runs = [(1, "b"), (2, "a")]
    ads = [(1, "x", "k1"), (1, "x", "k2"), (2, None, "k2"), (2, None, "k3"), (9, "x", "k4"), (1, "y", "k1"), (2, "x", "none")]
    want = [(1, "a", "", 2, 2), (2, "", "x", 1, 3), (3, "b", "x", 1, 4)]
    # "b" in "x" loses k2 to "a", and then ties with "b" in "y", which comes later
    assert planned(*tables(spark, ads + ads, runs, ["k1", "k2", "k3", "k4", "k5", "k5"])) == want


def test_nothing_listed(spark):
    empty = [spark.createDataFrame([], SCHEMAS[name]) for name in ("enriched_ads", "crawl_runs", "catalog_entries")]
    assert planned(*empty) == []
