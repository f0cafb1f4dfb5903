"""Realigned answers, cache-first classification, drift, per-run gaps and repeated refreshes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from coverlens.operators import coverage, merge
from coverlens.plans import jobs
from coverlens.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


def test_items_find_their_listings_by_title(spark):
    # answers made up for the test: the first lacks an item, the second has one too many, the third is in order
    titles = [(1, 0, s, s, 0, f"ad{s}", t) for s, t in enumerate(["a", "b", "a", "c"])]
    titles += [(1, 1, s, s, 1, f"ad{s}", t) for s, t in enumerate(["x", "y"])] + [(1, 2, 0, 0, 2, "ad", "old")]
    batched = spark.createDataFrame(titles, "run_id long, batch_no int, slot int, card_pos int, snapshot_id long, ad_id string, title string")
    bodies = ['"a", "a", "c"', '"x", "z", "y"', '"new"']
    bodies = ['{"processed_data": [' + ", ".join(f'{{"title": {t}, "marka": {t}}}' for t in b.split(", ")) + "]}" for b in bodies]
    calls = spark.createDataFrame(
        [(i, 1, i, 0, 200, None, b, 1, None) for i, b in enumerate(bodies)],
        "call_id long, run_id long, batch_no int, attempt int, status int, error string, body string, n_titles int, sent_at timestamp",
    )
    found = {(r.batch_no, r.slot): (r.item_pos, r.marka, r.moved) for r in merge.realigned_enrichment(batched, calls).collect()}
    assert found == {
        (0, 0): (0, "a", False),
        (0, 2): (1, "a", True),
        (0, 3): (2, "c", True),
        (1, 0): (0, "x", False),
        (1, 1): (2, "y", True),
        (2, 0): (0, "new", False),
    }


def test_cache_comes_before_the_service(spark, folder):
    rows = jobs.cache_first_enrichment(spark, folder).collect()
    assert len(rows) == jobs.extract_listings(spark, folder).count()
    cached = {r.raw_item: tuple(r)[2:] for r in jobs.classification_cache(spark, folder).collect()}
    answers = {}
    for r in sorted(jobs.merge_enrichment(spark, folder).collect(), key=lambda r: (r.snapshot_id, r.card_pos)):
        answers.setdefault(r.raw_item, (r.marka, r.model, r.catalog_number, r.group0, r.group1, r.group2))
    for r in rows:
        source = "cache" if r.title in cached else "service" if r.title in answers else "none"
        assert r.source == source
        assert tuple(r)[6:] == (cached.get(r.title) or answers.get(r.title) or (None,) * 6)


def test_drift_counts_titles_once(spark, folder):
    days = {r.run_id: r.request_day for r in Tables(spark, folder).crawl_runs.collect()}
    cached = {r.raw_item: tuple(g or "" for g in (r.group0, r.group1, r.group2)) for r in jobs.classification_cache(spark, folder).collect()}
    changed = defaultdict(dict)
    for r in jobs.merge_enrichment(spark, folder).collect():
        if r.raw_item in cached:
            differs = tuple(g or "" for g in (r.group0, r.group1, r.group2)) != cached[r.raw_item]
            changed[days[r.run_id]][r.raw_item] = changed[days[r.run_id]].get(r.raw_item, False) or differs
    want = {day: (len(t), sum(t.values()), sum(t.values()) / len(t)) for day, t in changed.items()}
    assert {r.day: tuple(r)[1:] for r in jobs.service_drift_by_day(spark, folder).collect()} == want


def test_gaps_of_each_run_add_up_to_its_report(spark, folder):
    gaps = jobs.gap_list_per_run(spark, folder).collect()
    missing = Counter(run for run, *_ in {tuple(r)[:4] for r in gaps})
    reports = {r.run_id: r.missing_combinations for r in jobs.replay_coverage_run(spark, folder).collect() if r.missing_combinations}
    assert missing == reports
    assert [(r.run_id, -r.frequency) for r in gaps] == sorted((r.run_id, -r.frequency) for r in gaps)


def test_repeated_refresh_adds_no_rows(spark, folder, scratch):
    table = os.path.join(scratch, "enriched")
    once = jobs.coverage_refresh(spark, folder, table).collect()
    n = spark.read.parquet(table).count()
    assert jobs.coverage_refresh(spark, folder, table).collect() == once
    assert spark.read.parquet(table).count() == n == jobs.merge_enrichment(spark, folder).count()
    assert set(once) <= set(jobs.find_missing_coverage(spark, folder).collect())


def test_causes_of_gaps(spark):
    columns = "group0 string, group1 string, group2 string, marka string, model string, catalog_number string"
    catalog = [("a", "b", " "), ("A", "b", "c"), ("d", "e", "f"), ("d", "e", "f"), ("g", "h", "i"), ("x", "y", "z")]
    catalog = spark.createDataFrame([(*k, None, None, {"d": "N1", "g": " "}.get(k[0])) for k in catalog], columns)
    listings = [("a", "b", "c", None, "1"), ("x", "y", "z", "N1", "2"), ("x", "y", "z", "N1", "2"), ("x", "y", "z", " ", "3")]
    listings = spark.createDataFrame(listings, "group0 string, group1 string, group2 string, catalog_number string, ad_id string")
    found = {r.group0: (r.frequency, r.part_number_ads, r.cause) for r in coverage.gap_diagnosis(listings, catalog).collect()}
    assert found == {"a": (1, 0, "incomplete_key"), "A": (1, 0, "spelling"), "d": (2, 1, "filed_elsewhere"), "g": (1, 0, "no_supply")}
