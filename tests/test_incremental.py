"""Merging batches into stored tables gives the same result as one pass."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from coverlens.operators import extract, registry
from coverlens.sources.tables import Tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def sighted(spark, folder):
    return extract.extract_listings(Tables(spark, folder).snapshots, ("snapshot_id", "run_id", "fetched_at", "arrived_at")).cache()


def halves(df):
    # split by arrival, so the second half holds pages fetched before some of the first half's
    median = df.approxQuantile("snapshot_id", [0.5], 0.0)[0]
    late_first = df.where(F.col("snapshot_id") > median)
    early_second = df.where(F.col("snapshot_id") <= median)
    return late_first, early_second


def test_registry_merge_in_any_order(spark, test_data_dir):
    s = sighted(spark, os.path.join(test_data_dir, "sf0.01")).drop("arrived_at")
    first, second = halves(s)
    state, pairs = registry.registry_state(first), registry.ad_run_pairs(first)
    state, pairs = registry.merge_registry(state, pairs, second)
    assert rows(registry.finish_registry(state, pairs)) == rows(registry.listing_registry(s))


def test_price_history_upsert_with_late_pages(spark, test_data_dir):
    s = sighted(spark, os.path.join(test_data_dir, "odd")).drop("arrived_at", "run_id", "title", "url", "region")
    first, second = halves(s)
    stored = registry.price_history(first)
    merged = registry.upsert_price_history(stored, first, second)
    assert rows(merged) == rows(registry.price_history(s))


def test_classification_cache_merge(spark, test_data_dir):
    t = Tables(spark, os.path.join(test_data_dir, "odd"))
    e = t.enriched_ads
    older = e.where(F.col("run_id") % 2 == 0)
    newer = e.where(F.col("run_id") % 2 == 1)
    cache = registry.classification_cache(older, t.crawl_runs)
    merged = registry.merge_classification_cache(cache, newer, t.crawl_runs)
    assert rows(merged) == rows(registry.classification_cache(e, t.crawl_runs))
