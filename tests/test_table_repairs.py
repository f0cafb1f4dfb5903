"""Repaired catalogs and restated exports keep their promises."""

import os
from datetime import datetime

from coverlens.operators import coverage, repairs
from coverlens.plans import jobs
from coverlens.sources.tables import SCHEMAS, Tables
from tests.compare import rows_multiset


def test_repaired_catalog_leaves_no_near_misses(spark, test_data_dir):
    for scale in ("sf0.01", "odd"):
        t = Tables(spark, os.path.join(test_data_dir, scale))
        repaired = jobs.repaired_catalog(spark, t.folder)
        assert coverage.near_miss_gaps(t.enriched_ads, repaired).isEmpty()
        total = repaired.selectExpr("sum(lines)").first()[0]
        assert total == t.catalog_entries.count() - repairs.incomplete_rows(t.catalog_entries).count()
        again = repairs.repaired_catalog(t.enriched_ads, repaired.drop("lines"))
        assert rows_multiset(again.drop("lines").collect()) == rows_multiset(repaired.drop("lines").collect())


def test_the_newest_classification_counts(spark):
    crawl_runs = spark.createDataFrame([(1, datetime(2026, 9, 1)), (2, datetime(2026, 9, 5)), (3, datetime(2026, 9, 5))], "run_id bigint, started_at timestamp")

    def rows(*found):
        return spark.createDataFrame([(run, f"ad{run}", title, "CAT", None, None, group, "b", "c") for run, title, group in found], columns)

    columns = "run_id bigint, ad_id string, raw_item string, marka string, model string, catalog_number string, group0 string, group1 string, group2 string"
    export = rows((1, "pump", "old"), (1, "pump", "old"), (2, "pump", "new"), (9, "pump", "no run"), (1, None, "own"), (2, "filter", "z"), (2, "filter", None))
    answers = rows((3, "pump", "newest"), (1, "hose", "h"))
    found = repairs.restated_history(export, answers, crawl_runs)
    assert sorted(((r.run_id, r.raw_item, r.group0, r.changed) for r in found.collect()), key=str) == [
        (1, "pump", "newest", True),
        (1, "pump", "newest", True),
        (1, None, "own", False),
        (2, "filter", None, False),
        (2, "filter", None, True),
        (2, "pump", "newest", True),
        (9, "pump", "newest", True),
    ]


def test_restating_twice_changes_nothing(spark, test_data_dir):
    t = Tables(spark, os.path.join(test_data_dir, "odd"))
    none = spark.createDataFrame([], SCHEMAS["enriched_ads"])
    once = repairs.restated_history(t.enriched_ads, none, t.crawl_runs)
    again = repairs.restated_history(once, none, t.crawl_runs)
    assert once.count() == t.enriched_ads.count()
    assert again.where("changed").isEmpty()
