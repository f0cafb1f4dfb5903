"""Gap lists of many groups: complete and in order, without moving their rows between tasks."""

from __future__ import annotations

import os
import re

import pytest

from coverlens.plans import jobs, runs
from coverlens.sources.tables import Tables
from tests.compare import rows_multiset

KEYED = "run_id long, group0 string, group1 string, group2 string"
CATALOG = "group0 string, group1 string, group2 string, marka string, model string"


@pytest.fixture()
def catalog(spark):
    rows = [("a", None, "x", m, str(n)) for m in (None, "m1", "m2") for n in range(4)]
    rows += [("b", "", "x", "m1", "1"), ("b", "", "x", "m1", "1"), ("c", "d", "e", None, None)]
    return spark.createDataFrame(rows, CATALOG)


def gap_plan(gaps) -> str:
    return gaps._jdf.queryExecution().executedPlan().toString()


def test_each_group_lists_what_it_lacks_in_order(spark, catalog, monkeypatch):
    monkeypatch.setattr(runs, "PAIRS_PER_ROW", 5)
    monkeypatch.setattr(runs, "PAIRS_PER_TASK", 6)
    listings = spark.createDataFrame([(2, "a", "", "x"), (2, "a", None, "x"), (7, "b", None, "x"), (7, "no", "such", "key")], KEYED)
    groups = spark.createDataFrame([(7,), (2,), (5,)], "run_id long")
    gaps = runs.group_gap_rows(listings, "run_id", groups, catalog)

    many = [("a", "", "x", m, str(n), "отсутствует", 12) for m in (None, "m1", "m2") for n in range(4)]
    two, one = ("b", "", "x", "m1", "1", "отсутствует", 2), ("c", "d", "e", None, None, "отсутствует", 1)
    want = [(2, *r) for r in (two, one)] + [(5, *r) for r in (*many, two, one)] + [(7, *r) for r in (*many, one)]
    assert [tuple(r) for r in gaps.collect()] == want
    # nothing is shuffled once the lists are unpacked
    assert not re.search("Exchange|Join|Sort", gap_plan(gaps).split("Generate")[0])


def test_without_groups_or_catalog_there_are_no_gaps(spark, catalog):
    listings, groups = spark.createDataFrame([], KEYED), spark.createDataFrame([(1,)], "run_id long")
    assert runs.group_gap_rows(listings, "run_id", groups.limit(0), catalog).isEmpty()
    assert runs.group_gap_rows(listings, "run_id", groups, catalog.limit(0)).isEmpty()


def test_a_replay_stores_each_runs_list_in_one_piece(spark, scratch, test_data_dir):
    folder = os.path.join(test_data_dir, "odd")
    t = Tables(spark, folder)
    runs.replay_coverage_run(t.snapshots, t.service_calls, t.crawl_runs, t.catalog_entries, scratch)
    gaps = spark.read.parquet(f"{scratch}/missing_coverage")
    wanted = jobs.gap_list_per_run(spark, folder)
    assert rows_multiset(gaps.select(*wanted.columns).collect()) == rows_multiset(wanted.collect())
    assert len(gaps.inputFiles()) == gaps.select("run_id").distinct().count()
