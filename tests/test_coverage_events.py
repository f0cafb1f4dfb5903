"""First coverage of catalog combinations, from two streams, against the merged listings."""

import os

import pytest
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.operators import attempts, batches, extract, merge
from coverlens.operators.coverage import distinct_combinations
from coverlens.plans import stream_jobs
from coverlens.sources.tables import Tables
from coverlens.streaming import coverage_events, streams

COLUMNS = [*KEY, "covered_at", "run_id", "snapshot_id", "card_pos", "ad_id", "closes_gap"]


def expected(t):
    """The rows by plain Python over the merged table of the batch jobs."""
    enriched = merge.merge_enrichment(batches.assign_batches(extract.extract_listings(t.snapshots), t.crawl_runs), t.service_calls)
    answered = {(r.run_id, r.batch_no): r.sent_at for r in attempts.answers(t.service_calls).collect()}
    catalog = {tuple(r) for r in distinct_combinations(t.catalog_entries).collect()}
    exported = {tuple(r) for r in distinct_combinations(t.enriched_ads).collect()}
    first = {}
    for r in normalize_keys(enriched).collect():
        key = tuple(r[k] for k in KEY)
        row = (answered[r.run_id, r.batch_no], r.snapshot_id, r.card_pos, r.run_id, r.ad_id)
        if key in catalog:
            first[key] = min(first.get(key, row), row)
    return sorted((*key, at, run, page, card, ad, key not in exported) for key, (at, page, card, run, ad) in first.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_events_match_merged_listings(spark, test_data_dir, scale):
    folder = os.path.join(test_data_dir, scale)
    got = stream_jobs.stream_coverage_events(spark, folder)
    assert got.columns == COLUMNS
    want = expected(Tables(spark, folder))
    assert want
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("log_first", [True, False])
def test_which_stream_is_ahead_changes_nothing(spark, test_data_dir, scratch, log_first):
    """Newest pages land first, with one stream complete before the other starts, and the log lands twice."""
    t = Tables(spark, os.path.join(test_data_dir, "sf0.01"))
    middle = t.snapshots.agg(F.percentile_approx("snapshot_id", 0.5)).first()[0]
    pages = [("pages", t.snapshots.where(F.col("snapshot_id") > middle)), ("pages", t.snapshots.where(F.col("snapshot_id") <= middle))]
    log = [("log", t.service_calls), ("log", t.service_calls)]
    schemas = {"pages": t.snapshots.schema, "log": t.service_calls.schema}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}")
    for name, part in log + pages if log_first else pages + log:
        part.write.mode("append").parquet(f"{scratch}/{name}")
        sources = [streams.file_stream(spark, f"{scratch}/{name}", schema, 3) for name, schema in schemas.items()]
        coverage_events.stream_coverage_events(*sources, t.crawl_runs, t.catalog_entries, f"{scratch}/out", f"{scratch}/checkpoint")
    got = coverage_events.read_coverage_events(spark, f"{scratch}/out", t.enriched_ads)
    assert sorted(map(tuple, got.collect())) == expected(t)
