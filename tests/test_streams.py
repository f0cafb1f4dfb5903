"""Each stream's final table equals its batch job over the whole table."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverlens.plans import jobs
from coverlens.plans import stream_jobs as streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streams_match_batch(spark, test_data_dir, scale):
    folder = os.path.join(test_data_dir, scale)
    t_snap = spark.read.parquet(f"{folder}/snapshots.parquet")

    listings = jobs.extract_listings(spark, folder)
    assert rows(streams.stream_extract_listings(spark, folder).select(*listings.columns)) == rows(listings)

    registry = jobs.listing_registry_upsert(spark, folder)
    assert rows(streams.stream_listing_registry(spark, folder).select(*registry.columns)) == rows(registry)

    stats = jobs.enrichment_stats(spark, folder)
    assert rows(streams.stream_enrichment_stats(spark, folder).select(*stats.columns)) == rows(stats)

    report = jobs.coverage_report(spark, folder)
    assert rows(streams.stream_coverage_report(spark, folder)) == rows(report)

    first = (
        t_snap.groupBy("run_id", "page_no")
        .agg(F.min(F.struct("arrived_at", "snapshot_id")).alias("f"), F.count("*").alias("copies"))
        .select("run_id", "page_no", "f.snapshot_id", "f.arrived_at", "copies")
    )
    assert rows(streams.stream_page_dedup(spark, folder)) == rows(first)

    seen = streams.stream_first_seen_ads(spark, folder)
    assert seen.select("ad_id").distinct().count() == seen.count()
    snaps = spark.read.parquet(f"{folder}/snapshots.parquet").select("snapshot_id", "arrived_at", "fetched_at")
    earliest = (
        jobs.extract_listings(spark, folder)
        .join(snaps, "snapshot_id")
        .groupBy("ad_id")
        .agg(F.min(F.struct("arrived_at", "snapshot_id", "card_pos", "run_id", "fetched_at", "title", "price")).alias("s"))
        .select("ad_id", "s.snapshot_id", "s.run_id", "s.fetched_at", "s.title", "s.price")
    )
    assert rows(seen) == rows(earliest)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_page_counts_match_batch(spark, test_data_dir, scale):
    folder = os.path.join(test_data_dir, scale)
    snaps = spark.read.parquet(f"{folder}/snapshots.parquet")
    listings = jobs.extract_listings(spark, folder).groupBy("snapshot_id").agg(F.count("*").alias("n"))
    day = F.to_date(F.col("fetched_at"))
    closes = F.to_timestamp(F.date_add(day, 1)) + F.expr("INTERVAL 24 HOURS")
    s = snaps.select("snapshot_id", day.alias("day"), (F.col("arrived_at") <= closes).alias("on_time"), F.col("html").isNotNull().alias("readable"))
    s = s.join(listings, "snapshot_id", "left")
    want = s.groupBy("day").agg(
        F.count_if("on_time").alias("pages"),
        F.count_if(F.col("on_time") & F.col("readable")).alias("readable"),
        F.coalesce(F.sum(F.when(F.col("on_time"), F.coalesce("n", F.lit(0)))), F.lit(0)).alias("listings"),
        F.count_if(~F.col("on_time")).alias("late"),
    ).where("pages > 0")
    got = streams.stream_daily_page_counts(spark, folder)
    assert rows(got) == rows(want.select(*got.columns))


def test_covered_count_never_decreases(spark, test_data_dir):
    from coverlens.streaming import streams as library_streams

    folder = os.path.join(test_data_dir, "sf0.01")
    streams.stream_coverage_report(spark, folder)
    root = spark.conf.get("spark.checkpoint.dir")
    import glob

    latest = max(glob.glob(f"{root}/coverlens/stream-coverage-*"), key=os.path.getmtime)
    history = [r.covered_combinations for r in library_streams.read_coverage_history(spark, f"{latest}/out").collect()]
    assert len(history) >= 2
    assert history == sorted(history)


def test_closed_days_are_emitted_once(spark, test_data_dir):
    import glob

    folder = os.path.join(test_data_dir, "sf0.1")
    streams.stream_daily_page_counts(spark, folder)
    root = spark.conf.get("spark.checkpoint.dir")
    latest = max(glob.glob(f"{root}/coverlens/stream-daily-*"), key=os.path.getmtime)
    closed = spark.read.parquet(f"{latest}/out/closed")
    days = [r.day for r in closed.select("day").collect()]
    assert len(days) == len(set(days))
    assert len(days) > 0
