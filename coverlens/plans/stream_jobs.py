"""The streaming jobs over stored tables, to fill their results from history.

A table is landed in arrival order, a part at a time, and the stream job runs
once for each part from the same checkpoint: every part is a micro-batch, and
every run after the first is a restart.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.session import work_dir
from coverlens.sources.tables import Tables
from coverlens.streaming import coverage_events, streams

PARTS = 4  # restarts of the stream; each part is written by as many tasks as the session shuffles to


def _chunked(df: DataFrame, order: list[str], scratch: str) -> list[str]:
    tasks = PARTS * max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTS)
    part = F.floor(F.spark_partition_id() * PARTS / tasks).cast("int")
    staged = df.repartitionByRange(tasks, *order).withColumn("_chunk", part)
    staged.write.mode("overwrite").partitionBy("_chunk").parquet(f"{scratch}/staged")
    spark = df.sparkSession
    present = sorted(r[0] for r in spark.read.parquet(f"{scratch}/staged").select("_chunk").distinct().collect())
    return [f"{scratch}/staged/_chunk={c}" for c in present]


def _run_chunks(spark: SparkSession, df: DataFrame, order: list[str], start, name: str) -> str:
    scratch = work_dir(spark, name)
    landing = f"{scratch}/landing"
    checkpoint = f"{scratch}/checkpoint"
    out = f"{scratch}/out"
    schema = df.schema
    for chunk in _chunked(df, order, scratch):
        spark.read.parquet(chunk).write.mode("append").parquet(landing)
        start(streams.file_stream(spark, landing, schema, FILES), out, checkpoint)
    return out


def _snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).snapshots


FILES = 1_000_000  # all files of a part in one micro-batch
ARRIVAL = ["arrived_at", "snapshot_id"]


def stream_extract_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _run_chunks(spark, _snapshots(spark, sf_dir), ARRIVAL, streams.stream_extract_listings, "stream-listings")
    return spark.read.parquet(out)


def stream_page_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _run_chunks(spark, _snapshots(spark, sf_dir), ARRIVAL, streams.stream_page_dedup, "stream-dedup")
    return streams.read_page_dedup(spark, out)


def stream_first_seen_ads(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _run_chunks(spark, _snapshots(spark, sf_dir), ARRIVAL, streams.stream_first_seen_ads, "stream-first-seen")
    return streams.read_first_seen_ads(spark, out)


def stream_listing_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _run_chunks(spark, _snapshots(spark, sf_dir), ARRIVAL, streams.stream_listing_registry, "stream-registry")
    return streams.read_listing_registry(spark, out)


def stream_daily_page_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = _run_chunks(spark, _snapshots(spark, sf_dir), ARRIVAL, streams.stream_daily_page_counts, "stream-daily")
    return streams.read_daily_page_counts(spark, out)


def stream_enrichment_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    log = t.service_calls.withColumn("_file_order", F.monotonically_increasing_id())
    runs = t.crawl_runs

    def start(stream, out, checkpoint):
        return streams.stream_enrichment_stats(stream.drop("_file_order"), runs, out, checkpoint)

    out = _run_chunks(spark, log, ["_file_order"], start, "stream-stats")
    return streams.read_enrichment_stats(spark, out)


def stream_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    ads = t.enriched_ads.withColumn("_file_order", F.monotonically_increasing_id())
    catalog = t.catalog_entries

    def start(stream, out, checkpoint):
        return streams.stream_coverage_report(stream.drop("_file_order"), catalog, out, checkpoint)

    out = _run_chunks(spark, ads, ["_file_order"], start, "stream-coverage")
    return streams.read_coverage_report(spark, out)


def stream_coverage_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When a crawled listing first covered each catalog combination, and whether that closed a gap of the export."""
    t = Tables(spark, sf_dir)
    scratch = work_dir(spark, "stream-events")
    sources = {
        "pages": (t.snapshots, ARRIVAL),
        "log": (t.service_calls.withColumn("_file_order", F.monotonically_increasing_id()), ["_file_order"]),
    }
    parts, landed = [], []
    for name, (table, order) in sources.items():
        parts.append(_chunked(table, order, f"{scratch}/{name}"))
        landing = f"{scratch}/{name}/landing"
        table.limit(0).write.parquet(landing)  # a stream needs its folder
        landed.append((landing, table.schema))
    out = f"{scratch}/out"
    for chunks in zip_longest(*parts):
        for chunk, (landing, _) in zip(chunks, landed):
            if chunk:
                spark.read.parquet(chunk).write.mode("append").parquet(landing)
        pages, log = [streams.file_stream(spark, landing, schema, FILES) for landing, schema in landed]
        coverage_events.stream_coverage_events(pages, log, t.crawl_runs, t.catalog_entries, out, f"{scratch}/checkpoint")
    return coverage_events.read_coverage_events(spark, out, t.enriched_ads)
