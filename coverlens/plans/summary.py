"""Operations review: one line per crawl run across every stage's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_summary(
    crawl_runs: DataFrame,
    snapshots: DataFrame,
    listings: DataFrame,
    service_calls: DataFrame,
    enriched: DataFrame,
    exported: DataFrame,
) -> DataFrame:
    """Pages, readable pages, listings, batches, attempts, requests, enriched
    and exported rows per run, zero where a run has none, and whether it
    finished. Each stage is counted per run before the joins, so every join
    is one row per run on each side.
    """
    pages = snapshots.groupBy("run_id").agg(
        F.count("*").alias("pages"), F.count("html").alias("readable_pages")
    )
    n_listings = listings.groupBy("run_id").agg(F.count("*").alias("listings"))
    calls = service_calls.groupBy("run_id").agg(
        F.count_distinct("batch_no", "attempt").alias("attempts"),
        F.count_distinct("call_id").alias("requests"),
    )
    n_enriched = enriched.groupBy("run_id").agg(F.count("*").alias("enriched"))
    n_exported = exported.groupBy("run_id").agg(F.count("*").alias("exported"))
    out = crawl_runs.select("run_id", "batch_size", "finished_at")
    for part in (pages, n_listings, calls, n_enriched, n_exported):
        out = out.join(part, "run_id", "left")

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    listings_n = F.coalesce(F.col("listings"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        zero("pages"),
        zero("readable_pages"),
        listings_n.alias("listings"),
        F.ceil(listings_n / F.col("batch_size")).cast("bigint").alias("batches"),
        zero("attempts"),
        zero("requests"),
        zero("enriched"),
        zero("exported"),
        F.col("finished_at").isNotNull().alias("finished"),
    )
