"""Keeping the stored tables up to date with newly saved pages and service answers.

Only runs that are new or have changed since the last load are extracted and paired again.
Their rows take the place of the runs' earlier ones, so the tables are the same whether the
runs are loaded together, one by one in any order, or repeatedly. The listing registry and
the price periods change only for listings that these runs mention.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY
from coverlens.operators import batches, coverage, extract, merge, registry
from coverlens.plans.runs import write_gap_list
from coverlens.session import stored
from coverlens.sources.store import Load, TableStore
from coverlens.sources.tables import Tables

NAMED = ("ads_raw", "ads_enriched", "missing_coverage", "listing_registry", "price_history", "classification_cache")
CLASSIFIED = ("raw_item", "marka", "model", "catalog_number", "group0", "group1", "group2")


def run_contents(t: Tables) -> DataFrame:
    """What each run has in each source: how many rows, and a digest that doesn't depend on their order."""

    def contents(source: str, rows: DataFrame, *columns: str) -> DataFrame:
        digest = F.bit_xor(F.xxhash64(*columns)).alias("digest")
        return rows.groupBy("run_id").agg(F.count("*").alias("n"), digest).select("run_id", F.lit(source).alias("source"), "n", "digest")

    return (
        contents("runs", t.crawl_runs, "started_at", "finished_at", "batch_size")
        .unionByName(contents("pages", t.snapshots, "snapshot_id", "file_path", "arrived_at"))
        .unionByName(contents("answers", t.service_calls.distinct(), "call_id", "status", "sent_at"))
        .unionByName(contents("export", t.enriched_ads, "ad_id", *CLASSIFIED))
    )


def merge_runs(load: Load, name: str, fresh: DataFrame, changed: DataFrame) -> DataFrame:
    """Puts the ``fresh`` rows of the ``changed`` runs in the place of their earlier ones; returns the whole table."""
    old = load.store.read(name)
    if old is None or old.join(changed, "run_id", "left_semi").isEmpty():
        return load.add(name, fresh)
    return load.replace(name, old.join(changed, "run_id", "left_anti").select(*old.columns).unionByName(fresh))


def refresh_listings(load: Load, name: str, sighted: DataFrame, mentioned: DataFrame, summary: Callable[[DataFrame], DataFrame]) -> None:
    """Summarises the ``mentioned`` ads anew from all their sightings; other ads keep their rows."""
    rows = summary(sighted.join(mentioned, "ad_id", "left_semi"))
    old = load.store.read(name)
    load.replace(name, rows if old is None else old.join(mentioned, "ad_id", "left_anti").unionByName(rows))


def refresh_tables(t: Tables, store: TableStore) -> TableStore:
    """Brings all tables of ``store`` up to date with the tables ``t``, in one load."""
    spark, load = t.spark, Load(store)
    contents = stored(run_contents(t), "run-contents")
    known = store.read("loaded_runs")
    new = contents if known is None else contents.join(known, contents.columns, "left_anti")
    changed = stored(new.select("run_id").distinct(), "changed-runs")

    def of_changed(rows: DataFrame) -> DataFrame:
        return rows.join(changed, "run_id", "left_semi")

    if not changed.isEmpty():
        pages = of_changed(t.snapshots)
        fresh = stored(extract.extract_listings(pages), "fresh-listings")
        earlier = store.read("ads_raw")
        mentioned = fresh.select("ad_id")
        if earlier is not None:  # a run that changed may have lost listings
            mentioned = mentioned.union(of_changed(earlier).select("ad_id"))
        mentioned = stored(mentioned.distinct(), "mentioned-ads")
        listings = merge_runs(load, "ads_raw", fresh, changed)
        times = merge_runs(load, "page_times", pages.select("run_id", "snapshot_id", "fetched_at"), changed)
        sighted = registry.sightings(listings, times.drop("run_id"))
        refresh_listings(load, "listing_registry", sighted, mentioned, registry.listing_registry)
        refresh_listings(load, "price_history", sighted, mentioned, registry.price_history)

        crawls = merge_runs(load, "crawl_runs", of_changed(t.crawl_runs), changed)
        answered = merge.merge_enrichment(batches.assign_batches(fresh, t.crawl_runs), of_changed(t.service_calls))
        enriched = merge_runs(load, "ads_enriched", answered, changed)
        exported = merge_runs(load, "exported_classifications", of_changed(t.enriched_ads).select("run_id", *CLASSIFIED).distinct(), changed)
        classified = exported.unionByName(enriched.select("run_id", *CLASSIFIED))
        load.replace("classification_cache", registry.classification_cache(classified, crawls))
        merge_runs(load, "loaded_runs", of_changed(contents), changed)

    found = [load.read(name) for name in ("exported_classifications", "ads_enriched")]
    listed = [rows.select(*KEY) for rows in found if rows is not None] or [t.enriched_ads.select(*KEY)]
    gaps = stored(coverage.gap_details(listed[0].unionByName(listed[-1]), t.catalog_entries), "gaps")
    path = load.part("missing_coverage", ".csv")
    write_gap_list(coverage.prioritize_gaps(gaps), path)
    load.parts["missing_coverage"] = [path]
    return load.finish()


def table_report(store: TableStore) -> DataFrame:
    """``table_name``, ``rows`` and ``path`` of each named table."""
    spark = store.spark
    report = spark.createDataFrame([(name, store.location(name)) for name in NAMED], "table_name string, path string")
    held = [(name, store.read(name)) for name in NAMED]
    counts = [rows.agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(name)) for name, rows in held if rows is not None]
    total = counts[0]
    for one in counts[1:]:
        total = total.unionByName(one)
    return report.join(total, "table_name", "left").select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"), "path")


def refresh_stored_tables(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Loads the tables under ``folder`` into those of ``store`` and reports what it holds now."""
    return table_report(refresh_tables(Tables(spark, folder), TableStore(spark, store)))
