"""Table-level jobs: each reads the project tables under ``folder`` and
returns its result as a lazy DataFrame.

These are the functions a scheduler calls. Each one is a thin composition of
the DataFrame operators in :mod:`coverlens.operators`, which hold the logic
and can be reused on any DataFrames with the same columns.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY
from coverlens.operators import (
    approx,
    attempts,
    batches,
    catalog,
    classify,
    client_rules,
    clusters,
    coverage,
    crawl_plan as crawl_plans,
    extract,
    merge,
    offers,
    registry,
    repairs,
    service,
    supply,
    timeline,
)
from coverlens.plans import refresh, runs, summary
from coverlens.session import checkpoint_root, stored, work_dir
from coverlens.sources.csv_io import read_csv_table, write_csv_table
from coverlens.sources.pages import scan_pages as scan_snapshot_pages
from coverlens.sources.tables import Tables


def _listings(t: Tables, keep=("snapshot_id", "run_id")) -> DataFrame:
    return extract.extract_listings(t.snapshots, keep)


def _stored_listings(t: Tables, keep=("snapshot_id", "run_id")) -> DataFrame:
    """Extracted listings written once to the shared folder and read back.

    Jobs that use the listings more than once read this copy, so pages are
    parsed once per job and a lost executor recomputes from storage.
    """
    path = work_dir(t.spark, "raw-listings")
    _listings(t, keep).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def _batched(t: Tables) -> DataFrame:
    return batches.assign_batches(_stored_listings(t), t.crawl_runs)


# extraction ------------------------------------------------------------------


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Readable saved pages as text with Windows line ends normalized."""
    return scan_snapshot_pages(Tables(spark, folder).snapshots)


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing table: one row per listing card of every readable page."""
    return _stored_listings(Tables(spark, folder))


def rejected_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Listing cards that extraction drops, with the reason; written to a quarantine table."""
    return stored(extract.rejected_cards(Tables(spark, folder).snapshots), "rejected-cards")


def snapshot_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved page: readability, cards, listings, rejects and repeats.

    Unreadable and repeated pages are also written to a quarantine table.
    """
    health = stored(extract.snapshot_health(Tables(spark, folder).snapshots), "snapshot-health")
    extract.quarantined_pages(health).write.parquet(work_dir(spark, "quarantined-pages"))
    return health


# batching and the attempt log -------------------------------------------------


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's listings numbered in page order and cut into service batches."""
    t = Tables(spark, folder)
    return _batched(t).select("run_id", "snapshot_id", "card_pos", "pos", "batch_no", "slot", "title")


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One classifier request per batch: source tag and stamped titles in slot order."""
    t = Tables(spark, folder)
    return batches.build_requests(_batched(t), t.crawl_runs)


def enrichment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run service counters and success rate from the stored attempt log."""
    t = Tables(spark, folder)
    return attempts.enrichment_stats(t.service_calls, t.crawl_runs)


def batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged batch's final state, attempts used and items returned."""
    t = Tables(spark, folder)
    return attempts.batch_outcomes(t.service_calls, t.crawl_runs)


def service_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, titles and batches per run and outcome."""
    return attempts.service_error_breakdown(Tables(spark, folder).service_calls)


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item returned by every usable status-200 attempt."""
    return attempts.decode_responses(Tables(spark, folder).service_calls)


def response_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the classifier returns and how often they are null."""
    return attempts.response_field_census(Tables(spark, folder).service_calls)


def response_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 answers that cannot be used as returned; a quarantine table keeps them with their bodies."""
    bad = attempts.response_validation(Tables(spark, folder).service_calls, keep_body=True)
    return stored(bad, "quarantined-answers").drop("body")


def request_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's busiest second of requests against the five-per-second limit."""
    return attempts.request_rate_check(Tables(spark, folder).service_calls, 5)


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 95th percentile and maximum service latency per run."""
    return attempts.latency_percentiles(Tables(spark, folder).service_calls)


def rate_limit_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests refused with 429 per hour."""
    return attempts.rate_limit_by_hour(Tables(spark, folder).service_calls)


def merge_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched listing table of recorded runs, paired by batch position."""
    t = Tables(spark, folder)
    return stored(merge.merge_enrichment(_batched(t), t.service_calls), "enriched-listings")


def unanswered_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded listings that got no classification, with the reason."""
    t = Tables(spark, folder)
    return merge.unanswered_listings(_batched(t), t.service_calls, t.crawl_runs)


def misaligned_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Answered batches whose items do not line up with the titles sent."""
    t = Tables(spark, folder)
    return merge.misaligned_batches(_batched(t), t.service_calls)


# coverage ----------------------------------------------------------------------


def missing_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog combinations that no enriched listing has."""
    t = Tables(spark, folder)
    return coverage.missing_combinations(t.enriched_ads, t.catalog_entries)


def covered_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog combinations that some enriched listing has."""
    t = Tables(spark, folder)
    return coverage.covered_combinations(t.enriched_ads, t.catalog_entries)


def catalog_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows per combination: the priority weight of gaps."""
    return coverage.catalog_frequency(Tables(spark, folder).catalog_entries)


def find_missing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The prioritized gap list, most frequent catalog combination first; also written as CSV."""
    t = Tables(spark, folder)
    return _written_gaps(t, t.enriched_ads)


def _written_gaps(t: Tables, listings: DataFrame) -> DataFrame:
    gaps = coverage.prioritize_gaps(stored(coverage.gap_details(listings, t.catalog_entries), "gaps"))
    runs.write_gap_list(gaps, work_dir(t.spark, "gap-list-csv"))
    return gaps


def top_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest-priority gap rows, ranked."""
    t = Tables(spark, folder)
    return coverage.top_gaps(t.enriched_ads, t.catalog_entries, 20)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row coverage summary."""
    t = Tables(spark, folder)
    return coverage.coverage_report(t.enriched_ads, t.catalog_entries)


def coverage_by_group0(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage report per top-level product group."""
    t = Tables(spark, folder)
    return coverage.coverage_by_group0(t.enriched_ads, t.catalog_entries)


def coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage at every level of the product hierarchy."""
    t = Tables(spark, folder)
    return coverage.coverage_rollup(t.enriched_ads, t.catalog_entries)


def uncataloged_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Listed combinations absent from the catalog."""
    t = Tables(spark, folder)
    return coverage.uncataloged_combinations(t.enriched_ads, t.catalog_entries)


def combination_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Supply depth of every catalog combination."""
    t = Tables(spark, folder)
    return coverage.combination_listing_counts(t.enriched_ads, t.catalog_entries)


def near_miss_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps that are only case or white space differences from listed combinations."""
    t = Tables(spark, folder)
    return coverage.near_miss_gaps(t.enriched_ads, t.catalog_entries)


def brand_model_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog brand and model combinations without listings."""
    t = Tables(spark, folder)
    return coverage.brand_model_gaps(t.enriched_ads, t.catalog_entries)


def coverage_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog coverage of each exported run on its own."""
    t = Tables(spark, folder)
    return coverage.coverage_by_run(t.enriched_ads, t.catalog_entries)


def regional_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog combinations listed in each region."""
    t = Tables(spark, folder)
    return coverage.regional_coverage(t.enriched_ads, t.catalog_entries)


def regional_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog combinations missing in each region that has listings."""
    t = Tables(spark, folder)
    return coverage.regional_gaps(t.enriched_ads, t.catalog_entries)


def search_query_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage contributed by each search query."""
    t = Tables(spark, folder)
    return coverage.search_query_coverage(t.enriched_ads, t.crawl_runs, t.catalog_entries)


# catalog quality --------------------------------------------------------------


def catalog_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines that occur more than once."""
    return catalog.catalog_duplicates(Tables(spark, folder).catalog_entries)


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with incomplete or padded combinations, in a quarantine table; the others go to a clean catalog."""
    entries = Tables(spark, folder).catalog_entries
    catalog.clean_catalog(entries).write.parquet(work_dir(spark, "clean-catalog"))
    return stored(catalog.catalog_validation(entries), "quarantined-catalog")


def taxonomy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy values under more than one parent."""
    return catalog.taxonomy_conflicts(Tables(spark, folder).catalog_entries)


def catalog_number_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog part numbers the classifier returned, and those it never did."""
    t = Tables(spark, folder)
    return catalog.catalog_number_matches(t.enriched_ads, t.catalog_entries)


def part_number_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose titles mention a catalog part number."""
    t = Tables(spark, folder)
    return catalog.part_number_mentions(t.enriched_ads, t.catalog_entries)


# supply -----------------------------------------------------------------------


def listings_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Listing volume, distinct ads and brands per run and region."""
    return supply.listings_per_region(Tables(spark, folder).enriched_ads)


def top_brands_per_combination(spark: SparkSession, folder: str) -> DataFrame:
    """The three most listed brands in each listed combination."""
    return supply.top_brands_per_combination(Tables(spark, folder).enriched_ads, 3)


def brand_share_by_group0(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of listings within its top-level group."""
    return supply.brand_share_by_group0(Tables(spark, folder).enriched_ads)


def unstable_classifications(spark: SparkSession, folder: str) -> DataFrame:
    """Listings classified into more than one combination."""
    return supply.unstable_classifications(Tables(spark, folder).enriched_ads)


def parsed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct price texts as whole roubles."""
    return supply.parsed_prices(Tables(spark, folder).enriched_ads)


def category_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Price level per listed combination."""
    return supply.category_price_stats(Tables(spark, folder).enriched_ads)


def dedup_enriched_export(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched export without repeated rows, with copy counts, written as a new export."""
    return stored(supply.dedup_enriched_export(Tables(spark, folder).enriched_ads), "deduplicated-export")


def pinned_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted listings that appear on most result pages of a run."""
    return supply.pinned_ads(_stored_listings(Tables(spark, folder)))


# listings over time -----------------------------------------------------------


def _sightings(t: Tables) -> DataFrame:
    return _stored_listings(t, ("snapshot_id", "run_id", "fetched_at"))


def listing_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listing from all crawled pages, newest sighting winning."""
    return registry.listing_registry(_sightings(Tables(spark, folder)))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's price periods."""
    return registry.price_history(_sightings(Tables(spark, folder)))


def new_listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Listings seen for the first time each day."""
    return registry.new_listings_per_day(_sightings(Tables(spark, folder)))


def listing_age(spark: SparkSession, folder: str) -> DataFrame:
    """How long each listing has been visible and idle."""
    t = Tables(spark, folder)
    latest = t.snapshots.agg(F.max("fetched_at")).first()[0]
    return registry.listing_age(_sightings(t), t.crawl_runs, F.lit(latest))


def classification_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Title-to-classification cache from the exports, newest run winning."""
    t = Tables(spark, folder)
    return registry.classification_cache(t.enriched_ads, t.crawl_runs)


def titles_to_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted titles the classification cache does not know yet."""
    t = Tables(spark, folder)
    return registry.titles_to_classify(_listings(t), t.enriched_ads)


def daily_coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog coverage per crawl day and cumulatively."""
    t = Tables(spark, folder)
    return timeline.daily_coverage_trend(t.enriched_ads, t.crawl_runs, t.catalog_entries)


def coverage_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog combinations gained or lost between consecutive crawl days."""
    t = Tables(spark, folder)
    return timeline.coverage_changes(t.enriched_ads, t.crawl_runs, t.catalog_entries)


def first_covered_day(spark: SparkSession, folder: str) -> DataFrame:
    """First and last crawl day each catalog combination was listed."""
    t = Tables(spark, folder)
    return timeline.first_covered_day(t.enriched_ads, t.crawl_runs, t.catalog_entries)


# service calls and end-to-end runs ---------------------------------------------
#
# In these jobs the classifier is the recorded one: every attempt is answered
# with the reply stored for it in ``service_calls``, and pacing waits are
# skipped because no live service is called. Pass an HttpTransport to the
# functions in coverlens.plans.runs to call the live service instead.


def _no_wait(seconds: float) -> None:
    return None


def _recorded_requests(t: Tables) -> DataFrame:
    batched = batches.assign_batches(_stored_listings(t), t.crawl_runs)
    requests = batches.build_requests(batched, t.crawl_runs).join(
        t.crawl_runs.select("run_id", "max_attempts", "pause_ms"), "run_id"
    )
    return service.with_recorded_attempts(requests, t.service_calls)


def call_service(spark: SparkSession, folder: str) -> DataFrame:
    """Send every batch of the saved pages to the (recorded) classifier; the attempt log."""
    t = Tables(spark, folder)
    requests = stored(_recorded_requests(t), "requests")
    return service.send_logged(requests, service.RecordedTransport(), work_dir(spark, "attempt-log"), lanes=4, sleep=_no_wait)


def enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every listing of the saved pages through the (recorded) classifier."""
    t = Tables(spark, folder)
    result = runs.enrich_listings(
        _stored_listings(t),
        t.crawl_runs,
        service.RecordedTransport(),
        work_dir(spark, "attempt-log"),
        lanes=4,
        sleep=_no_wait,
        recorded=t.service_calls,
    )
    return result.enriched


def coverage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and catalog to listings, enriched listings, gap list and report; the gap list."""
    t = Tables(spark, folder)
    result = runs.coverage_run(
        t.snapshots,
        t.crawl_runs,
        t.catalog_entries,
        work_dir(spark, "coverage-run"),
        service.RecordedTransport(),
        lanes=4,
        sleep=_no_wait,
        recorded=t.service_calls,
    )
    if result.gaps is None:
        return coverage.find_missing_coverage(t.enriched_ads, t.catalog_entries).limit(0)
    return result.gaps


def replay_coverage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawl run from saved pages and recorded answers, with its catalog coverage."""
    t = Tables(spark, folder)
    return runs.replay_coverage_run(
        t.snapshots, t.service_calls, t.crawl_runs, t.catalog_entries, work_dir(spark, "replay")
    )


def resume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of unfinished runs still to send, and the attempt to send next."""
    t = Tables(spark, folder)
    return runs.unsettled_batches(_batched(t), t.service_calls, t.crawl_runs)


def retry_until_settled(spark: SparkSession, folder: str) -> DataFrame:
    """Resend unsettled batches of unfinished runs until each is settled."""
    t = Tables(spark, folder)
    return runs.retry_until_settled(
        _batched(t),
        t.service_calls,
        t.crawl_runs,
        service.RecordedTransport(),
        work_dir(spark, "retry"),
        lanes=4,
        sleep=_no_wait,
        recorded=t.service_calls,
    )


# exports, approximate aggregates, clusters and learned classifiers -------------


ENRICHED_TYPES = {"run_id": "bigint"}


def export_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched export as a headered CSV folder and read it back by name."""
    t = Tables(spark, folder)
    path = work_dir(spark, "enriched-csv")
    write_csv_table(t.enriched_ads, path)
    back = read_csv_table(spark, path, ENRICHED_TYPES)
    return back.select(*t.enriched_ads.columns)


def approx_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage report from approximate distinct counts."""
    t = Tables(spark, folder)
    return approx.approx_coverage_report(t.enriched_ads, t.catalog_entries)


def approx_distinct_ads_per_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listings per listed combination."""
    return approx.approx_distinct_ads_per_combination(Tables(spark, folder).enriched_ads)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of prices per top-level group."""
    return approx.approx_price_quantiles(Tables(spark, folder).enriched_ads)


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most repeated normalized titles."""
    return approx.approx_top_titles(Tables(spark, folder).enriched_ads, 20)


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Listings linked transitively through shared part numbers or normalized titles."""
    checkpoint_root(spark)
    return clusters.product_clusters(Tables(spark, folder).enriched_ads)


def _answered(t: Tables) -> DataFrame:
    return merge.merge_enrichment(_batched(t), t.service_calls)


def _classified(t: Tables, model: classify.GroupModel | classify.BrandModel, columns: list[str]) -> DataFrame:
    """Predictions for all extracted listings; their agreement with the service's answers is written as JSON."""
    listings = _stored_listings(t)
    predicted = stored(model.predict(listings.select("snapshot_id", "card_pos", "title")), "predictions")
    answered = merge.merge_enrichment(batches.assign_batches(listings, t.crawl_runs), t.service_calls)
    answered = answered.where(F.col(columns[0]).isNotNull())
    classify.agreement(predicted, answered, columns).write.json(work_dir(t.spark, "agreement"))
    return predicted.select("snapshot_id", "card_pos", *columns, "confidence")


def title_group_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted combination of every extracted listing from its title."""
    t = Tables(spark, folder)
    return _classified(t, classify.train_group_model(t.enriched_ads), list(KEY))


def brand_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted brand of every extracted listing from its title."""
    t = Tables(spark, folder)
    return _classified(t, classify.train_brand_model(t.enriched_ads), ["marka"])


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per crawl run joining pages, listings, attempts, enriched and exported rows."""
    t = Tables(spark, folder)
    listings = _stored_listings(t)
    batched = batches.assign_batches(listings, t.crawl_runs)
    enriched = merge.merge_enrichment(batched, t.service_calls)
    return summary.run_summary(t.crawl_runs, t.snapshots, listings, t.service_calls, enriched, t.enriched_ads)


def classification_cache_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl run, the share of extracted listings the classification cache already answers."""
    t = Tables(spark, folder)
    return registry.cache_hit_rate(_listings(t), t.enriched_ads)


def gap_priority_by_group0(spark: SparkSession, folder: str) -> DataFrame:
    """Missing combinations per top-level group, weighted by catalog rows."""
    t = Tables(spark, folder)
    return coverage.gap_priority_by_group0(t.enriched_ads, t.catalog_entries)


def realigned_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched listing table with answers that skipped or added items put right."""
    t = Tables(spark, folder)
    return stored(merge.realigned_enrichment(stored(_batched(t), "batched"), t.service_calls), "realigned-listings")


def cache_first_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing classified from the cache, or by the service where its title is new.

    Writes the enriched listing table and the cache with the newly answered titles.
    """
    t = Tables(spark, folder)
    listings = _stored_listings(t)
    cache = stored(registry.classification_cache(t.enriched_ads, t.crawl_runs), "classification-cache")
    merged = merge.merge_enrichment(batches.assign_batches(listings, t.crawl_runs), t.service_calls)
    new = stored(registry.newly_answered(merged, cache), "newly-answered")
    cache.unionByName(new).write.parquet(work_dir(spark, "grown-classification-cache"))
    return stored(registry.cache_first_enrichment(listings, cache, new), "enriched-listings")


def service_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of known titles that the service now classifies differently."""
    t = Tables(spark, folder)
    cache = registry.classification_cache(t.enriched_ads, t.crawl_runs)
    return registry.service_drift_by_day(_answered(t), cache, t.crawl_runs)


def gap_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap with its likely cause, so that only real gaps are chased."""
    t = Tables(spark, folder)
    return coverage.gap_diagnosis(t.enriched_ads, t.catalog_entries)


def client_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded requests that break a rule of the service client."""
    t = Tables(spark, folder)
    return client_rules.client_rule_audit(t.service_calls, t.crawl_runs)


def catalog_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Missing catalog combinations day by day, weighted by catalog rows."""
    t = Tables(spark, folder)
    return timeline.catalog_gap_trend(t.enriched_ads, t.crawl_runs, t.catalog_entries)


def crawl_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which search to run in which region next, so that each crawl adds the most catalog coverage."""
    t = Tables(spark, folder)
    return crawl_plans.crawl_plan(t.enriched_ads, t.crawl_runs, t.catalog_entries)


def gap_list_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawl run's own prioritized gap list, written as a table."""
    t = Tables(spark, folder)
    listings = _stored_listings(t)
    merged = merge.merge_enrichment(batches.assign_batches(listings, t.crawl_runs), t.service_calls)
    gaps = runs.group_gap_rows(merged, "run_id", listings.select("run_id").distinct(), t.catalog_entries)
    gaps.write.option("compression", "zstd").parquet(work_dir(spark, "gaps-per-run"))
    return gaps


def coverage_refresh(spark: SparkSession, folder: str, enriched_table: str | None = None) -> DataFrame:
    """What the catalog lacks across the export and all recorded runs.

    Recorded runs are added to ``enriched_table``, a folder with a part for each run, by
    default a new one. A run that is already there is replaced, so repeating the job
    adds nothing. Also writes the gap list as CSV and the coverage report.
    """
    t = Tables(spark, folder)
    path = enriched_table or work_dir(spark, "enriched-table")
    merged = merge.merge_enrichment(_batched(t), t.service_calls)
    writer = merged.repartition("run_id", "batch_no").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_id").parquet(path)
    added = spark.read.schema(merged.schema).parquet(path)
    listings = t.enriched_ads.select(*KEY).unionByName(added.select(*KEY))
    coverage.coverage_report(listings, t.catalog_entries).write.parquet(work_dir(spark, "coverage-report"))
    return _written_gaps(t, listings)


def refresh_stored_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Brings every stored table up to date; reports where each one is and how much it holds.

    ``store`` is the folder that keeps the tables from one run of the job to the next, by
    default one for the tables under ``folder`` in the shared checkpoint folder.
    """
    digest = hashlib.sha256(os.path.normpath(folder).encode()).hexdigest()[:16]
    return refresh.refresh_stored_tables(spark, folder, store or f"{checkpoint_root(spark)}/coverlens/tables-{digest}")


def repaired_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """A clean catalog with one spelling for each combination, written as a table; incomplete rows go to a side table."""
    t = Tables(spark, folder)
    repairs.incomplete_rows(t.catalog_entries).write.parquet(work_dir(spark, "incomplete-catalog"))
    return stored(repairs.repaired_catalog(t.enriched_ads, t.catalog_entries), "repaired-catalog")


def restated_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole export with each title's newest classification, written as a table."""
    t = Tables(spark, folder)
    return stored(repairs.restated_history(t.enriched_ads, stored(_answered(t), "enriched-listings"), t.crawl_runs), "restated-history")


def gap_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles in gaps for which there are listings after all, wherever these are filed."""
    t = Tables(spark, folder)
    return offers.gap_offers(t.enriched_ads, t.catalog_entries)


def catalog_market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What the marketplace charges for the closest offers to each catalog line."""
    t = Tables(spark, folder)
    return offers.catalog_market_prices(t.enriched_ads, t.catalog_entries)
