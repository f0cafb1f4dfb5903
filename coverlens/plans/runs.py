"""End-to-end runs: extract, enrich, measure coverage, and resume after a stop.

Every stage that has a side effect or feeds several consumers is written to
storage once and read back: the raw listing table, the attempt log and the
enriched table. Reading back cuts the lineage, so a lost executor recomputes
from the stored table instead of re-parsing pages or calling the service
again, and later stages never repeat earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.functions.percent import percent_of
from coverlens.operators import attempts, batches, coverage, extract, merge, service
from coverlens.session import stored
from coverlens.sources.csv_io import write_csv_table
from coverlens.sources.store import is_complete


class AuthError(RuntimeError):
    """The classifier refused the API key; the run was aborted."""


def _store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _store_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored at ``path``, or what an earlier start of the same run has stored there."""
    return df.sparkSession.read.parquet(path) if is_complete(df.sparkSession, path) else _store(df, path)


def _check_batch_sizes(crawl_runs: DataFrame) -> None:
    largest = crawl_runs.agg(F.max("batch_size"), F.min("batch_size")).first()
    if largest[0] is not None:
        service.validate_batch_size(int(largest[0]))
        service.validate_batch_size(int(largest[1]))


def _sending(crawl_runs: DataFrame) -> list[str]:
    """The run settings that the service client follows; the pause is optional."""
    return [c for c in ("max_attempts", "pause_ms") if c in crawl_runs.columns]


@dataclass
class Enrichment:
    """Enriched listings, statistics and the stored attempt log of one enrichment."""

    enriched: DataFrame
    stats: DataFrame
    log: DataFrame


def enrich_listings(
    listings: DataFrame,
    crawl_runs: DataFrame,
    transport: service.Transport,
    log_path: str,
    lanes: int = 1,
    max_rps: float = service.DEFAULT_MAX_RPS,
    sleep=None,
    recorded: DataFrame | None = None,
) -> Enrichment:
    """Classify every listing title in paced, retried batches.

    ``listings`` should be stored (read back from storage), since they are
    numbered once for the requests and once for the merge. The attempt log
    is written to ``log_path`` by the only actions that call the service; the
    enriched listings and statistics are derived from it. ``recorded`` is an
    attempt log to replay with :class:`~coverlens.operators.service.RecordedTransport`;
    a run in it ends with the batch whose key was refused.

    The requests are stored beside the log, as the list of what the run has to send. When
    a stopped run is started again with the same ``log_path``, it sends what the log hasn't
    settled of that list.
    """
    _check_batch_sizes(crawl_runs)
    batched = batches.assign_batches(listings, crawl_runs)
    requests = batches.build_requests(batched, crawl_runs).join(crawl_runs.select("run_id", *_sending(crawl_runs)), "run_id")
    if recorded is not None:
        requests = service.with_recorded_attempts(requests, recorded)
    requests = _store_once(requests, f"{log_path}-requests")
    log = service.send_logged(requests, transport, log_path, lanes, max_rps, sleep)
    if recorded is not None:
        log = attempts.until_refused(log)
    enriched = merge.merge_enrichment(batched, log)
    stats = attempts.enrichment_stats(log, crawl_runs)
    return Enrichment(enriched, stats, log)


@dataclass
class CoverageRun:
    """Outputs of a coverage run; ``enriched``, ``gaps`` and ``report`` are
    None when no listings were found."""

    listings: DataFrame
    enriched: DataFrame | None
    stats: DataFrame | None
    gaps: DataFrame | None
    report: DataFrame | None


def coverage_run(
    pages: DataFrame,
    crawl_runs: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    transport: service.Transport,
    lanes: int = 1,
    max_rps: float = service.DEFAULT_MAX_RPS,
    sleep=None,
    recorded: DataFrame | None = None,
) -> CoverageRun:
    """Pages and catalog in; raw listings, enriched listings, gap list and report out.

    Writes ``raw_listings`` (Parquet and CSV), ``attempt_log``, ``enriched``
    (Parquet and CSV, ``extra`` as JSON text), ``missing_coverage`` (CSV in
    priority order, header-only when nothing is missing) and ``report``.
    Stops after extraction when the pages hold no listings. A 401 from the
    service aborts the run with :class:`AuthError` after the log is stored; in a
    replay, earlier answers stay and other runs go on.

    A run that was stopped goes on when it is started again with the same ``out_dir``:
    it keeps its raw listings, so that batches stay the same, and sends only what is not
    settled yet. Another run needs another ``out_dir``.
    """
    listings = _store_once(extract.extract_listings(pages), f"{out_dir}/raw_listings")
    write_csv_table(listings, f"{out_dir}/raw_listings_csv")
    if listings.isEmpty():
        return CoverageRun(listings, None, None, None, None)
    result = enrich_listings(
        listings, crawl_runs, transport, f"{out_dir}/attempt_log", lanes, max_rps, sleep, recorded
    )
    if recorded is None and _is_refused(result.log):
        raise AuthError("the classifier refused the API key; see the stored attempt log")
    enriched = _store(result.enriched, f"{out_dir}/enriched")
    write_csv_table(enriched.withColumn("extra", F.to_json("extra")), f"{out_dir}/enriched_csv")
    gaps = coverage.find_missing_coverage(enriched, catalog)
    write_gap_list(gaps, f"{out_dir}/missing_coverage")
    report = _store(coverage.coverage_report(enriched, catalog), f"{out_dir}/report")
    return CoverageRun(listings, enriched, result.stats, gaps, report)


def _is_refused(log: DataFrame) -> bool:
    """Whether the last attempt of some batch was refused; one sent again with a new key doesn't count."""
    last = log.groupBy("run_id", "batch_no").agg(F.max_by("status", "attempt").alias("status"))
    return not last.where("status = 401").isEmpty()


def write_gap_list(gaps: DataFrame, path: str) -> None:
    """Write the gap list as a headered CSV folder in priority order.

    The sort is a range partitioning, so part files follow each other in
    order. With no gaps the folder still holds the header line, so a reader
    sees the columns.
    """
    write_csv_table(gaps, path)
    spark = gaps.sparkSession
    if spark.read.option("header", "true").csv(path).columns != gaps.columns:
        write_csv_table(gaps.coalesce(1), path)


PAIRS_PER_ROW = 1_000  # brands and models of a combination that travel in one row
PAIRS_PER_TASK = 1_000_000  # catalog pairs that one task compares with a group


def group_gap_rows(keyed: DataFrame, group: str, groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gap rows of each group: catalog ``(key, marka, model)`` pairs whose key
    no row of that group has, with the key's catalog frequency, in order of the
    group and then as :func:`~coverlens.operators.coverage.gap_order` says.

    ``keyed`` has ``group`` and the key columns; ``groups`` lists the groups.
    The output is inherently groups × missing pairs, far more than both inputs, so its
    rows are never shuffled or sorted: each task takes one group and a stretch of the
    sorted catalog, whose pairs are packed by key, and unpacks what the group lacks.
    """
    cat = normalize_keys(catalog.select(*KEY, "marka", "model"))
    keys = cat.groupBy(*KEY).agg(F.count("*").alias("frequency"))
    keys = stored(keys.withColumn("key_no", F.monotonically_increasing_id()), "catalog-keys")
    row = F.row_number().over(Window.partitionBy(*KEY).orderBy("marka", "model"))
    pairs = cat.distinct().withColumn("part", F.floor((row - 1) / PAIRS_PER_ROW)).groupBy(*KEY, "part")
    packed = pairs.agg(F.array_sort(F.collect_list(F.struct("marka", "model"))).alias("pairs"))
    packed = stored(packed.join(keys, list(KEY)), "catalog-pairs")
    listed = normalize_keys(keyed.select(group, *KEY)).distinct().join(keys, list(KEY))
    listed = listed.groupBy(group).agg(F.collect_list("key_no").alias("listed"))
    numbered = groups.select(group).withColumn("_g", F.row_number().over(Window.orderBy(group)) - 1)
    numbered = stored(numbered.join(listed, group, "left"), "listed-keys")

    n_pairs = packed.agg(F.sum(F.size("pairs"))).first()[0] or 0
    order = [F.col("frequency").desc(), *KEY, "part"]
    stretches = packed.repartitionByRange(1 + n_pairs // PAIRS_PER_TASK, *order)
    each = numbered.repartitionById(max(1, numbered.count()), F.col("_g"))
    lacks = ~F.array_contains(F.coalesce("listed", F.array().cast("array<bigint>")), F.col("key_no"))
    gaps = each.join(stretches.hint("shuffle_replicate_nl"), lacks).sortWithinPartitions(*order)
    return gaps.select(group, *KEY, F.inline("pairs"), F.lit(coverage.GAP_REASON).alias("reason"), "frequency")


def replay_coverage_run(
    snapshots: DataFrame,
    service_calls: DataFrame,
    crawl_runs: DataFrame,
    catalog: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Every crawl run from its saved pages and recorded answers, with coverage per run.

    Writes per-run raw listings, enriched listings and gap lists (Parquet,
    partitioned by ``run_id``) and returns one row per run that has pages:
    ``listings``, ``enriched`` and the coverage report of the run's enriched
    rows against the whole catalog. A run without listings is not enriched or
    analysed: its coverage columns are null.
    """
    listings = _store(extract.extract_listings(snapshots), f"{out_dir}/raw_listings", ["run_id"])
    batched = batches.assign_batches(listings, crawl_runs)
    enriched = _store(merge.merge_enrichment(batched, service_calls), f"{out_dir}/enriched", ["run_id"])
    runs_with_listings = listings.select("run_id").distinct()
    gaps = group_gap_rows(enriched, "run_id", runs_with_listings, catalog)
    gaps.write.mode("overwrite").option("compression", "zstd").partitionBy("run_id").parquet(f"{out_dir}/missing_coverage")

    runs = snapshots.select("run_id").distinct()
    listing_counts = listings.groupBy("run_id").agg(F.count("*").alias("listings"))
    enriched_counts = enriched.groupBy("run_id").agg(F.count("*").alias("enriched"))
    covered = coverage.coverage_by_part(enriched, catalog, "run_id")
    total = F.lit(coverage.distinct_combinations(catalog).count()).cast("bigint")
    out = runs.join(listing_counts, "run_id", "left").join(enriched_counts, "run_id", "left").join(
        covered, "run_id", "left"
    )
    n = F.coalesce(F.col("listings"), F.lit(0)).cast("bigint")
    has = n > 0
    c = F.coalesce(F.col("covered_combinations"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        n.alias("listings"),
        F.coalesce(F.col("enriched"), F.lit(0)).cast("bigint").alias("enriched"),
        F.when(has, total).alias("total_combinations"),
        F.when(has, c).alias("covered_combinations"),
        F.when(has, total - c).alias("missing_combinations"),
        F.when(has, percent_of(c, total)).alias("coverage_percentage"),
    )


def unsettled_batches(batched: DataFrame, service_calls: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Batches of unfinished runs still to send, with the attempt to send next.

    Batches are settled as :func:`~coverlens.operators.attempts.batch_progress` says.
    Titles are listed in slot order; a batch holds at most
    ``batch_size`` titles, so the list is bounded.
    """
    runs = crawl_runs.select("run_id", "max_attempts", "finished_at")
    per_batch = attempts.batch_progress(service_calls, runs.select("run_id", "max_attempts"))
    open_runs = runs.where(F.col("finished_at").isNull()).select("run_id")
    b = batched.join(open_runs, "run_id", "left_semi")
    grouped = b.groupBy("run_id", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("slot", "title"))).alias("_slots")
    )
    out = grouped.join(per_batch, ["run_id", "batch_no"], "left").where(
        ~F.coalesce(F.col("settled"), F.lit(False))
    )
    return out.select(
        "run_id",
        "batch_no",
        F.coalesce(F.col("last_attempt") + 1, F.lit(0)).cast("int").alias("next_attempt"),
        F.size("_slots").cast("int").alias("n_titles"),
        F.transform("_slots", lambda s: s["title"]).alias("titles"),
    )


def retry_until_settled(
    batched: DataFrame,
    service_calls: DataFrame,
    crawl_runs: DataFrame,
    transport: service.Transport,
    log_dir: str,
    lanes: int = 1,
    max_rps: float = service.DEFAULT_MAX_RPS,
    sleep=None,
    recorded: DataFrame | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """Resend unsettled batches until every batch is enriched, dropped,
    aborted or out of attempts; return the final settlement per batch.

    Each round sends only the unsettled batches, continuing their attempt
    numbers, and stores the new attempts in the log folder. A run whose key is
    refused here is not sent again. The loop ends because every round settles a
    batch or raises its attempt number toward the run's limit, or, in a replay,
    because no reply is left. Runs whose batches are all settled are written to
    ``finished_runs`` in the log folder.
    """
    spark = batched.sparkSession
    batched = _store(batched, f"{log_dir}/batched")
    log = service_calls
    refused = None
    rounds = 0
    while True:
        pending = _store(unsettled_batches(batched, log, crawl_runs), f"{log_dir}/pending-{rounds}")
        to_send = pending if refused is None else pending.join(refused, "run_id", "left_anti")
        if to_send.isEmpty() or (max_rounds is not None and rounds >= max_rounds):
            break
        runs = crawl_runs.select(
            "run_id",
            *_sending(crawl_runs),
            F.col("source_tag").alias("source"),
            F.date_format("request_day", "yyyy-MM-dd").alias("_day"),
        )
        requests = to_send.join(runs, "run_id").select(
            "run_id",
            "batch_no",
            "source",
            F.transform("titles", lambda t: F.struct(t.alias("title"), F.col("_day").alias("day"))).alias("data"),
            "n_titles",
            *_sending(crawl_runs),
            F.col("next_attempt").alias("first_attempt"),
        )
        if recorded is not None:
            requests = service.with_recorded_attempts(requests, recorded)
        requests = _store(requests, f"{log_dir}/requests-{rounds}")
        sent = service.send_logged(requests, transport, f"{log_dir}/sent-{rounds}", lanes, max_rps, sleep)
        if sent.isEmpty():
            break
        log = log.unionByName(sent.select(*service_calls.columns))
        refusing = sent.where(F.col("status") == 401).select("run_id").distinct()
        refused = refusing if refused is None else refused.union(refusing)
        rounds += 1
    outcomes = attempts.batch_outcomes(log, crawl_runs)
    open_runs = crawl_runs.where(F.col("finished_at").isNull()).select("run_id")
    # a run is finished once no batch of it is left to send
    still_open = spark.read.parquet(f"{log_dir}/pending-{rounds}").select("run_id").distinct()
    open_runs.join(still_open, "run_id", "left_anti").write.mode("overwrite").parquet(f"{log_dir}/finished_runs")
    return outcomes.join(open_runs, "run_id", "left_semi")
