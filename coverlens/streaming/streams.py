"""Streaming jobs over landing folders of saved pages, attempt logs and exports.

Each job reads a folder as a file stream (new files become new micro-batches
in the order they land, ``files_per_trigger`` at a time) and keeps its results
in storage with a checkpoint, so a stopped job resumes where it stopped.

Results that are upserted are stored as *versions*: every micro-batch writes
its rows under ``batch_id=<n>``, overwriting that folder if the batch is
replayed after a failure, so each batch lands exactly once. Readers fold the
versions into the current table by merging partial aggregates. Appending versions instead of rewriting one table keeps
each micro-batch's write proportional to its own input.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from coverlens.functions.timeutil import utc_date
from coverlens.operators import attempts, coverage, extract, registry
from coverlens.session import ship_package


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A Parquet landing folder as a stream, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def run_stream(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, wait: bool, output_mode: str = "append"
) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def write_version(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store one micro-batch's rows as version ``batch_id`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def stream_extract_listings(pages: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Append every streamed page's listings to a Parquet table, exactly once.

    The file sink records each committed micro-batch in its metadata log, so
    a restarted query neither skips nor repeats a page.
    """
    ship_package(pages.sparkSession)
    listings = extract.extract_listings(pages)
    query = (
        listings.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def stream_page_dedup(pages: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep the first-arrived save of every result page ``(run_id, page_no)``.

    Each micro-batch contributes, per page, its earliest ``(arrived_at,
    snapshot_id)`` and its number of copies; the reader combines them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("run_id", "page_no").agg(
            F.min(F.struct("arrived_at", "snapshot_id")).alias("_first"), F.count("*").alias("copies")
        )
        write_version(part, out_dir, batch_id)

    return run_stream(pages.select("run_id", "page_no", "arrived_at", "snapshot_id"), handle, checkpoint, wait)


def read_page_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    v = spark.read.parquet(out_dir)
    merged = v.groupBy("run_id", "page_no").agg(
        F.min("_first").alias("_first"), F.sum("copies").alias("copies")
    )
    return merged.select(
        "run_id", "page_no", F.col("_first.snapshot_id").alias("snapshot_id"),
        F.col("_first.arrived_at").alias("arrived_at"), "copies",
    )


def stream_first_seen_ads(pages: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Announce every listing once, from the first page in arrival order that has it.

    The query's keyed state holds each ad's first sighting: of the micro-batch that had the
    ad first, the one with the smallest ``(arrived_at, snapshot_id, card_pos)``. A
    micro-batch looks up only its own ads, reduced to one row each before the shuffle, and
    announces those whose first sighting is its own. The time of a micro-batch is stored
    with its offsets, so a replayed batch announces the same rows again into the same version.
    """
    ship_package(pages.sparkSession)
    listings = extract.extract_listings(pages, ("snapshot_id", "run_id", "fetched_at", "arrived_at"))
    order = ("batch_time", "arrived_at", "snapshot_id", "card_pos")
    sighting = F.struct(*order, "run_id", "fetched_at", "title", "price")
    firsts = listings.withColumn("batch_time", F.current_timestamp()).groupBy("ad_id").agg(
        F.min(sighting).alias("first"), F.max("batch_time").alias("batch_time")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first.batch_time") == F.col("batch_time"))
        columns = ("snapshot_id", "run_id", "fetched_at", "title", "price")
        write_version(new.select("ad_id", *[f"first.{c}" for c in columns]), out_dir, batch_id)

    return run_stream(firsts, handle, checkpoint, wait, "update")


def read_first_seen_ads(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).drop("batch_id")


def stream_listing_registry(pages: DataFrame, out_dir: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep the listing registry current as pages stream in.

    Each micro-batch stores its partial registry state (counts, extremes and
    latest sighting per ad, plus its ad/run pairs); the reader merges the
    partials with the same ``min``/``max``/``sum`` that build the registry in
    one pass, so a late page can never overwrite a newer sighting.
    """
    ship_package(pages.sparkSession)
    sighted = extract.extract_listings(pages, ("snapshot_id", "run_id", "fetched_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both writes use the listings of one parse
        write_version(registry.registry_state(batch), f"{out_dir}/state", batch_id)
        write_version(registry.ad_run_pairs(batch), f"{out_dir}/runs", batch_id)
        batch.unpersist()

    return run_stream(sighted, handle, checkpoint, wait)


def read_listing_registry(spark: SparkSession, out_dir: str) -> DataFrame:
    state = spark.read.parquet(f"{out_dir}/state").drop("batch_id")
    pairs = spark.read.parquet(f"{out_dir}/runs").drop("batch_id")
    merged = state.groupBy("ad_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.max("_latest").alias("_latest"),
    )
    return registry.finish_registry(merged, pairs.distinct())


def stream_daily_page_counts(pages: DataFrame, out_dir: str, checkpoint: str, grace_hours: int = 24, wait: bool = True) -> StreamingQuery:
    """Pages, readable pages and listings per UTC fetch day, with late pages counted apart.

    A page counts when it arrived at most ``grace_hours`` after the end of
    its fetch day; later pages are dropped and reported as ``late``. Each
    micro-batch stores partial counts per day, and a day is emitted to the
    ``closed`` table once, as soon as the stream's arrival time passes its
    grace period.
    """
    ship_package(pages.sparkSession)
    day = utc_date("fetched_at")
    grace_us = int(grace_hours) * 3_600_000_000

    def closing_time(d):
        # end of the UTC day plus the grace period, independent of the session time zone
        return F.timestamp_micros((F.unix_date(d).cast("bigint") + 1) * F.lit(86_400_000_000) + F.lit(grace_us))

    closes = closing_time(day)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = batch.select(
            day.alias("day"),
            (F.col("arrived_at") <= closes).alias("_on_time"),
            F.col("_readable"),
            F.size(F.filter("cards", lambda c: c["reason"].isNull())).alias("_listings"),
            "arrived_at",
        ).persist()  # the counts and the stream's clock come from one parse
        part = counted.groupBy("day").agg(
            F.count_if("_on_time").alias("pages"),
            F.count_if(F.col("_on_time") & F.col("_readable")).alias("readable"),
            F.coalesce(F.sum(F.when(F.col("_on_time"), F.col("_listings"))), F.lit(0)).alias("listings"),
            F.count_if(~F.col("_on_time")).alias("late"),
        )
        write_version(part, f"{out_dir}/counts", batch_id)
        clock = counted.agg(F.max("arrived_at")).first()[0]
        counted.unpersist()
        if clock is not None:
            totals = read_daily_page_counts(spark, out_dir)
            closing = totals.where(closing_time(F.col("day")) < F.lit(clock))
            emitted = _emitted_days(spark, out_dir, batch_id)
            if emitted is not None:
                closing = closing.join(emitted, "day", "left_anti")
            write_version(closing, f"{out_dir}/closed", batch_id)

    source = pages.withColumn("_readable", F.col("html").isNotNull())
    cards = extract.page_cards(source, ("snapshot_id", "fetched_at", "arrived_at", "_readable"), include_unreadable=True)
    return run_stream(cards, handle, checkpoint, wait)


def _emitted_days(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    try:
        v = spark.read.parquet(f"{out_dir}/closed")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    return v.where(F.col("batch_id") < batch_id).select("day")


def read_daily_page_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-day totals over every stored micro-batch, days with counted pages only."""
    v = spark.read.parquet(f"{out_dir}/counts")
    totals = v.groupBy("day").agg(
        F.sum("pages").alias("pages"),
        F.sum("readable").alias("readable"),
        F.sum("listings").alias("listings"),
        F.sum("late").alias("late"),
    )
    return totals.where(F.col("pages") > 0).select(
        "day", *[F.col(c).cast("bigint").alias(c) for c in ("pages", "readable", "listings", "late")]
    )


# service statistics and coverage -------------------------------------------------


def _counter_changes(key, chunks, state: GroupState):
    """How new log rows of one attempt change its run's counters.

    The row with the smallest call id counts. The state keeps its id and counters, so a
    copy changes nothing, and a smaller id takes the place of the one counted before.
    """
    before = state.get if state.exists else None
    best = before
    for pdf in chunks:
        for row in pdf[["call_id", *attempts.COUNTERS]].itertuples(index=False, name=None):
            if best is None or row[0] < best[0]:
                best = row
    if best is before:
        return
    state.update(tuple(map(int, best)))
    old = before[1:] if before else (0,) * len(attempts.COUNTERS)
    yield pd.DataFrame([(key[0], *(int(new) - int(was) for new, was in zip(best[1:], old)))], columns=["run_id", *attempts.COUNTERS])


def stream_enrichment_stats(
    log_stream: DataFrame, crawl_runs: DataFrame, out_dir: str, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Keep per-run service counters current as attempt log rows stream in.

    The query's keyed state remembers what each attempt has added, so copies and rows out
    of order come out as in the batch statistics, and no micro-batch reads earlier log
    rows. Each one stores how it changes the counters of its runs; readers add these up.
    """
    ship_package(log_stream.sparkSession)
    counters = ", ".join(f"{name} bigint" for name in attempts.COUNTERS)
    counted = attempts.attempt_counters(attempts.classified(log_stream), crawl_runs)
    changes = counted.groupBy(*attempts.ATTEMPT_KEY).applyInPandasWithState(
        _counter_changes,
        outputStructType=f"run_id bigint, {counters}",
        stateStructType=f"call_id bigint, {counters}",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_run = batch.groupBy("run_id").agg(*[F.sum(name).alias(name) for name in attempts.COUNTERS])
        write_version(per_run, out_dir, batch_id)

    return run_stream(changes, handle, checkpoint, wait)


def read_enrichment_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return attempts.summed_counters(spark.read.parquet(out_dir))


def stream_coverage_report(
    enriched_stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Update the coverage report as enriched listings stream in.

    The state is the set of covered catalog keys: each micro-batch appends
    the catalog keys it covers for the first time and then a report row, so
    the covered count never decreases.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        catalog_keys = coverage.distinct_combinations(catalog)
        fresh = coverage.distinct_combinations(batch).join(catalog_keys, list(coverage.KEY), "left_semi")
        try:
            known = spark.read.parquet(f"{out_dir}/covered").where(F.col("batch_id") < batch_id).drop("batch_id")
            fresh = fresh.join(known, list(coverage.KEY), "left_anti")
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
                raise
        write_version(fresh, f"{out_dir}/covered", batch_id)
        covered = spark.read.parquet(f"{out_dir}/covered").where(F.col("batch_id") <= batch_id).count()
        total = catalog_keys.count()
        report = spark.createDataFrame([(total, covered)], "t bigint, c bigint").select(
            *coverage.coverage_counts("t", "c")
        )
        write_version(report, f"{out_dir}/reports", batch_id)

    return run_stream(enriched_stream, handle, checkpoint, wait)


def read_coverage_report(spark: SparkSession, out_dir: str) -> DataFrame:
    v = spark.read.parquet(f"{out_dir}/reports")
    return v.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")


def read_coverage_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every micro-batch's report, oldest first."""
    return spark.read.parquet(f"{out_dir}/reports").orderBy("batch_id")
