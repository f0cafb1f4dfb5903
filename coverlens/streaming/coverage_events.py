"""When crawled listings first cover each catalog combination, while pages and answers arrive.

Both arrive as streams, in any order. A page that comes late moves all later listings of
its run to other places in the service's batches, so what a run covers is worked out
again whenever something of it arrives. For that, small rows are kept of each listing
(where it stands) and each attempt (the combinations that it returned), in folders of
neighbouring runs; a micro-batch reads only the folders of its own runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlens.functions.keys import KEY
from coverlens.operators import attempts, batches, coverage, extract
from coverlens.session import ship_package
from coverlens.streaming.streams import run_stream, write_version

RUNS_PER_FOLDER = 256
LISTING = "snapshot_id bigint, card_pos int, ad_id string"
COMBINATIONS = f"array<struct<{', '.join(f'{k}: string' for k in KEY)}>>"
ATTEMPT = f"call_id bigint, batch_no int, attempt int, sent_at timestamp, combinations {COMBINATIONS}"
FIRST = "struct<covered_at: timestamp, snapshot_id: bigint, card_pos: int, ad_id: string>"


def arrivals(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Listings and attempts as one stream: ``run_id``, and a ``listing`` or an ``attempt``."""
    listings = extract.extract_listings(pages).select("run_id", F.struct("snapshot_id", "card_pos", "ad_id").alias("listing"))
    sent = F.struct("call_id", "batch_no", "attempt", "sent_at", "combinations").alias("attempt")
    return listings.unionByName(attempts.attempt_combinations(log).select("run_id", sent), allowMissingColumns=True)


def first_covered(listings: DataFrame, sent: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each run and catalog key: when it was first answered, and for which listing (``first``)."""
    known = attempts.distinct_attempts(sent, ("call_id", "sent_at", "combinations")).where("combinations is not null")
    answer = known.groupBy("run_id", "batch_no").agg(F.min_by(F.struct("sent_at", "combinations"), "attempt").alias("answer"))
    items = answer.select("run_id", "batch_no", F.col("answer.sent_at").alias("covered_at"), F.posexplode("answer.combinations").alias("slot", "key"))
    rows = batches.assign_batches(listings, crawl_runs).join(items, ["run_id", "batch_no", "slot"])
    rows = rows.select("run_id", "key.*", F.struct("covered_at", "snapshot_id", "card_pos", "ad_id").alias("first"))
    per_run = rows.groupBy("run_id", *KEY).agg(F.min("first").alias("first"))
    return per_run.join(coverage.distinct_combinations(catalog), list(KEY), "left_semi")


def stream_coverage_events(
    pages: DataFrame, log: DataFrame, crawl_runs: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Keep the first listing of each catalog combination current as pages and attempts stream in.

    Each micro-batch stores its listings and attempts, then a new version of what its runs cover.
    A batch that is replayed after a failure overwrites its own version and reads none after it.
    """
    ship_package(pages.sparkSession)
    folder = F.floor(F.col("run_id") / RUNS_PER_FOLDER).alias("folder")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{out_dir}/arrived"
        batch.withColumn("folder", folder).hint("rebalance", "folder").write.partitionBy("folder").mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        schema = f"run_id bigint, listing struct<{LISTING}>, attempt struct<{ATTEMPT}>, folder bigint, batch_id bigint"
        arrived = spark.read.schema(schema).parquet(path).where(F.col("batch_id") <= batch_id)
        new = arrived.where(F.col("batch_id") == batch_id)
        touched = new.select("run_id").distinct()
        write_version(touched, f"{out_dir}/runs", batch_id)
        folders = [row[0] for row in new.select("folder").distinct().collect()]
        rows = arrived.where(F.col("folder").isin(folders)).join(touched, "run_id", "left_semi")
        listings = rows.where("listing is not null").select("run_id", "listing.*")
        sent = rows.where("attempt is not null").select("run_id", "attempt.*")
        write_version(first_covered(listings, sent, crawl_runs, catalog), f"{out_dir}/covered", batch_id)

    return run_stream(arrivals(pages, log), handle, checkpoint, wait)


def read_coverage_events(spark: SparkSession, out_dir: str, exported: DataFrame) -> DataFrame:
    """One row for each catalog key covered so far; ``closes_gap`` where no row of ``exported`` has the key."""
    runs = spark.read.schema("run_id bigint, batch_id bigint").parquet(f"{out_dir}/runs")
    newest = runs.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    keys = ", ".join(f"{k} string" for k in KEY)
    covered = spark.read.schema(f"run_id bigint, {keys}, first {FIRST}, batch_id bigint").parquet(f"{out_dir}/covered")
    row = F.struct("first.covered_at", "first.snapshot_id", "first.card_pos", "run_id", "first.ad_id")
    first = covered.join(newest, ["run_id", "batch_id"]).groupBy(*KEY).agg(F.min(row).alias("row"))
    had = coverage.distinct_combinations(exported).withColumn("had", F.lit(True))
    return first.join(had, list(KEY), "left").select(
        *KEY, *[F.col("row")[c].alias(c) for c in ("covered_at", "run_id", "snapshot_id", "card_pos", "ad_id")], F.col("had").isNull().alias("closes_gap")
    )
