"""Cutting a run's listings into consecutive service batches.

Within a run, listings are ordered by ``(snapshot_id, card_pos)`` and
numbered ``pos`` from 0 without gaps; ``batch_no = pos div batch_size`` and
``slot = pos mod batch_size``. Every batch but a run's last is full.

A plain ``row_number`` over each run would put a whole run into one task,
and one run may hold a large share of all listings. Instead the numbering is
a two-level prefix sum: listings are grouped into buckets of consecutive
snapshot ids, each bucket numbers its own rows, and a small table of bucket
totals gives every bucket its starting offset. Bucket size bounds the work of
any one task; the offsets table has one row per bucket and is joined back
cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# snapshot ids per numbering bucket; bounds the rows any one task numbers
DEFAULT_BUCKET_IDS = 1 << 14


def number_listings(listings: DataFrame, bucket_ids: int = DEFAULT_BUCKET_IDS) -> DataFrame:
    """Add ``pos``: the 0-based position of each listing within its run.

    ``listings`` needs ``run_id``, ``snapshot_id`` and ``card_pos``.
    """
    bucket = F.floor(F.col("snapshot_id") / F.lit(bucket_ids)).alias("pos_bucket")
    with_bucket = listings.withColumn("pos_bucket", bucket)
    local = Window.partitionBy("run_id", "pos_bucket").orderBy("snapshot_id", "card_pos")
    numbered = with_bucket.withColumn("local_pos", F.row_number().over(local) - 1)
    # Totals are read off the numbered rows (the largest position plus one),
    # so both branches share one shuffle and the listings are computed once.
    totals = numbered.groupBy("run_id", "pos_bucket").agg((F.max("local_pos") + 1).alias("bucket_rows"))
    before = Window.partitionBy("run_id").orderBy("pos_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "run_id",
        "pos_bucket",
        F.coalesce(F.sum("bucket_rows").over(before), F.lit(0)).alias("bucket_offset"),
    )
    return (
        numbered.join(offsets, ["run_id", "pos_bucket"])
        .withColumn("pos", (F.col("bucket_offset") + F.col("local_pos")).cast("bigint"))
        .drop("pos_bucket", "local_pos", "bucket_offset")
    )


def assign_batches(
    listings: DataFrame, crawl_runs: DataFrame, bucket_ids: int = DEFAULT_BUCKET_IDS
) -> DataFrame:
    """Number each run's listings and cut them into batches of the run's size.

    Adds ``pos``, ``batch_no`` and ``slot`` to the listing columns. Runs are
    one row each, so the join with ``crawl_runs`` is a broadcast at runtime.
    """
    runs = crawl_runs.select("run_id", F.col("batch_size").cast("bigint").alias("_size"))
    numbered = number_listings(listings, bucket_ids).join(runs, "run_id")
    return numbered.withColumns(
        {
            "batch_no": F.floor(F.col("pos") / F.col("_size")).cast("int"),
            "slot": F.pmod(F.col("pos"), F.col("_size")).cast("int"),
        }
    ).drop("_size")


def build_requests(batched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One classifier request per ``(run_id, batch_no)``.

    ``source`` is the run's source tag; ``data`` holds one ``{title, day}``
    per listing in slot order, ``day`` being the run's request day as
    ``YYYY-MM-DD``; ``n_titles`` is the size of ``data``. A group holds at
    most one batch, so no group is larger than the batch size.
    """
    runs = crawl_runs.select(
        "run_id",
        F.col("source_tag").alias("source"),
        F.date_format("request_day", "yyyy-MM-dd").alias("day"),
    )
    grouped = batched.groupBy("run_id", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("slot", "title"))).alias("_slots")
    )
    return grouped.join(runs, "run_id").select(
        "run_id",
        "batch_no",
        "source",
        F.transform(
            "_slots", lambda s: F.struct(s["title"].alias("title"), F.col("day").alias("day"))
        ).alias("data"),
        F.size("_slots").cast("int").alias("n_titles"),
    )
