"""Pairing listings with the classifier's answers.

The j-th item of a batch's answer classifies the listing at slot j of that
batch. Pairing is by position, never by title, so the join key is
``(run_id, batch_no, slot)``; every join group is one listing and one item.
Listings without an item are dropped and surplus items are ignored. A key
present in the item wins over the listing's own value, even when its value
is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.attempts import answer_items, answers, batch_outcomes

# Response fields that become columns of the enriched listing, in order.
ITEM_COLUMNS = (
    "title",
    "raw_item",
    "day",
    "marka",
    "model",
    "catalog_number",
    "group0",
    "group1",
    "group2",
    "group3",
    "group4",
    "clear_item",
)
LISTING_FIELDS = ("ad_id", "title", "url", "region", "price")


def merge_items(batched: DataFrame, items: DataFrame) -> DataFrame:
    """Overlay each listing with the item at its slot.

    ``batched`` has the listing columns plus ``run_id, batch_no, slot``;
    ``items`` has ``run_id, batch_no, item_pos, fields``. Declared item keys
    fill their columns; other keys go to ``extra`` (null when there are
    none). ``title_mismatch`` is
    true when the item has a title that is not exactly the listing's.
    """
    joined = batched.join(
        items.withColumnRenamed("item_pos", "slot"), ["run_id", "batch_no", "slot"], "inner"
    )
    fields = F.col("fields")
    others = F.map_filter(fields, lambda k, v: ~F.array_contains(F.array(*[F.lit(c) for c in ITEM_COLUMNS]), k))

    def overlay(name: str):
        present = F.coalesce(F.map_contains_key(fields, F.lit(name)), F.lit(False))
        listing_value = F.col(name) if name in LISTING_FIELDS else F.lit(None).cast("string")
        return F.when(present, fields[name]).otherwise(listing_value)

    item_title_differs = F.coalesce(
        F.map_contains_key(fields, F.lit("title")), F.lit(False)
    ) & ~F.coalesce(fields["title"] == F.col("title"), F.lit(False))
    return joined.select(
        "run_id",
        "snapshot_id",
        "card_pos",
        "batch_no",
        "slot",
        "ad_id",
        overlay("title").alias("title"),
        "url",
        "region",
        "price",
        *[overlay(c).alias(c) for c in ITEM_COLUMNS if c != "title"],
        # like the export, extra is null when the item has no other fields
        F.when(F.size(others) > 0, others).alias("extra"),
        item_title_differs.alias("title_mismatch"),
    )


def merge_enrichment(batched: DataFrame, service_calls: DataFrame) -> DataFrame:
    """The enriched listing table of recorded runs.

    ``batched`` is the output of :func:`~coverlens.operators.batches.assign_batches`.
    """
    return merge_items(batched, answer_items(service_calls))


def unanswered_listings(batched: DataFrame, service_calls: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Listings of recorded runs that got no classification, with the reason.

    ``reason`` is ``unsent`` when the batch has no log row, ``short_answer`` when the
    batch has an answer, whatever was sent after it, and else the batch's final state.
    """
    outcomes = batch_outcomes(service_calls, crawl_runs).select("run_id", "batch_no", "final", "n_returned")
    answered = answers(service_calls).select(
        "run_id",
        "batch_no",
        F.json_array_length(F.get_json_object("body", "$.processed_data")).alias("answer_items"),
    )
    b = batched.join(outcomes, ["run_id", "batch_no"], "left").join(
        answered, ["run_id", "batch_no"], "left"
    )
    dropped = F.col("answer_items").isNull() | (F.col("slot") >= F.col("answer_items"))
    reason = (
        F.when(F.col("final").isNull(), F.lit("unsent"))
        .when(F.col("answer_items").isNull() & (F.col("final") != "enriched"), F.col("final"))
        .otherwise(F.lit("short_answer"))
    )
    return (
        b.where(dropped)
        .withColumn("reason", reason)
        .select("run_id", "snapshot_id", "card_pos", "batch_no", "slot", "ad_id", "title", "reason")
    )


def misaligned_batches(batched: DataFrame, service_calls: DataFrame) -> DataFrame:
    """Answered batches whose items do not line up with the titles sent.

    For every slot below both the item count and the listing count, the
    item's title is compared exactly with the extracted title (an absent or
    null item title differs). A batch is reported when a pair differs or the
    counts differ; ``first_bad_slot`` is the first differing slot or null.
    """
    a = answers(service_calls)
    counts = a.select(
        "run_id",
        "batch_no",
        F.json_array_length(F.get_json_object("body", "$.processed_data")).cast("int").alias("n_returned"),
    )
    items = answer_items(service_calls).select(
        "run_id", "batch_no", F.col("item_pos").alias("slot"), F.col("fields")["title"].alias("item_title")
    )
    pairs = batched.select("run_id", "batch_no", "slot", "title").join(
        items, ["run_id", "batch_no", "slot"], "inner"
    )
    bad = (
        pairs.where(~F.coalesce(F.col("item_title") == F.col("title"), F.lit(False)))
        .groupBy("run_id", "batch_no")
        .agg(F.min("slot").cast("int").alias("first_bad_slot"))
    )
    sizes = batched.groupBy("run_id", "batch_no").agg(F.count("*").cast("int").alias("n_titles"))
    per_batch = (
        counts.join(sizes, ["run_id", "batch_no"], "left")
        .join(bad, ["run_id", "batch_no"], "left")
        .withColumn("n_titles", F.coalesce(F.col("n_titles"), F.lit(0)))
    )
    return per_batch.where(
        F.col("first_bad_slot").isNotNull() | (F.col("n_returned") != F.col("n_titles"))
    ).select("run_id", "batch_no", "n_titles", "n_returned", "first_bad_slot")


def realigned_enrichment(batched: DataFrame, service_calls: DataFrame) -> DataFrame:
    """Listings with the item that is theirs, also where an answer skipped or added items.

    An answer of the batch's length is paired by position. In any other answer the k-th
    listing with a title takes the k-th item with exactly that title; listings without
    an item are dropped. ``moved`` tells that the item was not at the listing's slot.
    """
    batch = ["run_id", "batch_no"]
    items = answer_items(service_calls).withColumn("item_title", F.col("fields")["title"])
    sizes = batched.groupBy(*batch).agg(F.count("*").alias("n_titles"))
    answered = items.groupBy(*batch).agg(F.count("*").alias("n_items"))
    aligned = sizes.join(answered, batch).select(*batch, (F.col("n_titles") == F.col("n_items")).alias("aligned"))

    def placed(rows: DataFrame, title: str, position: str) -> DataFrame:
        """``name`` and ``place``, equal for a listing and its item; a batch holds a few hundred rows at most."""
        nth = F.row_number().over(Window.partitionBy(*batch, title).orderBy(position)) - 1
        return rows.join(aligned, batch).withColumns(
            {
                "name": F.when(F.col("aligned"), F.lit("")).otherwise(F.col(title)),
                "place": F.when(F.col("aligned"), F.col(position)).otherwise(nth),
            }
        ).drop("aligned")

    listings = placed(batched.select(*batch, "snapshot_id", "card_pos", "slot", "ad_id", "title"), "title", "slot")
    paired = listings.join(placed(items, "item_title", "item_pos"), [*batch, "name", "place"])
    values = [F.col("fields")[c].alias(c) for c in ("marka", "model", "catalog_number", "group0", "group1", "group2")]
    moved = (F.col("item_pos") != F.col("slot")).alias("moved")
    return paired.select("run_id", "snapshot_id", "card_pos", "batch_no", "slot", "item_pos", "ad_id", "title", *values, moved)
