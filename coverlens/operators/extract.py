"""Listing extraction from saved result pages.

Extraction is one narrow stage: the page rows stay in their scan
partitions, each Arrow batch of pages is parsed on the executor by
:func:`coverlens.operators.html_cards.parse_cards`, and every page comes back
as one row carrying an array of its cards. Downstream operators explode that
array (listings, rejected cards) or measure it (page health), so the page's
own columns never have to be joined back.

Only the columns an operator needs are selected before the Python stage,
because Catalyst cannot prune through it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from coverlens.operators.html_cards import parse_cards
from coverlens.session import ship_package

CARD_TYPE = StructType(
    [
        StructField("card_index", IntegerType(), False),
        StructField("card_pos", IntegerType(), True),
        StructField("ad_id", StringType(), False),
        StructField("title", StringType(), False),
        StructField("url", StringType(), False),
        StructField("region", StringType(), False),
        StructField("price", StringType(), False),
        StructField("reason", StringType(), True),
    ]
)

_ARROW_CARD = pa.struct(
    [
        pa.field("card_index", pa.int32(), False),
        pa.field("card_pos", pa.int32(), True),
        pa.field("ad_id", pa.string(), False),
        pa.field("title", pa.string(), False),
        pa.field("url", pa.string(), False),
        pa.field("region", pa.string(), False),
        pa.field("price", pa.string(), False),
        pa.field("reason", pa.string(), True),
    ]
)

LISTING_COLUMNS = ("card_pos", "ad_id", "title", "url", "region", "price")


PAGES_AT_ONCE = 64


def parsed_pages(batches: Iterator[pa.RecordBatch], keep: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The ``keep`` columns and ``cards`` of pages with ``html``.

    A batch can hold thousands of pages, whose cards take many times the room of the
    text as Python objects, so only a few pages are parsed at a time.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            html = batch.column(batch.schema.get_field_index("html")).to_pylist()
            cards = [[] if page is None else [c._asdict() for c in parse_cards(page)] for page in html]
            columns = [batch.column(batch.schema.get_field_index(n)) for n in keep]
            columns.append(pa.array(cards, type=pa.list_(pa.field("item", _ARROW_CARD, False))))
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "cards"])


def page_cards(
    pages: DataFrame,
    keep: Sequence[str] = ("snapshot_id", "run_id"),
    include_unreadable: bool = False,
) -> DataFrame:
    """One row per readable page: the ``keep`` columns plus ``cards``.

    ``pages`` must have an ``html`` column; rows with null html are skipped
    unless ``include_unreadable``, in which case they come back with no cards.
    ``cards`` lists every element with a ``data-item-id`` attribute in
    document order, kept or rejected (see :class:`~coverlens.operators.html_cards.Card`).
    """
    keep = list(keep)
    ship_package(pages.sparkSession)
    source = pages if include_unreadable else pages.where(F.col("html").isNotNull())
    source = spread_small_input(source.select(*keep, "html"))
    out_fields = [f for f in source.schema.fields if f.name != "html"]
    out_schema = StructType(out_fields + [StructField("cards", ArrayType(CARD_TYPE, False), False)])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parsed_pages(batches, keep)

    return source.mapInArrow(parse_batches, out_schema)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a coarse batch input over the cluster before a Python stage.

    A large table scans into many splits and is parsed where it lies. A
    small one (a single row group, say) would be parsed by one task, so when
    the scan has fewer partitions than the default parallelism its rows are
    dealt round-robin to that many partitions. The shuffle only happens when
    the input is small enough to fit in so few splits.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def _explode(cards_df: DataFrame, keep: Sequence[str], condition) -> DataFrame:
    return cards_df.select(*keep, F.inline(F.filter("cards", condition)))


def card_rows(pages: DataFrame, keep: Sequence[str] = ("snapshot_id", "run_id")) -> DataFrame:
    """Every card element of every readable page as a row, kept or rejected."""
    keep = list(keep)
    return page_cards(pages, keep).select(*keep, F.inline("cards"))


def valid_listings(cards: DataFrame, keep: Sequence[str] = ("snapshot_id", "run_id")) -> DataFrame:
    """Listings among card rows: a non-empty id and a non-blank title.

    Absent optional fields read as ``''``. Titles are already stripped, so a
    blank title is the empty string.
    """
    optional = {c: F.coalesce(F.col(c), F.lit("")) for c in ("url", "region", "price")}
    valid = cards.where((F.col("ad_id") != "") & (F.col("title") != ""))
    return valid.withColumns(optional).select(*keep, *LISTING_COLUMNS)


def extract_listings(snapshots: DataFrame, keep: Sequence[str] = ("snapshot_id", "run_id")) -> DataFrame:
    """The raw listing table: one row per kept card.

    Columns are ``keep`` (by default ``snapshot_id, run_id``) followed by
    ``card_pos, ad_id, title, url, region, price``. A card is kept when its
    id is not empty and its title is not blank; ``card_pos`` numbers a page's
    kept cards from 0. Repeated pages give repeated rows.
    """
    keep = list(keep)
    return valid_listings(card_rows(snapshots, keep), keep)


def rejected_cards(snapshots: DataFrame) -> DataFrame:
    """Cards that extraction drops, with the reason, for quarantine.

    ``reason`` is ``empty_id`` for an empty attribute value, else ``no_title``
    when the card has no title element, else ``blank_title``.
    """
    keep = ["snapshot_id", "run_id"]
    cards = page_cards(snapshots, keep)
    return _explode(cards, keep, lambda c: c["reason"].isNotNull()).select(
        *keep, "card_index", "ad_id", "reason"
    )


def snapshot_health(snapshots: DataFrame) -> DataFrame:
    """Validate every saved page.

    One row per snapshot: ``status`` (``unreadable``, ``empty``, ``no_cards``
    or ``ok``), ``cards`` found, ``listings`` kept, ``rejected`` cards, and
    ``duplicate_of``: the smallest snapshot id of the same run with identical
    text (after CR LF becomes LF) when that is smaller than this one.

    Duplicates are found by grouping on ``(run_id, sha2(text))`` instead of
    comparing pages pairwise: the aggregation combines map-side, and a page
    saved many times is one skewed join key that adaptive execution splits.
    """
    base = snapshots.select(
        "snapshot_id",
        "run_id",
        "html",
        F.sha2(F.regexp_replace("html", "\r\n", "\n"), 256).alias("text_hash"),
        (F.length("html") == 0).alias("is_empty"),
    )
    parsed = page_cards(base, ["snapshot_id", "run_id", "text_hash", "is_empty"], True).select(
        "snapshot_id",
        "run_id",
        "text_hash",
        "is_empty",
        F.size("cards").cast("int").alias("cards"),
        F.size(F.filter("cards", lambda c: c["reason"].isNull())).cast("int").alias("listings"),
    )
    first_copy = (
        base.where(F.col("text_hash").isNotNull())
        .groupBy("run_id", "text_hash")
        .agg(F.min("snapshot_id").alias("first_id"))
    )
    pages = parsed.join(first_copy, ["run_id", "text_hash"], "left")
    return pages.select(
        "snapshot_id",
        "run_id",
        F.when(F.col("text_hash").isNull(), F.lit("unreadable"))
        .when(F.col("is_empty"), F.lit("empty"))
        .when(F.col("cards") == 0, F.lit("no_cards"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        "cards",
        "listings",
        (F.col("cards") - F.col("listings")).alias("rejected"),
        F.when(F.col("first_id") < F.col("snapshot_id"), F.col("first_id")).alias("duplicate_of"),
    )


def quarantined_pages(health: DataFrame) -> DataFrame:
    """Pages to set aside: unreadable ones and repeated saves of a run's page."""
    return health.where((F.col("status") == "unreadable") | F.col("duplicate_of").isNotNull())


def union_listings(page_sets: Sequence[DataFrame]) -> DataFrame:
    """Listings of several page sets in one table; repeated pages stay repeated.

    Each set has ``page_id`` and ``html``. A page's id is prefixed with the
    index of its set (``"0:"``, ``"1:"``, ...), so ``(page_id, card_pos)``
    identifies a listing even when two sets hold the same file name.
    """
    parts = [
        extract_listings(pages.withColumn("page_id", F.concat(F.lit(f"{i}:"), F.col("page_id"))), ("page_id",))
        for i, pages in enumerate(page_sets)
    ]
    if not parts:
        raise ValueError("no page sets given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
