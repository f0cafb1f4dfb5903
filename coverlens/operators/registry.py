"""Listing sightings over time: the listing registry, price periods,
first appearances and the title classification cache.

A sighting is one extracted listing with its page's ``fetched_at``. The
latest sighting of an ad is the greatest ``(fetched_at, snapshot_id,
card_pos)``; taking it with ``max`` over a struct combines map-side, so an ad
promoted on every page costs one row per partition in the shuffle and a page
that arrives late can never overwrite newer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.functions.timeutil import utc_date
from coverlens.session import stored

REGISTRY_VALUES = ("title", "url", "region", "price")


def sightings(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Extracted listings with their snapshot's ``fetched_at``.

    ``listings`` come from :func:`~coverlens.operators.extract.extract_listings`
    with ``fetched_at`` kept, or are joined to ``snapshots`` here when absent.
    """
    if "fetched_at" in listings.columns:
        return listings
    return listings.join(snapshots.select("snapshot_id", "fetched_at"), "snapshot_id")


def registry_state(sighted: DataFrame) -> DataFrame:
    """Mergeable registry state: per ``ad_id`` the first and last sighting,
    the number of sightings and the latest sighting's values.

    The distinct runs per ad are kept apart, as ``(ad_id, run_id)`` pairs
    (:func:`ad_run_pairs`), because a count of runs cannot be merged.
    """
    latest = F.max(F.struct("fetched_at", "snapshot_id", "card_pos", *REGISTRY_VALUES)).alias("_latest")
    return sighted.groupBy("ad_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        latest,
    )


def ad_run_pairs(sighted: DataFrame) -> DataFrame:
    """Distinct ``(ad_id, run_id)`` pairs: the state behind the ``runs`` count."""
    return sighted.select("ad_id", "run_id").distinct()


def finish_registry(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """The registry table from its mergeable state."""
    runs = pairs.groupBy("ad_id").agg(F.count("*").alias("runs"))
    return state.join(runs, "ad_id").select(
        "ad_id",
        "first_seen",
        "last_seen",
        "sightings",
        "runs",
        *[F.col(f"_latest.{c}").alias(c) for c in REGISTRY_VALUES],
    )


def merge_registry(
    state: DataFrame, pairs: DataFrame, new_sightings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of new sightings into a stored registry state.

    Only ads seen in the batch change; counts add up, extremes and the
    latest sighting are combined with ``min``/``max``, so merging batches in
    any order gives the same registry as one pass over all pages.
    """
    fresh = registry_state(new_sightings)
    merged = state.unionByName(fresh).groupBy("ad_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.max("_latest").alias("_latest"),
    )
    merged_pairs = pairs.unionByName(ad_run_pairs(new_sightings)).distinct()
    return merged, merged_pairs


def listing_registry(sighted: DataFrame) -> DataFrame:
    """One current row per listing: first and last seen, sightings, runs and
    the values of its latest sighting."""
    return finish_registry(registry_state(sighted), ad_run_pairs(sighted))


def price_history(sighted: DataFrame, slices: int | None = None) -> DataFrame:
    """Each listing's price periods.

    A period starts at an ad's first sighting and wherever the price text
    differs from the previous sighting's (ordered by ``fetched_at,
    snapshot_id, card_pos``). ``valid_to`` is the next period's
    ``valid_from``, null for the open period.

    An ad promoted on most pages would put a large share of all sightings
    into one window partition, and a crawl fetches many pages within the
    same hour, so no clock interval bounds an ad's share either. Instead the
    sightings are range-partitioned on ``(ad_id, fetched_at, snapshot_id,
    card_pos)`` into ``slices`` parts (by default the session's shuffle
    partitions); each part holds a contiguous stretch of the order, so a hot
    ad spans many parts and each (ad, part) stretch is at most one part. Each
    stretch compares neighbours and counts changes on its own, a small table
    with one row per (ad, part) (first and last price, changes) links each
    stretch to the one before it and numbers the periods, and ``valid_to``
    comes from an equi-join of period ``k`` with period ``k + 1``. The range
    bounds are sampled from the input once, so ``sighted`` should be a
    stored table rather than a fresh extraction.
    """
    order = ["fetched_at", "snapshot_id", "card_pos"]
    n = slices or int(sighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, since both branches below need the same part numbers
    rows = stored(
        sighted.select("ad_id", *order, "price")
        .repartitionByRange(n, "ad_id", *order)
        .withColumn("_b", F.spark_partition_id()),
        "sightings",
    )
    in_bucket = Window.partitionBy("ad_id", "_b").orderBy(*order)
    prev = F.lag("price").over(in_bucket)
    flagged = rows.withColumn(
        "_inner_start", (prev.isNotNull() & (prev != F.col("price"))).cast("int")
    ).withColumn("_inner_count", F.sum("_inner_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = flagged.groupBy("ad_id", "_b").agg(
        F.min_by("price", F.struct(*order)).alias("_first_price"),
        F.max_by("price", F.struct(*order)).alias("_last_price"),
        F.sum("_inner_start").alias("_inner_starts"),
    )
    over_buckets = Window.partitionBy("ad_id").orderBy("_b")
    prev_last = F.lag("_last_price").over(over_buckets)
    linked = buckets.withColumn(
        "_first_start", (prev_last.isNull() | (prev_last != F.col("_first_price"))).cast("int")
    ).withColumn("_starts", F.col("_first_start") + F.col("_inner_starts"))
    linked = linked.withColumn(
        "_offset",
        F.coalesce(F.sum("_starts").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("ad_id", "_b", "_first_start", "_offset")
    numbered = flagged.join(linked, ["ad_id", "_b"]).withColumn(
        "_period", F.col("_offset") + F.col("_first_start") + F.col("_inner_count")
    )
    periods = numbered.groupBy("ad_id", "_period").agg(
        F.min_by("price", F.struct(*order)).alias("price"),
        F.min("fetched_at").alias("valid_from"),
        F.count("*").alias("sightings"),
    )
    following = periods.select(
        "ad_id", (F.col("_period") - 1).alias("_period"), F.col("valid_from").alias("valid_to")
    )
    return periods.join(following, ["ad_id", "_period"], "left").select(
        "ad_id", "valid_from", "valid_to", "price", "sightings"
    )


def upsert_price_history(history: DataFrame, stored_sightings: DataFrame, new_sightings: DataFrame) -> DataFrame:
    """Merge a batch of new sightings into stored price periods.

    Periods of ads the batch does not mention stay as stored. For ads it
    mentions, the periods are rebuilt from their stored sightings plus the
    new ones, so a changed price closes the open period and a page that
    arrives late lands in its place in time instead of reopening history.
    Only the mentioned ads' sightings are read back.
    """
    seen = new_sightings.select("ad_id").distinct()
    untouched = history.join(seen, "ad_id", "left_anti")
    columns = ["ad_id", "fetched_at", "snapshot_id", "card_pos", "price"]
    mentioned = stored_sightings.select(*columns).join(seen, "ad_id", "left_semi")
    rebuilt = price_history(mentioned.unionByName(new_sightings.select(*columns)))
    return untouched.unionByName(rebuilt.select(*history.columns))


def new_listings_per_day(sighted: DataFrame) -> DataFrame:
    """Listings seen for the first time each UTC day, and daily sightings."""
    s = sighted.select("ad_id", "fetched_at").withColumn("day", utc_date("fetched_at"))
    first = s.groupBy("ad_id").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count("*").alias("new_ads")
    )
    daily = s.groupBy("day").agg(
        F.count_distinct("ad_id").alias("seen_ads"), F.count("*").alias("sightings")
    )
    out = daily.join(first, "day", "left")
    return out.select("day", F.coalesce("new_ads", F.lit(0)).cast("bigint").alias("new_ads"), "seen_ads", "sightings")


def listing_age(sighted: DataFrame, crawl_runs: DataFrame, reference_time) -> DataFrame:
    """How long each listing has been visible and how long it has been idle.

    ``reference_time`` is a column expression or literal timestamp, normally
    the latest ``fetched_at`` of all snapshots.
    """
    s = sighted.join(crawl_runs.select("run_id", "search_query"), "run_id", "left")
    per_ad = s.groupBy("ad_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("search_query").alias("queries"),
    )
    day = F.lit(86_400_000_000)

    def whole_days(a, b):
        return F.floor((F.unix_micros(b) - F.unix_micros(a)) / day).cast("int")

    return per_ad.select(
        "ad_id",
        "first_seen",
        "last_seen",
        whole_days(F.col("first_seen"), F.col("last_seen")).alias("age_days"),
        whole_days(F.col("last_seen"), reference_time).alias("idle_days"),
        "runs",
        "queries",
    )


def classification_cache(enriched: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Title-to-classification cache, newest run winning.

    The winner for each ``raw_item`` is the row of the newest run (latest
    ``started_at``, then largest ``run_id``); within that run the smallest
    ``(group0, group1, group2, marka, model, catalog_number)`` with nulls
    first. One ``max``/``min`` over a struct picks it map-side.
    """
    e = enriched.where(F.col("raw_item").isNotNull()).join(
        crawl_runs.select("run_id", "started_at"), "run_id", "left"
    )
    classification = ("group0", "group1", "group2", "marka", "model", "catalog_number")
    # newest run first: negate the run order so that one min() picks the winner
    rank = F.struct(
        F.coalesce(-F.unix_micros("started_at"), F.lit(2**63 - 1)).alias("_t"),
        (-F.col("run_id")).alias("_r"),
        *[F.col(c) for c in classification],
    )
    win = e.groupBy("raw_item").agg(F.min(F.struct(rank.alias("_k"), "run_id")).alias("_w"))
    return win.select(
        "raw_item",
        F.col("_w.run_id").alias("run_id"),
        *[F.col(f"_w._k.{c}").alias(c) for c in ("marka", "model", "catalog_number", "group0", "group1", "group2")],
    )


def merge_classification_cache(cache: DataFrame, update: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Upsert newer entries into a stored cache; a newer run replaces older entries."""
    cols = ("raw_item", "run_id", "marka", "model", "catalog_number", "group0", "group1", "group2")
    both = cache.select(*cols).unionByName(update.select(*cols))
    return classification_cache(both, crawl_runs)


def titles_to_classify(listings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Extracted titles the cache does not know yet, with their volume."""
    known = enriched.where(F.col("raw_item").isNotNull()).select(F.col("raw_item").alias("title")).distinct()
    per_title = listings.groupBy("title").agg(
        F.count("*").alias("listings"), F.min("snapshot_id").alias("first_snapshot_id")
    )
    return per_title.join(known, "title", "left_anti")


def cache_hit_rate(listings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per run: listings, those whose title the classification cache already
    knows (equal to a non-null ``raw_item``), distinct titles, and the share
    of listings that need no service call."""
    known = enriched.where(F.col("raw_item").isNotNull()).select(F.col("raw_item").alias("title")).distinct()
    known = known.withColumn("_known", F.lit(True))
    tagged = listings.select("run_id", "title").join(known, "title", "left")
    per_run = tagged.groupBy("run_id").agg(
        F.count("*").alias("listings"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("known_listings"),
        F.count_distinct("title").alias("titles"),
    )
    return per_run.withColumn("hit_share", F.col("known_listings") / F.col("listings"))


CACHED = ("marka", "model", "catalog_number", "group0", "group1", "group2")


def newly_answered(merged: DataFrame, cache: DataFrame) -> DataFrame:
    """Cache entries for titles that the service answered and the cache lacks: the first listing's answer."""
    first = F.min_by(F.struct("run_id", *CACHED), F.struct("snapshot_id", "card_pos")).alias("one")
    answered = merged.where(F.col("raw_item").isNotNull()).groupBy("raw_item").agg(first).select("raw_item", "one.*")
    return answered.join(cache, "raw_item", "left_anti")


def cache_first_enrichment(listings: DataFrame, cache: DataFrame, new: DataFrame) -> DataFrame:
    """Every listing classified by its title: from the cache, else from the newly answered titles, else not at all."""
    known = cache.withColumn("source", F.lit("cache")).unionByName(new.withColumn("source", F.lit("service")))
    known = known.select(F.col("raw_item").alias("title"), "source", *CACHED)
    source = F.coalesce("source", F.lit("none")).alias("source")
    return listings.select("snapshot_id", "card_pos", "run_id", "ad_id", "title").join(known, "title", "left").select(
        "snapshot_id", "card_pos", "run_id", "ad_id", "title", source, *CACHED
    )


def service_drift_by_day(merged: DataFrame, cache: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per day, titles that the service answered and the cache knows, and those now classified differently."""
    days = crawl_runs.select("run_id", F.col("request_day").alias("day"))
    answers = normalize_keys(merged.where(F.col("raw_item").isNotNull()).select("run_id", "raw_item", *KEY)).distinct()
    cached = normalize_keys(cache).select("raw_item", F.struct(*KEY).alias("cached"))
    compared = answers.join(days, "run_id").join(cached, "raw_item")
    titles = compared.groupBy("day", "raw_item").agg(F.max(F.struct(*KEY) != F.col("cached")).alias("changed"))
    counted = titles.groupBy("day").agg(F.count("*").alias("titles"), F.count_if("changed").alias("changed"))
    return counted.withColumn("share", F.col("changed") / F.col("titles"))
