"""Catalog coverage: which catalog combinations have listings, and which do not.

Keys are ``(group0, group1, group2)`` with null read as ``''`` and compared
exactly. Enriched keys outside the catalog are ignored, and repeated rows on
either side change nothing but frequencies.

Every operator works on distinct keys before joining: the distinct
aggregation combines map-side, so a combination carried by a large share of
listings never reaches one task as more than one row per partition. The
number of distinct combinations is far smaller than the listings, and
adaptive execution broadcasts the smaller key set when its measured size
allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.functions.percent import percent_of
from coverlens.functions.text import normal_text, strip_unicode_space

# reason given for every gap row ("absent")
GAP_REASON = "отсутствует"


def distinct_combinations(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Distinct normalized keys of a table."""
    return normalize_keys(df.select(*keys), keys).distinct()


def missing_combinations(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Distinct catalog keys that no enriched listing has."""
    return distinct_combinations(catalog, keys).join(distinct_combinations(enriched, keys), list(keys), "left_anti")


def covered_combinations(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Distinct catalog keys that at least one enriched listing has."""
    return distinct_combinations(catalog, keys).join(distinct_combinations(enriched, keys), list(keys), "left_semi")


def catalog_frequency(catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Catalog rows per key, repeated rows included: the priority of a gap."""
    return normalize_keys(catalog.select(*keys), keys).groupBy(*keys).agg(
        F.count("*").alias("frequency")
    )


def gap_details(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per missing key and distinct catalog ``(marka, model)`` pair.

    ``marka`` and ``model`` stay as stored (nulls equal each other), or are
    empty where the catalog has no such column; ``reason`` is constant and
    ``frequency`` is the key's catalog row count.
    """
    details = [F.col(c) if c in catalog.columns else F.lit("").alias(c) for c in ("marka", "model")]
    cat = normalize_keys(catalog.select(*keys, *details), keys)
    listed = distinct_combinations(enriched, keys)
    per_key = cat.groupBy(*keys).agg(F.count("*").alias("frequency"))
    pairs = cat.join(listed, list(keys), "left_anti").select(*keys, "marka", "model").distinct()
    return pairs.join(per_key, list(keys)).select(
        *keys, "marka", "model", F.lit(GAP_REASON).alias("reason"), "frequency"
    )


def gap_order(keys: Sequence[str] = KEY):
    """Frequency first, then key, brand and model by code point, nulls first."""
    return [F.col("frequency").desc(), *[F.col(k).asc_nulls_first() for k in (*keys, "marka", "model")]]


def prioritize_gaps(gaps: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Gap rows ordered by their key's catalog frequency, highest first.

    Ties are broken by key, brand and model in code-point order with nulls
    first, so the order is the same on every run. The sort is a range
    exchange, so the sorted parts can be written in order.
    """
    return gaps.orderBy(*gap_order(keys))


def find_missing_coverage(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The prioritized gap list: gap rows ordered by catalog frequency."""
    return prioritize_gaps(gap_details(enriched, catalog, keys), keys)


def top_gaps(enriched: DataFrame, catalog: DataFrame, n: int = 20, keys: Sequence[str] = KEY) -> DataFrame:
    """The ``n`` highest-priority gap rows with their 1-based ``rank``.

    ``orderBy`` followed by ``limit`` plans as a top-k per partition and a
    merge of ``n`` rows per partition, never a full sort.
    """
    top = gap_details(enriched, catalog, keys).orderBy(*gap_order(keys)).limit(n)
    # the ranks come from at most n rows, so one window partition is fine here
    w = Window.orderBy(*gap_order(keys))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def coverage_counts(total: str, covered: str):
    return [
        F.col(total).alias("total_combinations"),
        F.col(covered).alias("covered_combinations"),
        (F.col(total) - F.col(covered)).alias("missing_combinations"),
        percent_of(F.col(covered), F.col(total)).alias("coverage_percentage"),
    ]


def marked_catalog_keys(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Distinct catalog keys with ``covered`` true when some listing has the key."""
    listed = distinct_combinations(enriched, keys).withColumn("covered", F.lit(True))
    return distinct_combinations(catalog, keys).join(listed, list(keys), "left").withColumn(
        "covered", F.coalesce(F.col("covered"), F.lit(False))
    )


def coverage_report(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row: total, covered and missing combinations and the covered percent.

    An empty catalog gives zeros and 0.0 %.
    """
    marked = marked_catalog_keys(enriched, catalog, keys)
    counts = marked.agg(
        F.count("*").alias("t"), F.count_if(F.col("covered")).alias("c")
    )
    return counts.select(*coverage_counts("t", "c"))


def coverage_by_group0(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The coverage report per top-level group."""
    marked = marked_catalog_keys(enriched, catalog, keys)
    counts = marked.groupBy(keys[0]).agg(
        F.count("*").alias("t"), F.count_if(F.col("covered")).alias("c")
    )
    return counts.select(keys[0], *coverage_counts("t", "c"))


def coverage_rollup(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Coverage at every level of the hierarchy in one pass.

    Level 0 is the whole catalog, level 1 each group0, level 2 each
    ``(group0, group1)`` and level 3 each full key. ``prefix_listed`` is true
    when some listing shares the prefix's set parts, whether or not its full
    key is in the catalog.
    """
    g0, g1, g2 = KEY
    marked = marked_catalog_keys(enriched, catalog)
    rolled = marked.rollup(g0, g1, g2).agg(
        F.count("*").alias("total_combinations"),
        F.count_if(F.col("covered")).alias("covered_combinations"),
        F.grouping_id().alias("_gid"),
    )
    # a total over no keys is still a row, which a rollup leaves out
    total = marked.agg(F.count("*").alias("total_combinations"), F.count_if(F.col("covered")).alias("covered_combinations"))
    nothing = [F.lit(None).cast("string").alias(g) for g in (g0, g1, g2)]
    total = total.select(*nothing, "*", F.lit(7).cast("long").alias("_gid"))
    rolled = rolled.where("_gid <> 7").unionByName(total)
    level = (
        F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3)
    )
    rolled = rolled.withColumn("level", level.cast("int"))
    listed = distinct_combinations(enriched)
    prefixes = (
        listed.rollup(g0, g1, g2)
        .agg(F.grouping_id().alias("_gid"))
        .withColumn("prefix_listed", F.lit(True))
    )
    # grouping columns are null where rolled up; null-safe equality matches them
    cond = [
        rolled["_gid"] == prefixes["_gid"],
        rolled[g0].eqNullSafe(prefixes[g0]),
        rolled[g1].eqNullSafe(prefixes[g1]),
        rolled[g2].eqNullSafe(prefixes[g2]),
    ]
    out = rolled.join(prefixes, cond, "left")
    return out.select(
        "level",
        rolled[g0].alias(g0),
        rolled[g1].alias(g1),
        rolled[g2].alias(g2),
        "total_combinations",
        "covered_combinations",
        F.coalesce(F.col("prefix_listed"), F.lit(False)).alias("prefix_listed"),
    )


def uncataloged_combinations(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Listed keys that no catalog row has, with their supply counts."""
    e = normalize_keys(enriched.select(*keys, "ad_id", "run_id"), keys)
    outside = e.join(distinct_combinations(catalog, keys), list(keys), "left_anti")
    return outside.groupBy(*keys).agg(
        F.count("*").alias("listing_rows"),
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("run_id").alias("runs"),
    )


def listing_counts(enriched: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Rows, distinct ads and distinct runs per listed key."""
    e = normalize_keys(enriched.select(*keys, "ad_id", "run_id"), keys)
    return e.groupBy(*keys).agg(
        F.count("*").alias("listing_rows"),
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("run_id").alias("runs"),
    )


def combination_listing_counts(enriched: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Supply depth of every catalog key; zero for gaps."""
    freq = catalog_frequency(catalog, keys).withColumnRenamed("frequency", "catalog_rows")
    counts = listing_counts(enriched, keys)
    joined = freq.join(counts, list(keys), "left")
    return joined.select(
        *keys,
        "catalog_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("listing_rows", "ads", "runs")],
    )


def near_miss_gaps(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Missing catalog keys that equal a listed key once case and white space
    are normalized; one row per such pair."""
    def with_normal(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumns({f"_n{i}": normal_text(F.col(f"{prefix}{k}")) for i, k in enumerate(KEY)})

    missing = missing_combinations(enriched, catalog)
    listed = distinct_combinations(enriched).select(*[F.col(k).alias(f"listing_{k}") for k in KEY])
    m = with_normal(missing, "")
    lst = with_normal(listed, "listing_")
    pairs = m.join(lst, [f"_n{i}" for i in range(len(KEY))])
    return pairs.select(*KEY, *[f"listing_{k}" for k in KEY])


def brand_model_gaps(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog ``(key, marka, model)`` combinations without listings.

    All five parts read null as ``''``. ``category_covered`` tells whether the
    three-part key itself has listings.
    """
    five = (*KEY, "marka", "model")
    cat = normalize_keys(catalog.select(*five), five)
    freq = cat.groupBy(*five).agg(F.count("*").alias("frequency"))
    listed5 = distinct_combinations(enriched, five)
    missing = freq.join(listed5, list(five), "left_anti")
    listed3 = distinct_combinations(enriched).withColumn("category_covered", F.lit(True))
    return missing.join(listed3, list(KEY), "left").select(
        *five, "frequency", F.coalesce(F.col("category_covered"), F.lit(False)).alias("category_covered")
    )


def coverage_by_part(enriched: DataFrame, catalog: DataFrame, part: str) -> DataFrame:
    """Distinct catalog keys covered by the listings of each value of ``part``.

    ``part`` is a listing column such as ``run_id`` or ``region``; null
    values are left out. Returns ``part, covered_combinations``.
    """
    listed = normalize_keys(enriched.where(F.col(part).isNotNull()).select(part, *KEY)).distinct()
    covered = listed.join(distinct_combinations(catalog), list(KEY), "left_semi")
    return covered.groupBy(part).agg(F.count("*").alias("covered_combinations"))


def coverage_by_run(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much of the catalog each exported run covered on its own."""
    rows = enriched.groupBy("run_id").agg(F.count("*").alias("rows"))
    total = F.lit(distinct_combinations(catalog).count()).cast("bigint")
    covered = coverage_by_part(enriched, catalog, "run_id")
    out = rows.join(covered, "run_id", "left")
    c = F.coalesce(F.col("covered_combinations"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id",
        "rows",
        total.alias("total_combinations"),
        c.alias("covered_combinations"),
        percent_of(c, total).alias("coverage_percentage"),
    )


def regional_coverage(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog combinations listed in each region."""
    e = enriched.where(F.col("region").isNotNull())
    rows = e.groupBy("region").agg(F.count("*").alias("listing_rows"))
    total = F.lit(distinct_combinations(catalog).count()).cast("bigint")
    covered = coverage_by_part(e, catalog, "region")
    out = rows.join(covered, "region", "left")
    c = F.coalesce(F.col("covered_combinations"), F.lit(0)).cast("bigint")
    return out.select(
        "region",
        "listing_rows",
        c.alias("covered_combinations"),
        percent_of(c, total).alias("coverage_percentage"),
    )


def regional_gaps(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog keys missing in each region that has listings.

    The result is inherently one row per (region, catalog key) pair without
    listings. Regions are numbered once (a count and a window over the
    distinct regions only); every catalog key is then paired with each region
    number by an equi-join, and the covered pairs are removed by an anti join.
    ``listed_elsewhere`` is true when any listing has the key: a gap region
    has none, so such a listing belongs to another region or to none.
    """
    regional = enriched.where(F.col("region").isNotNull())
    regions = regional.select("region").distinct()
    n_regions = regions.count()
    numbered = regions.withColumn("_r", F.row_number().over(Window.orderBy("region")) - 1)
    freq = catalog_frequency(catalog)
    if n_regions == 0:
        return freq.select(F.lit(None).cast("string").alias("region"), *KEY, "frequency",
                           F.lit(False).alias("listed_elsewhere")).limit(0)
    slots = freq.withColumn("_r", F.explode(F.sequence(F.lit(0), F.lit(n_regions - 1))))
    candidates = slots.join(numbered, "_r").drop("_r")
    region_keys = normalize_keys(regional.select("region", *KEY)).distinct()
    gaps = candidates.join(region_keys, ["region", *KEY], "left_anti")
    listed = distinct_combinations(enriched).withColumn("listed_elsewhere", F.lit(True))
    out = gaps.join(listed, list(KEY), "left")
    return out.select(
        "region", *KEY, "frequency", F.coalesce(F.col("listed_elsewhere"), F.lit(False)).alias("listed_elsewhere")
    )


def search_query_coverage(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog coverage contributed by each search query, and what only it covers."""
    e = enriched.join(crawl_runs.select("run_id", "search_query"), "run_id")
    runs = e.groupBy("search_query").agg(F.count_distinct("run_id").alias("runs"))
    covered = normalize_keys(e.select("search_query", *KEY)).distinct().join(
        distinct_combinations(catalog), list(KEY), "left_semi"
    )
    per_key = covered.groupBy(*KEY).agg(F.count("*").alias("_queries"))
    tagged = covered.join(per_key, list(KEY))
    counts = tagged.groupBy("search_query").agg(
        F.count("*").alias("covered_combinations"),
        F.count_if(F.col("_queries") == 1).alias("unique_combinations"),
    )
    out = runs.join(counts, "search_query", "left")
    return out.select(
        "search_query",
        "runs",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("covered_combinations", "unique_combinations")],
    )


def gap_priority_by_group0(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per top-level group: missing combinations and their total catalog rows,
    the weight of the group's gaps, with its share of all missing weight."""
    freq = catalog_frequency(catalog)
    missing = freq.join(distinct_combinations(enriched), list(KEY), "left_anti")
    per_group = missing.groupBy("group0").agg(
        F.count("*").alias("missing_combinations"), F.sum("frequency").alias("missing_catalog_rows")
    )
    # one row per top-level group reaches this window
    total = F.sum("missing_catalog_rows").over(Window.partitionBy())
    return per_group.withColumn("weight_share", F.col("missing_catalog_rows") / total)


def gap_diagnosis(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every missing catalog key with its likely cause.

    ``incomplete_key``: a part is blank. ``spelling``: a listed key differs only in case
    or white space. ``filed_elsewhere``: listings carry a part number of the key's
    catalog rows, ``part_number_ads`` of them. ``no_supply``: none of these.
    """
    keys = list(KEY)
    missing = catalog_frequency(catalog).join(distinct_combinations(enriched), keys, "left_anti")
    numbered = strip_unicode_space(F.col("catalog_number")) != ""
    numbers = normalize_keys(catalog.where(numbered).select(*KEY, "catalog_number")).distinct()
    ads = enriched.where(numbered).select("catalog_number", "ad_id").distinct()
    filed = numbers.join(missing, keys, "left_semi").join(ads, "catalog_number")
    filed = filed.groupBy(*KEY).agg(F.count_distinct("ad_id").alias("part_number_ads"))
    spelled = near_miss_gaps(enriched, catalog).select(*KEY).distinct().withColumn("spelled", F.lit(True))
    blank = F.least(*[F.length(strip_unicode_space(F.col(k))) for k in KEY]) == 0
    n_ads = F.coalesce("part_number_ads", F.lit(0)).cast("bigint")
    cause = (
        F.when(blank, "incomplete_key").when(F.col("spelled"), "spelling").when(n_ads > 0, "filed_elsewhere").otherwise("no_supply")
    )
    return missing.join(spelled, keys, "left").join(filed, keys, "left").select(
        *KEY, "frequency", n_ads.alias("part_number_ads"), cause.alias("cause")
    )
