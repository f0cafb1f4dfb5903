"""Catalog quality checks: repeated lines, malformed keys, split taxonomies
and part numbers shared with listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.keys import null_as_empty
from coverlens.functions.text import has_edge_space, strip_unicode_space

CATALOG_COLUMNS = (
    "title",
    "marka",
    "model",
    "catalog_number",
    "group0",
    "group1",
    "group2",
    "group3",
    "group4",
)

# shortest trimmed part number that is matched inside listing titles
MIN_PART_NUMBER = 5

BLANK_KEY = "blank_key"  # the problem of a row that lacks a part of its combination


def row_copies(df: DataFrame, columns) -> DataFrame:
    """Distinct rows (nulls equal) with ``copies``, their number of occurrences."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Catalog lines that occur more than once."""
    return row_copies(catalog, CATALOG_COLUMNS).where(F.col("copies") >= 2)


def catalog_problem(catalog: DataFrame):
    """``blank_key`` when a key part is null or blank, else ``padded_key`` when
    one has white space at either end, else null."""
    parts = ("group0", "group1", "group2")
    blank = None
    padded = None
    for p in parts:
        b = F.col(p).isNull() | (strip_unicode_space(F.col(p)) == "")
        e = F.coalesce(has_edge_space(F.col(p)), F.lit(False))
        blank = b if blank is None else blank | b
        padded = e if padded is None else padded | e
    return F.when(blank, F.lit(BLANK_KEY)).when(padded, F.lit("padded_key"))


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with a key problem, and how often each occurs."""
    copies = row_copies(catalog, CATALOG_COLUMNS)
    return copies.withColumn("problem", catalog_problem(copies)).where(
        F.col("problem").isNotNull()
    ).select(*CATALOG_COLUMNS, "problem", "copies")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog rows without a key problem, unchanged."""
    return catalog.where(catalog_problem(catalog).isNull())


def taxonomy_conflicts(catalog: DataFrame) -> DataFrame:
    """Hierarchy values that sit under more than one parent.

    Level 1 children are group1 values under group0; level 2 children are
    group2 values under ``group0 + ' > ' + group1``. Null reads as ``''`` and
    empty children are skipped.
    """
    c = catalog.select(*[null_as_empty(g).alias(g) for g in ("group0", "group1", "group2")])
    level1 = c.select(F.lit(1).alias("level"), F.col("group1").alias("child"), F.col("group0").alias("parent"))
    level2 = c.select(
        F.lit(2).alias("level"),
        F.col("group2").alias("child"),
        F.concat_ws(" > ", "group0", "group1").alias("parent"),
    )
    edges = level1.unionByName(level2).where(F.col("child") != "")
    per_parent = edges.groupBy("level", "child", "parent").agg(F.count("*").alias("_rows"))
    per_child = per_parent.groupBy("level", "child").agg(
        F.array_sort(F.collect_list("parent")).alias("parents"),
        F.sum("_rows").alias("rows"),
    )
    return per_child.where(F.size("parents") >= 2).select(
        F.col("level").cast("int"), "child", "parents", "rows"
    )


def catalog_number_matches(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog part numbers and whether the classifier ever returned them."""
    cat = catalog.where(F.col("catalog_number").isNotNull()).groupBy("catalog_number").agg(
        F.count("*").alias("catalog_rows")
    )
    lst = enriched.where(F.col("catalog_number").isNotNull()).groupBy("catalog_number").agg(
        F.count("*").alias("listing_rows"), F.count_distinct("ad_id").alias("ads")
    )
    out = cat.join(lst, "catalog_number", "left")
    rows = F.coalesce(F.col("listing_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "catalog_number",
        "catalog_rows",
        rows.alias("listing_rows"),
        F.coalesce(F.col("ads"), F.lit(0)).cast("bigint").alias("ads"),
        (rows > 0).alias("matched"),
    )


def part_number_mentions(enriched: DataFrame, catalog: DataFrame, min_length: int = MIN_PART_NUMBER) -> DataFrame:
    """Listings whose title mentions a catalog part number.

    A part number is a catalog number, trimmed of Unicode white space, of at
    least ``min_length`` characters; it matches when it occurs,
    case-insensitively, inside a listing title.

    Instead of testing every title against every part number, each distinct
    title is cut into its substrings of length ``min_length``. Each such
    prefix seen among the part numbers carries only the set of part-number
    lengths that start with it. A title position whose substring is such a
    prefix becomes one exact substring per length, and those are equi-joined
    with the part numbers themselves. The rows made per title position are
    therefore bounded by the range of part-number lengths, not by how many
    part numbers share a prefix (a maker's numbers often do), and no
    candidate pair is compared after the join. The substrings travel with a
    64-bit hash of the title rather than the title itself; the exact
    substrings are cut from the real text after joining it back.
    """
    trimmed = strip_unicode_space(F.col("catalog_number"))
    parts = (
        catalog.where(F.col("catalog_number").isNotNull())
        .select(trimmed.alias("part_number"))
        .where(F.char_length("part_number") >= min_length)
        .groupBy("part_number")
        .agg(F.count("*").alias("catalog_lines"))
        .withColumn("_lower", F.lower("part_number"))
    )
    prefix_lengths = (
        parts.select(F.substring("_lower", 1, min_length).alias("_gram"), F.char_length("_lower").alias("_len"))
        .where(F.char_length("_gram") == min_length)
        .groupBy("_gram")
        .agg(F.collect_set("_len").alias("_lens"))
    )
    ad_titles = enriched.where(F.col("title").isNotNull()).groupBy("ad_id", "title").agg(
        F.count("*").alias("listing_rows")
    )
    titles = ad_titles.select("title").distinct().select(
        "title", F.lower("title").alias("_ltitle"), F.xxhash64("title").alias("_tid")
    )
    n = F.char_length("_ltitle")
    positions = F.when(n >= min_length, F.sequence(F.lit(1), n - F.lit(min_length - 1))).otherwise(
        F.array().cast("array<int>")
    )
    grams = titles.select("_tid", "_ltitle", F.explode(positions).alias("_pos")).select(
        "_tid", "_pos", F.substring(F.col("_ltitle"), F.col("_pos"), min_length).alias("_gram")
    )
    hits = grams.join(prefix_lengths, "_gram").select("_tid", "_pos", F.explode("_lens").alias("_len"))
    spans = hits.join(titles, "_tid").select(
        "title", F.substring(F.col("_ltitle"), F.col("_pos"), F.col("_len")).alias("_lower")
    )
    matched = spans.join(parts, "_lower").select("title", "part_number", "catalog_lines").distinct()
    return matched.join(ad_titles, "title").select("ad_id", "title", "part_number", "catalog_lines", "listing_rows")
