"""What the marketplace offers for catalog lines: supply in gaps, and prices of the closest offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.functions.text import strip_unicode_space
from coverlens.operators.coverage import missing_combinations
from coverlens.operators.supply import priced_listings


def title_words(title: str) -> Column:
    """The distinct words of a title in lower case: runs of letters, marks and numbers."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit("[\\p{L}\\p{M}\\p{N}]+"), F.lit(0)))


def fitting_titles(wanted: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs of a ``wanted`` title and a ``listed`` one that has all its words; both tables hold distinct ``title`` rows.

    A wanted title meets only the listed ones that have its rarest word, so common words
    don't bring titles together.
    """
    words = listed.select("title", title_words("title").alias("words")).where(F.size("words") > 0)
    by_word = words.select(F.explode("words").alias("word"), F.col("title").alias("listed_title"), "words")
    times = by_word.groupBy("word").agg(F.count("*").alias("times"))
    asked = wanted.select("title", title_words("title").alias("asked"))
    known = asked.select("title", "asked", F.explode("asked").alias("word")).join(times, "word")
    rarest = known.groupBy("title", "asked").agg(F.count("*").alias("known"), F.min(F.struct("times", "word")).alias("rarest"))
    rarest = rarest.where(F.col("known") == F.size("asked")).select("title", "asked", "rarest.word")
    return rarest.join(by_word, "word").where(F.size(F.array_except("asked", "words")) == 0).select("title", "listed_title")


def gap_offers(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog titles of missing combinations that some listing's title has all words of, with the ads that do.

    ``listed_group`` columns hold the combination most of these ads are filed under.
    """
    gaps = normalize_keys(catalog.select(*KEY, "title")).where(F.col("title").isNotNull()).distinct()
    gaps = gaps.join(missing_combinations(enriched, catalog), list(KEY), "left_semi")
    listed = normalize_keys(enriched.select("title", "ad_id", *KEY)).where(F.col("title").isNotNull()).distinct()
    pairs = fitting_titles(gaps.select("title").distinct(), listed.select("title").distinct())
    offers = pairs.join(listed.withColumnRenamed("title", "listed_title"), "listed_title").select("title", "ad_id", F.struct(*KEY).alias("key")).distinct()
    per_key = offers.groupBy("title", "key").agg(F.count("*").alias("n"))
    blank = F.struct(*[F.lit("").alias(k) for k in KEY])
    filed = per_key.groupBy("title").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "key")).alias("most"),
        F.coalesce(F.max(F.when(F.col("key") == blank, F.col("n"))), F.lit(0)).alias("unclassified_ads"),
    )
    ads = offers.select("title", "ad_id").distinct().groupBy("title").agg(F.count("*").alias("ads"))
    found = filed.join(ads, "title").select("title", "ads", "unclassified_ads", *[F.col(f"most.key.{k}").alias(f"listed_{k}") for k in KEY])
    return gaps.join(found, "title").select(*KEY, "title", "ads", "unclassified_ads", *[f"listed_{k}" for k in KEY])


LINE = (*KEY, "marka", "model", "catalog_number")
# What an offer must share with a catalog line, the closest first.
LEVELS = {"part_number": ("catalog_number",), "model": (*KEY, "marka", "model"), "brand": (*KEY, "marka"), "combination": KEY}


def offer_prices(offers: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Number of offers, and their lowest, lower median and highest price, for each ``key``."""
    per_price = offers.select(*key, "ad_id", "price_rub").distinct().groupBy(*key, "price_rub").agg(F.count("*").alias("n"))
    of_key = Window.partitionBy(*key)
    up_to = F.sum("n").over(of_key.orderBy("price_rub").rowsBetween(Window.unboundedPreceding, 0))
    counted = per_price.withColumns({"up_to": up_to, "total": F.sum("n").over(of_key)})
    return counted.groupBy(*key).agg(
        F.sum("n").alias("offers"),
        F.min("price_rub").alias("min_rub"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("price_rub"))).alias("median_rub"),
        F.max("price_rub").alias("max_rub"),
    )


def catalog_market_prices(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prices of the closest offers for each distinct catalog line.

    ``level`` tells what these share with the line: its part number, else its model, brand
    or combination; ``none`` if nobody offers even that. An empty part number, model or
    brand is never shared.
    """
    lines = normalize_keys(catalog.select(*LINE), LINE).distinct()
    offers = normalize_keys(priced_listings(enriched), LINE).select(*LINE, "ad_id", "price_rub")
    found = lines
    for level, key in LEVELS.items():
        filled = [strip_unicode_space(F.col(c)) != "" for c in key if c not in KEY]
        usable = offers
        for condition in filled:
            usable = usable.where(condition)
        prices = offer_prices(usable, key)
        closest = F.struct(F.lit(level).alias("level"), "offers", "min_rub", "median_rub", "max_rub")
        found = found.join(prices.select(*key, closest.alias(f"by_{level}")), list(key), "left")
    none = F.struct(F.lit("none").alias("level"), F.lit(0).cast("long").alias("offers"), *[F.lit(None).cast("long").alias(f"{c}_rub") for c in ("min", "median", "max")])
    return found.select(*LINE, F.coalesce(*[f"by_{level}" for level in LEVELS], none).alias("closest")).select(*LINE, "closest.*")
