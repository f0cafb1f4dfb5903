"""Which crawls to run, and in which order, to cover the catalog soonest.

A crawl is one search query in one region. The plan is greedy: the next crawl is
always the one that adds the most catalog keys. Choosing them one at a time would take
one pass over the data for each crawl, so every round here settles many at once: a crawl that
ranks before every other crawl with which it shares an open key can't lose a key to any
of them, and will be chosen with exactly the keys it has now. Since gains only fall, the
chosen crawls in order of their gains are the greedy order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.operators.coverage import distinct_combinations
from coverlens.session import stored

CRAWL = ("search_query", "region")


def crawl_keys(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ``(search_query, region)`` and catalog key of the listings.

    The search query of an unknown run and a null region are read as ``''``.
    """
    region = F.coalesce("region", F.lit("")).alias("region")
    rows = normalize_keys(enriched.select("run_id", region, *KEY)).distinct()
    rows = rows.join(distinct_combinations(catalog), list(KEY), "left_semi")
    named = rows.join(crawl_runs.select("run_id", "search_query"), "run_id", "left")
    return named.select(F.coalesce("search_query", F.lit("")).alias("search_query"), "region", *KEY).distinct()


def greedy_choice(keys: DataFrame) -> DataFrame:
    """The crawls worth running, each with the keys it adds (``gain``); ``keys`` is as in :func:`crawl_keys`."""
    still_open, chosen = stored(keys, "crawl-keys"), []
    while not chosen or not still_open.isEmpty():
        gains = still_open.groupBy(*CRAWL).agg(F.count("*").alias("gain"))
        rank = F.struct((-F.col("gain")).alias("less"), *CRAWL)
        first = stored(still_open.join(gains, list(CRAWL)).groupBy(*KEY).agg(F.min(rank).alias("first")), "crawl-keys")
        settled = first.groupBy("first").agg(F.count("*").alias("gain")).where("gain = -first.less")
        chosen.append(stored(settled.select("first.search_query", "first.region", "gain"), "crawl-choice"))
        covered = first.join(settled, "first", "left_semi").select(*KEY)
        still_open = stored(still_open.join(covered, list(KEY), "left_anti"), "crawl-keys")
    return reduce(DataFrame.unionByName, chosen)


def crawl_plan(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Crawls in the order that covers the catalog soonest, with new and covered keys at each step.

    Equal gains are in order of search query and region. Crawls that add no key are left out.
    """
    chosen = greedy_choice(crawl_keys(enriched, crawl_runs, catalog))
    # only the table of different gains is numbered as a whole
    before = Window.orderBy(F.desc("gain")).rowsBetween(Window.unboundedPreceding, -1)
    levels = chosen.groupBy("gain").agg(F.count("*").alias("n")).select(
        "gain",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("steps"),
        F.coalesce(F.sum(F.col("n") * F.col("gain")).over(before), F.lit(0)).alias("keys"),
    )
    place = F.row_number().over(Window.partitionBy("gain").orderBy(*CRAWL))
    return chosen.withColumn("place", place).join(levels, "gain").select(
        (F.col("steps") + F.col("place")).cast("int").alias("step"),
        *CRAWL,
        F.col("gain").alias("new_combinations"),
        (F.col("keys") + F.col("place") * F.col("gain")).alias("covered_combinations"),
    )
