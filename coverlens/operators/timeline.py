"""Coverage over crawl days.

The day of an enriched row is its run's ``request_day``. Only catalog keys
count. Per-day key sets are small (distinct keys per day), so the day-level
windows below work on aggregated rows, never on listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys
from coverlens.functions.percent import percent_of
from coverlens.operators.coverage import catalog_frequency, distinct_combinations


def dated_catalog_keys(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ``(day, run_id, key)`` of enriched rows whose key is in the catalog."""
    e = enriched.select("run_id", *KEY).join(crawl_runs.select("run_id", F.col("request_day").alias("day")), "run_id")
    keyed = normalize_keys(e).distinct()
    return keyed.join(distinct_combinations(catalog), list(KEY), "left_semi")


def daily_coverage_trend(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per calendar day: runs, catalog keys covered that day, and cumulative coverage.

    Every day from the first to the last crawl day appears, days without runs
    included. A key's cumulative coverage starts on its first day, so the
    cumulative count is a running sum of first-day counts.
    """
    runs_day = enriched.select("run_id").distinct().join(
        crawl_runs.select("run_id", F.col("request_day").alias("day")), "run_id"
    )
    runs = runs_day.groupBy("day").agg(F.count("*").alias("runs"))
    dk = dated_catalog_keys(enriched, crawl_runs, catalog)
    day_keys = dk.select("day", *KEY).distinct()
    day_covered = day_keys.groupBy("day").agg(F.count("*").alias("day_covered"))
    first = day_keys.groupBy(*KEY).agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count("*").alias("_new")
    )
    bounds = runs_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    total = distinct_combinations(catalog).count()
    out = days.join(runs, "day", "left").join(day_covered, "day", "left").join(first, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("bigint")
    return out.select(
        "day",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("day_covered", F.lit(0)).cast("bigint").alias("day_covered"),
        cumulative.alias("cumulative_covered"),
        percent_of(cumulative, F.lit(total)).alias("cumulative_percentage"),
    )


def coverage_changes(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog keys gained or lost from one crawl day to the next.

    Each crawl day is paired with the previous crawl day; a key present on
    the day but not the previous one is ``gained``, the reverse ``lost``.
    """
    day_keys = dated_catalog_keys(enriched, crawl_runs, catalog).select("day", *KEY).distinct()
    crawl_days = enriched.select("run_id").distinct().join(
        crawl_runs.select("run_id", F.col("request_day").alias("day")), "run_id"
    ).select("day").distinct()
    prev = crawl_days.withColumn("previous_day", F.lag("day").over(Window.orderBy("day")))
    pairs = prev.where(F.col("previous_day").isNotNull())
    today = day_keys.join(pairs, "day")
    yesterday = day_keys.withColumnRenamed("day", "previous_day").join(pairs, "previous_day")
    gained = today.join(yesterday, ["day", "previous_day", *KEY], "left_anti").withColumn("change", F.lit("gained"))
    lost = yesterday.join(today, ["day", "previous_day", *KEY], "left_anti").withColumn("change", F.lit("lost"))
    cols = ["day", "previous_day", *KEY, "change"]
    return gained.select(*cols).unionByName(lost.select(*cols))


def first_covered_day(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every catalog key: first and last crawl day with a listing, and runs."""
    dk = dated_catalog_keys(enriched, crawl_runs, catalog)
    per_key = dk.groupBy(*KEY).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("run_id").alias("runs")
    )
    out = distinct_combinations(catalog).join(per_key, list(KEY), "left")
    return out.select(*KEY, "first_day", "last_day", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"))


def catalog_gap_trend(enriched: DataFrame, crawl_runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per calendar day: catalog keys without listings that day, and those without any so far.

    Both are counted and weighted by the keys' catalog rows. What is missing is the
    catalog's total less what is covered, so only covered keys are joined.
    """
    frequency = catalog_frequency(catalog)
    covered = dated_catalog_keys(enriched, crawl_runs, catalog).select("day", *KEY).distinct().join(frequency, list(KEY))
    weigh = [F.count("*").alias("n"), F.sum("frequency").alias("weight")]
    by_day = covered.groupBy("day").agg(*weigh)
    first = covered.groupBy(*KEY).agg(F.min("day").alias("day"), F.first("frequency").alias("frequency"))
    first = first.groupBy("day").agg(*weigh).select("day", F.col("n").alias("new"), F.col("weight").alias("new_weight"))
    crawled = crawl_runs.join(enriched.select("run_id").distinct(), "run_id", "left_semi")
    bounds = crawled.agg(F.min("request_day").alias("lo"), F.max("request_day").alias("hi"))
    bounds = bounds.crossJoin(frequency.agg(F.count("*").alias("keys"), F.sum("frequency").alias("rows")))  # one row each
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"), "keys", "rows")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def left(total: str, gone: Column) -> Column:
        return (F.coalesce(total, F.lit(0)) - F.coalesce(gone, F.lit(0))).cast("bigint")

    return days.join(by_day, "day", "left").join(first, "day", "left").select(
        "day",
        left("keys", F.col("n")).alias("day_missing"),
        left("rows", F.col("weight")).alias("day_missing_weight"),
        left("keys", F.sum("new").over(so_far)).alias("open_missing"),
        left("rows", F.sum("new_weight").over(so_far)).alias("open_missing_weight"),
    )
