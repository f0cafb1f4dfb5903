"""Approximate aggregates for quick looks at very large exports.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, whose sketch
is one compact binary buffer that merges across partitions and can be
stored and unioned later), the coverage report theta sketches, which also
intersect, quantiles the Greenwald-Khanna summaries of
``percentile_approx``, and heavy hitters a count per item combined map-side.
All of them merge partial results per partition, so none needs a group's
rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY, normalize_keys, null_as_empty
from coverlens.operators.supply import priced_listings

# log2 of the sketch size: 2^16 buckets, about 0.4 % relative standard error
SKETCH_LG_K = 16
# log2 of the keys that a theta sketch keeps: 0.2 % standard error for distinct counts, and more for
# an intersection that is small beside the union, by the root of their ratio
THETA_LG_K = 18
SKETCH_TASKS = 256
# rank accuracy of the quantile summaries: rank error is at most n / ACCURACY
QUANTILE_ACCURACY = 10_000


def _estimate(c):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("double")


def approx_coverage_report(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimated distinct catalog keys, covered keys and covered percent, one row.

    Catalog and listing keys each go into a theta sketch, and the covered keys are
    estimated from the intersection of the two. So nothing is joined or made distinct, and
    only sketches are shuffled. Up to ``2 ** THETA_LG_K`` keys the sketches are exact.
    """
    sides = [normalize_keys(rows.select(*KEY)).select(F.xxhash64(*KEY).alias("key"), F.lit(side).alias("side")) for side, rows in ((0, catalog), (1, enriched))]

    def sketch(side: int) -> Column:
        return F.theta_sketch_agg(F.when(F.col("side") == side, F.col("key")), F.lit(THETA_LG_K))

    # sketches of many partitions are merged in many tasks before they meet in one
    merged_in = F.spark_partition_id() % SKETCH_TASKS
    both = sides[0].unionByName(sides[1]).groupBy(merged_in).agg(sketch(0).alias("catalog"), sketch(1).alias("listed"))
    both = both.agg(*[F.theta_union_agg(side, F.lit(THETA_LG_K)).alias(side) for side in ("catalog", "listed")])
    est = both.select(
        F.coalesce(F.theta_sketch_estimate("catalog"), F.lit(0)).cast("double").alias("est_total"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("catalog", "listed")), F.lit(0)).cast("double").alias("est_covered"),
    )
    share = F.try_divide(F.col("est_covered"), F.col("est_total")) * F.lit(100.0)
    return est.withColumn("est_percentage", F.coalesce(share, F.lit(0.0)))


def approx_distinct_ads_per_combination(enriched: DataFrame) -> DataFrame:
    """Estimated distinct ads per listed key; the key set itself is exact."""
    e = normalize_keys(enriched.select(*KEY, "ad_id"))
    return e.groupBy(*KEY).agg(_estimate(F.col("ad_id")).alias("est_ads"))


def approx_price_quantiles(enriched: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of parsed prices per top-level group."""
    p = priced_listings(enriched).select(null_as_empty("group0").alias("group0"), "price_rub")
    return p.groupBy("group0").agg(
        F.count("*").alias("n"),
        F.percentile_approx("price_rub", 0.5, QUANTILE_ACCURACY).cast("double").alias("p50"),
        F.percentile_approx("price_rub", 0.9, QUANTILE_ACCURACY).cast("double").alias("p90"),
    )


def approx_top_titles(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most repeated normalized titles with their row counts.

    Counts are combined map-side per item, and ``orderBy(...).limit(n)``
    keeps only ``n`` rows per partition before the final merge.
    """
    items = enriched.where(F.col("clear_item").isNotNull()).groupBy("clear_item").agg(
        F.count("*").cast("double").alias("est_rows")
    )
    return items.orderBy(F.col("est_rows").desc(), F.col("clear_item")).limit(n)

