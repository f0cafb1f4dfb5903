"""Repairing stored tables: one spelling for each combination, one classification for each title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.functions.keys import KEY
from coverlens.functions.text import normal_text
from coverlens.operators.catalog import BLANK_KEY, CATALOG_COLUMNS, catalog_problem
from coverlens.operators.registry import CACHED, classification_cache

_NORMAL = [f"normal_{k}" for k in KEY]


def incomplete_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows that lack a part of their combination."""
    return catalog.where(F.coalesce(catalog_problem(catalog) == BLANK_KEY, F.lit(False)))


def spellings(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each combination, by its normal form, the spelling that most listings have.

    Of equally common ones the catalog's commonest counts, then the smallest.
    """
    counted = [
        rows.groupBy(*KEY).agg(F.count("*").alias("n")).select(*KEY, *[(F.col("n") if k == own else F.lit(0)).alias(name) for k, name in enumerate(("listed", "lines"))])
        for own, rows in enumerate((enriched.na.drop(subset=list(KEY)), catalog))
    ]
    per_key = counted[0].unionByName(counted[1]).groupBy(*KEY).agg(F.sum("listed").alias("listed"), F.sum("lines").alias("lines"))
    best = F.min(F.struct((-F.col("listed")).alias("a"), (-F.col("lines")).alias("b"), *KEY)).alias("best")
    return with_normal_form(per_key).groupBy(*_NORMAL).agg(best).select(*_NORMAL, *[F.col(f"best.{k}").alias(k) for k in KEY])


def with_normal_form(rows: DataFrame) -> DataFrame:
    """Adds the combination without differences in case and white space."""
    return rows.withColumns({name: normal_text(F.col(k)) for name, k in zip(_NORMAL, KEY)})


def repaired_catalog(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """The complete catalog rows with one spelling for each combination; ``lines`` counts the rows that became equal."""
    complete = catalog.where(~F.coalesce(catalog_problem(catalog) == BLANK_KEY, F.lit(False)))
    # counted first, so that a line repeated many times is joined once
    lines = complete.groupBy(*CATALOG_COLUMNS).agg(F.count("*").alias("lines"))
    respelt = with_normal_form(lines).drop(*KEY).join(spellings(enriched, complete), _NORMAL)
    return respelt.groupBy(*CATALOG_COLUMNS).agg(F.sum("lines").alias("lines"))


def restated_history(enriched: DataFrame, merged: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Every exported row with its title's newest classification in the export or in ``merged`` service answers.

    A row without a title keeps its own. ``changed`` tells that some value differs from the stored one.
    """
    columns = ["run_id", "raw_item", *CACHED]
    newest = classification_cache(enriched.select(*columns).unionByName(merged.select(*columns)), crawl_runs)
    newest = newest.select("raw_item", F.struct(*CACHED).alias("newest"))
    rows = enriched.select("run_id", "ad_id", "raw_item", F.struct(*CACHED).alias("own")).join(newest, "raw_item", "left")
    rows = rows.withColumn("now", F.when(F.col("raw_item").isNull(), F.col("own")).otherwise(F.col("newest")))
    return rows.select("run_id", "ad_id", "raw_item", "now.*", (~F.col("own").eqNullSafe(F.col("now"))).alias("changed"))
