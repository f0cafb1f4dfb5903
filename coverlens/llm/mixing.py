"""Mixing sources to target weights, by fitting each source's budget of words.

A source's documents are counted by their exact length. Whole copies of the source
fill its budget as far as they go; of the rest, every length gives its share, and a
bounded knapsack over the remaining counts closes the gap, to the word if some
choice of lengths can. Which documents of a length are taken follows a seeded hash,
so reruns agree.

One task sees a source's counts by length, never its documents. Documents are ranked
within buckets of their hash, so a source or length with a large part of all rows is
spread out. Null and empty texts have length 0; a null source is a source of its
own, the last. Repeated rows are separate documents. A column of the input keeps its name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlens.llm.common import document_text, word_count
from coverlens.session import ship_package, stored
from coverlens.sources.tables import Tables

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in order, repeating
SHARE = 1.5  # of all words together
MOST_COPIES = 2
BUCKETS = 1024
SLACK = 10_000  # words left to the knapsack


def shared_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """``total`` shared by weight, no part above ``most`` times its size; what is cut off is shared again."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        rest = total - targets[~open_].sum()
        targets[open_] = rest * weights[open_] / weights[open_].sum()
        above = open_ & (targets > most * sizes)
        if not above.any():
            break
        targets[above] = most * sizes[above]
        open_ &= ~above
    return targets


def fitted(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come as near to ``budget`` as found, not above."""
    total = sum(n * c for n, c in zip(lengths, counts))
    taken = [c * budget // total if total else 0 for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda i: lengths[i])
    for i in reversed(order):
        if lengths[i] and left > SLACK:
            more = min(counts[i] - taken[i], (left - SLACK) // lengths[i])
            taken[i] += more
            left -= more * lengths[i]
    # bit s of ``sums`` is set when some documents looked at so far have s words together
    sums, steps, within = 1, [], (1 << left + 1) - 1
    for i in order:
        spare, some = min(counts[i] - taken[i], left // lengths[i] if lengths[i] else 0), 1
        while spare and not sums >> left & 1:
            some = min(some, spare)
            steps.append((sums, i, some))
            sums |= sums << some * lengths[i] & within
            spare, some = spare - some, some * 2
    reached = sums.bit_length() - 1
    for before, i, some in reversed(steps):
        if not before >> reached & 1:
            taken[i] += some
            reached -= some * lengths[i]
    return taken


def _targets(totals: pd.DataFrame) -> pd.DataFrame:
    """Sources in order of code points, null last, with their targets."""
    names = totals["source"]
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    totals = totals.iloc[order].reset_index(drop=True)
    sizes = totals["source_size"].to_numpy(np.float64)
    weights = np.resize(WEIGHTS, len(totals))
    return totals.assign(target=shared_out(sizes, weights, SHARE * sizes.sum(), MOST_COPIES))


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """For each length of one source: copies of every document, and how many documents are taken once more."""
    target, total = float(lengths["target"].iloc[0]), int(lengths["source_size"].iloc[0])
    whole = int(target // total) if total else 0
    sizes, counts = lengths["size"].astype(int).tolist(), lengths["n"].astype(int).tolist()
    return lengths.assign(whole=whole, extra=fitted(sizes, counts, round(target) - whole * total))


def mixed(documents: DataFrame, carry: Sequence[str], seed: int = 0) -> DataFrame:
    """``row`` (the ``carry`` columns), ``size``, ``source_size``, ``target`` and ``copies`` of every document."""
    ship_package(documents.sparkSession)
    text = document_text()
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64(text))
    rows = documents.select(
        F.struct(*carry).alias("row"), F.col("source").cast("string"), word_count(text).alias("size"), order.alias("order")
    ).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    counts = stored(rows.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "lengths")

    totals = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = totals.groupBy().applyInPandas(_targets, "source string, source_size long, target double")
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    lengths = lengths.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = lengths.groupBy("source").applyInPandas(
        _plan, "source string, size long, n long, source_size long, target double, whole int, extra long"
    )
    keys = ["source", "size", "bucket"]
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col("n")
    plan = plan.drop("n").withColumnsRenamed({"source": "of", "size": "length"})
    fits = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
    shares = counts.withColumn("before", before).join(plan, fits)
    shares = shares.select(
        *[F.col(k).alias(f"of_{k}") for k in keys], "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("extra")
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("order")))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    copies = F.col("whole") + (F.col("rank") <= F.col("extra")).cast("int")
    return ranked.join(shares, same).select("row", "size", "source_size", "target", copies.alias("copies"))


def mix(documents: DataFrame) -> DataFrame:
    """The mixed documents with their own columns, each as often as the mix takes it."""
    chosen = mixed(documents, documents.columns)
    return chosen.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its source's target and the words that the mix takes from it."""
    found = mixed(Tables(spark, folder).read("documents"), ["doc_id"])
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return found.select("row.doc_id", "size", "source_size", "target", taken)
