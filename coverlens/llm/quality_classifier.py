"""A quality classifier on document statistics, learnt from labelled documents.

Each whole text becomes a few numbers: its length, how much of it are letters, capitals,
digits, punctuation and symbols, how long its words are, how often lines and bytes repeat,
and how well it compresses. Random Fourier features of these approximate a Gaussian kernel.
Each task sums its part of the normal equations, and the driver solves the sums for ridge
weights: one number for each pair of features, however many documents there are. Three
quarters of the labelled documents are learnt from that way. The others turn scores into
probabilities: isotonic regression on how many of them are good at each score.

Null and empty texts have statistics of their own and are scored like others. Texts of any
length are read whole, one at a time. Repeated rows are scored alike. Labels that are null
or without a document are ignored; of several labels for a document each counts. Without
labels every score is 0.5. An empty table gives no scores. Other columns may have any name.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.llm.common import document_text
from coverlens.session import ship_package, stored
from coverlens.sources.tables import Tables

FEATURES = 256
WIDTH = 3.0  # of the kernel, in standard deviations of the statistics
RIDGE = 0.1
SEED = 11
SCORES = 1000  # steps of a score that probabilities are told apart for
LIKELY = 0.3  # probability from which a document is called good

# The kinds of bytes whose shares are statistics; line breaks and spaces come first.
_KINDS = ["\n", " \t\r\x0b\x0c", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"()-"]
_OTHER_ASCII, _BEYOND_ASCII = len(_KINDS), len(_KINDS) + 1
_KIND = np.full(256, _OTHER_ASCII, np.uint8)
_KIND[128:] = _BEYOND_ASCII
for _number, _letters in enumerate(_KINDS):
    _KIND[list(_letters.encode())] = _number
N_STATISTICS = _BEYOND_ASCII + 1 + 5


def statistics(text: bytes) -> list[float]:
    """The numbers that describe a text, given as UTF-8."""
    size = len(text)
    if not size:
        return [0.0] * N_STATISTICS
    codes = np.frombuffer(text, np.uint8)
    kinds = _KIND[codes]
    shares = np.bincount(kinds, minlength=_BEYOND_ASCII + 1) / size
    space = kinds < 2
    n_words = int(np.count_nonzero(space[:-1] & ~space[1:])) + (not space[0])
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        *shares.tolist(),
        math.log1p(n_words),
        math.log1p((size - int(np.count_nonzero(space))) / max(n_words, 1)),
        float(np.count_nonzero(codes[1:] == codes[:-1])) / size,
        1 - len(set(lines)) / max(len(lines), 1),
        math.log(len(zlib.compress(text, 1)) / size),
    ]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([statistics(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), found], names=["row", "statistics"])


def described(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    """``row`` (the ``key`` columns) and the ``statistics`` of every whole text."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.struct(*key).alias("row"), document_text().cast("binary").alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_described, f"row {row_type}, statistics array<double>")


class Kernel(NamedTuple):
    """Random Fourier features of scaled statistics."""

    means: np.ndarray
    deviations: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        """A row for each text: a one, then the features."""
        x = pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, len(self.means))
        waves = np.cos((x - self.means) / self.deviations @ self.directions + self.phases)
        return np.column_stack([np.ones(len(x)), waves * math.sqrt(2 / waves.shape[1])])


def kernel(table: DataFrame) -> Kernel:
    """The kernel for a table of ``statistics``, scaled over all its rows."""
    places = [F.get("statistics", F.lit(i)) for i in range(N_STATISTICS)]
    found = table.agg(*map(F.avg, places), *map(F.stddev_pop, places)).first()
    values = np.array([v or 0.0 for v in found])
    spread = values[N_STATISTICS:]
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((N_STATISTICS, FEATURES)) / WIDTH
    return Kernel(values[:N_STATISTICS], np.where(spread > 1e-9, spread, 1.0), directions, random.uniform(0, 2 * np.pi, FEATURES))


def _normal_sums(batches: Iterator[pa.RecordBatch], chosen: Kernel) -> Iterator[pa.RecordBatch]:
    """This task's part of the normal equations: products of all features, and of each with the label."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        z = chosen.features(batch.column("statistics"))
        total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
    if total.any():
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "total"])


def ridge_weights(labelled: DataFrame, chosen: Kernel) -> np.ndarray | None:
    """Weights that fit ``label`` to the features of ``statistics``; None without a row."""
    sums = labelled.select("statistics", F.col("label").cast("double").alias("label"))
    sums = sums.mapInArrow(lambda batches: _normal_sums(batches, chosen), "i long, j long, total double")
    rows = sums.groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    if not len(rows):
        return None
    equations = np.zeros((FEATURES + 1, FEATURES + 2))
    equations[rows["i"], rows["j"]] = rows["total"]
    penalty = np.diag([0.0, *[RIDGE] * FEATURES])
    return np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])


def _raw_scores(batches: Iterator[pa.RecordBatch], chosen: Kernel, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw = np.clip(chosen.features(batch.column("statistics")) @ weights, -1, 2)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(raw)], names=["row", "raw"])


def probabilities(documents: DataFrame, labels: DataFrame, learnt: Column, calibrating: Column) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being good, of every whole text.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Conditions on ``doc_id`` tell which of them give
    the weights and which the probabilities; labels outside both are never read.
    """
    table = stored(described(documents, ["doc_id"]), "text_statistics")
    labels = labels.where(F.col("label").isNotNull() & (learnt | calibrating)).select("doc_id", "label", learnt.alias("learnt"))
    chosen = kernel(table)
    known = table.select("row.doc_id", "statistics").join(labels, "doc_id")
    weights = ridge_weights(known.where("learnt"), chosen)
    if weights is None:
        return table.select("row.doc_id", F.lit(0.5).alias("score"))

    def with_raw(rows: DataFrame) -> DataFrame:
        row_type = rows.schema["row"].dataType.simpleString()
        return rows.mapInArrow(lambda batches: _raw_scores(batches, chosen, weights), f"row {row_type}, raw double")

    checked = with_raw(known.where("not learnt").select(F.struct("label").alias("row"), "statistics"))
    steps = checked.groupBy((F.round(F.col("raw") * SCORES) / SCORES).alias("raw"))
    steps = stored(steps.agg(F.avg("row.label").alias("label"), F.count("*").cast("double").alias("weight")), "score_steps")
    scored = with_raw(table)
    if steps.isEmpty():
        return scored.select("row.doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "raw")).alias("score"))
    rising = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score").fit(steps)
    return rising.transform(scored).select("row.doc_id", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good, learnt from four fifths of the labelled ones."""
    tables = Tables(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = tables.read("labels").select("doc_id", F.col("quality").alias("label"))
    scored = probabilities(tables.read("documents"), labels, fold.isin(1, 2, 3), fold == 4)
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))
