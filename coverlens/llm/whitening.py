"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

Entries become whole numbers (64ths, plus an offset that keeps them positive), so that all
sums over the table are exact, in whatever order tasks add them. Covariances come by
polarisation: each task sums the squares of every centred dimension and of every sum of
two centred dimensions, and half the difference of these variances is the covariance of
the two. Only these sums reach the driver, one number for each pair of dimensions. It
finds the principal components, and tasks project the vectors on them.

Vectors that are null or hold a null, NaN or infinite entry are left out, and so are
those of another length than most (of equally many: than the longer). Entries beyond 2^34
count as 2^34. Repeated rows count each time, and null ids are kept. Components with
hardly any variance (below 1e-11 of the largest, where doubles hold only noise) aren't
returned: none at all if all vectors are equal. An empty table gives an empty result.
Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlens.session import ship_package
from coverlens.sources.tables import Tables

STEPS, OFFSET = 64, 1_000_000  # whole numbers for each unit, and what is added to them
LARGEST = 2.0**40  # of an entry in these steps
BLOCK = 256  # vectors at a time
SMALL = 1 << 26  # 256 squared sums of two such numbers fit 64 bits
LEAST_VARIANCE = 1e-11  # of the largest component's


class Components(NamedTuple):
    """The vectors' exact sums and principal components, by falling variance."""

    n: int
    sums: list[int]  # of each dimension
    axes: np.ndarray  # one unit vector a row
    variances: np.ndarray
    total_variance: float

    @property
    def whole_means(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def remainders(self) -> np.ndarray:
        """What is left of each sum beside ``n`` times the whole mean."""
        return np.array([s % self.n for s in self.sums], np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose vectors are usable, of one length at a time, with the whole numbers of their entries."""
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch.column("embedding")), 0).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            alike = batch.filter(pa.array(lengths == length))
            for at in range(0, alike.num_rows, BLOCK):
                some = alike.slice(at, BLOCK)
                entries = pc.list_flatten(some.column("embedding")).to_numpy(zero_copy_only=False).reshape(-1, length)
                finite = np.isfinite(entries).all(axis=1)
                steps = np.clip(np.floor(STEPS * entries[finite]), -LARGEST, LARGEST)
                yield some.filter(pa.array(finite)), steps.astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length, the number of vectors (at place -1) and the sum of each dimension."""
    found: dict[int, np.ndarray] = {}
    for _, x in _blocks(batches):
        sums = np.concatenate([[len(x)], x.sum(axis=0)]).astype(object)
        found[x.shape[1]] = found.get(x.shape[1], 0) + sums
    for length, sums in found.items():
        columns = [pa.array([length] * len(sums)), pa.array(range(-1, length)), pa.array(sums.tolist(), pa.decimal128(38))]
        yield pa.RecordBatch.from_arrays(columns, names=["length", "place", "total"])


def _squares(batches: Iterator[pa.RecordBatch], means: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of squares of each centred dimension (where ``i`` is ``j``) and of each sum of two."""
    size = len(means)
    total = np.zeros((size, size), object)
    for _, x in _blocks(batches):
        if x.shape[1] != size or not len(x):
            continue
        d = x - means
        if max(d.max(), -d.min()) >= SMALL:
            d = d.astype(object)
        total[np.diag_indices(size)] += (d * d).sum(axis=0)
        for i in range(size - 1):
            pair = d[:, i + 1 :] + d[:, i : i + 1]
            total[i, i + 1 :] += (pair * pair).sum(axis=0)
    i, j = np.triu_indices(size)
    columns = [pa.array(i), pa.array(j), pa.array([int(v) for v in total[i, j]], pa.decimal128(38))]
    yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])


def covariance(n: int, sums: Sequence[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, divisor ``n``, from sums of squares of entries less their whole means."""
    rest = [s % n for s in sums]

    def variance(i: int, j: int) -> int:
        """n^3 times the variance of dimension i, or of the sum of i and j."""
        left = rest[i] if i == j else rest[i] + rest[j]
        return n * (n * squares[i, j] - left * left)

    single = [variance(i, i) for i in range(len(sums))]
    matrix = np.diag([v / n**3 for v in single])
    for i in range(len(sums)):
        for j in range(i + 1, len(sums)):
            matrix[i, j] = matrix[j, i] = (variance(i, j) - single[i] - single[j]) / (2 * n**3)
    return matrix


def principal_components(vectors: DataFrame) -> Components | None:
    """The components of the column ``embedding`` over all rows; None without a usable vector."""
    ship_package(vectors.sparkSession)
    entries = vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))
    sums = entries.mapInArrow(_sums, "length long, place long, total decimal(38,0)")
    places: dict[int, dict[int, int]] = {}
    for row in sums.groupBy("length", "place").agg(F.sum("total").alias("total")).collect():
        places.setdefault(row.length, {})[row.place] = int(row.total)
    usable = [length for length, found in places.items() if found[-1]]
    if not usable:
        return None
    length = max(usable, key=lambda k: (places[k][-1], k))
    n, totals = places[length][-1], [places[length][i] for i in range(length)]
    means = np.array([s // n for s in totals], np.int64)
    squares = entries.mapInArrow(lambda batches: _squares(batches, means), "i long, j long, total decimal(38,0)")
    squares = {(r.i, r.j): int(r.total) for r in squares.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    variances, axes = np.linalg.eigh(covariance(n, totals, squares))
    falling = np.argsort(-variances, kind="stable")
    falling = falling[variances[falling] > LEAST_VARIANCE * max(variances.max(), 0)]
    return Components(n, totals, axes.T[falling], variances[falling], float(variances.sum()))


def _whitened(batches: Iterator[pa.RecordBatch], found: Components, count: int) -> Iterator[pa.RecordBatch]:
    means, rest, n = found.whole_means, found.remainders, found.n
    projection = (found.axes[:count] / np.sqrt(found.variances[:count, None])).T
    for batch, x in _blocks(batches):
        if x.shape[1] != len(means):
            continue
        d = x - means
        centred = d - rest / n
        values = pa.array(list(centred @ projection), pa.list_(pa.float64()))
        deviation = pa.array(_deviations(d, rest, n, centred), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("row"), deviation, values], names=["row", "deviation", "whitened"])


def _deviations(d: np.ndarray, rest: np.ndarray, n: int, centred: np.ndarray) -> list[int | None]:
    """n^2 times each vector's squared distance from the mean; None where 64 bits don't hold it."""
    # products may overflow on the way: where the sum itself fits, it still comes out right
    exact = ((n * d - rest) ** 2).sum(axis=1).tolist()
    for k in np.flatnonzero((centred**2).sum(axis=1) * float(n) ** 2 > 2.0**62):
        whole = sum((n * int(a) - int(b)) ** 2 for a, b in zip(d[k], rest))
        exact[k] = whole if whole < 1 << 63 else None
    return exact


def whitened(vectors: DataFrame, found: Components, count: int, key: Sequence[str]) -> DataFrame:
    """``row`` (the ``key`` columns), ``deviation`` and the array ``whitened``: the place on each of the first ``count`` components."""
    rows = vectors.select(F.struct(*key).alias("row"), F.col("embedding").cast("array<double>").alias("embedding"))
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _whitened(batches, found, count), f"row {row_type}, deviation long, whitened array<double>")


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the whitened values (where ``i`` is -1) and of their products."""
    total = None
    for batch in batches:
        column = batch.column("whitened")
        if batch.num_rows:
            w = pc.list_flatten(column).to_numpy().reshape(batch.num_rows, -1)
            w = np.column_stack([np.ones(len(w)), w])
            total = (0 if total is None else total) + w.T @ w
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i - 1), pa.array(j - 1), pa.array(total[i, j])], names=["i", "j", "total"])


def identity_error(table: DataFrame) -> float | None:
    """How far the covariance of the column ``whitened`` is from the identity, at its worst entry."""
    sums = table.select("whitened").mapInArrow(_products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    total = {(r.i, r.j): r.total for r in sums.collect()}
    if not total:
        return None
    n = total[-1, -1]
    pairs = [(i, j) for i, j in total if i >= 0]
    return max(abs(total[i, j] / n - total[-1, i] / n * total[-1, j] / n - (i == j)) for i, j in pairs)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on its first 32 principal components, one row for each."""
    vectors = Tables(spark, folder).read("embeddings")
    found = principal_components(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None or not len(found.variances):
        return spark.createDataFrame([], columns)
    table = whitened(vectors, found, 32, ["vec_id"])
    shares = F.array(*[F.lit(float(v / found.total_variance)) for v in found.variances[:32]])
    rows = table.select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(table)).alias("identity_error"),
    )
