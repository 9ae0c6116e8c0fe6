"""Whitened principal components of embeddings, by shifted CholeskyQR.

The centred vectors are a tall matrix A = QR. Each pass over them sums the Gram matrix of the
current Q, whose Cholesky factor joins R; the next pass reaches the better Q by solving with R.
A small shift lets the first factorisation succeed however close to dependent the columns are.
Only matrices of the vectors' length squared ever leave the tasks, and the singular values of
the small R are those of A, without the loss of digits that comes with squaring it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import save

#: Passes that improve Q; three are enough unless columns depend on each other.
PASSES = 6
#: Vector entries that a task handles at a time.
BLOCK = 1 << 21
_EPS = np.finfo(float).eps


@dataclass
class Centre:
    """The number of vectors and the exact sum of each dimension."""

    n: int
    sums: list[int]

    def scaled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n times each vector's distance from the mean: exact where it fits 64 bits, and as a double."""
        low = np.array([s % (1 << 64) for s in self.sums], np.uint64)
        exact = (x.view(np.uint64) * np.uint64(self.n) - low).view(np.int64)  # right whenever the result fits
        return exact, x.astype(float) * self.n - np.array(self.sums, float)

    def centred(self, x: np.ndarray) -> np.ndarray:
        exact, rough = self.scaled(x)
        return np.where(np.abs(rough) < 2.0**62, exact, rough) / self.n


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        step = max(1, BLOCK // size)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, np.ascontiguousarray(part["x"].flatten().to_numpy()).reshape(-1, size)


def _sums(size: int):
    """Each dimension's sum over a task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * size
        for _, x in _blocks(batches, size):
            high, low = (x >> 32).sum(0).tolist(), (x & 0xFFFFFFFF).sum(0).tolist()
            total = [t + (h << 32) + s for t, h, s in zip(total, high, low, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(map(str, total))], ["at", "total"])

    return run


def _products(size: int, centre: Centre, change: Callable[[np.ndarray], np.ndarray]):
    """The Gram matrix, row by row, of a task's centred vectors after ``change``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches, size):
            q = change(centre.centred(x))
            total = q.T @ q if total is None else total + q.T @ q
        if total is not None:
            rows = [pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(rows, ["at", "line"])

    return run


def _add_lines(table: pa.Table) -> pa.Table:
    total = reduce(np.add, (np.array(line) for line in table["line"].to_pylist()))
    return pa.table({"at": table["at"][:1], "line": pa.array([total.tolist()])})


def _gram(fit: DataFrame, size: int, centre: Centre, change) -> np.ndarray:
    parts = fit.mapInArrow(_products(size, centre, change), "at int, line array<double>")
    lines = parts.groupBy("at").applyInArrow(_add_lines, "at int, line array<double>")
    return np.array([row.line for row in sorted(lines.collect())])  # one row for each dimension


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular Cholesky factor, with a growing shift where it needs one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * _EPS * max(np.trace(gram), _EPS))


def triangular_factor(gram_of: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """A matrix with the same singular values and right singular vectors as the centred vectors.

    ``gram_of`` gives the Gram matrix of the vectors after solving with the R it is given.
    """
    r = np.eye(size)
    for done in range(PASSES + 1):
        gram = gram_of(r)
        gram = (gram + gram.T) / 2
        if done == PASSES or np.abs(gram - np.eye(size)).max() < 8 * size * _EPS:
            break
        first = 11 * (n * size + size * (size + 1)) * _EPS / 2 * np.trace(gram)
        r = _factor(gram, 0.0 if done else first) @ r
    # What is left between Q and orthogonal columns: nothing, or columns that depend on others.
    values, vectors = np.linalg.eigh(gram)
    return (vectors * np.sqrt(np.maximum(values, 0))) @ vectors.T @ r


def _whitened(size: int, centre: Centre, axes: np.ndarray, facts: dict[str, list[float]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = axes.shape[1]
        for part, x in _blocks(batches, size):
            exact, rough = centre.scaled(x)
            fits = np.square(rough).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(exact).sum(1), pa.int64(), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(x)), count))
            columns = {
                "vec_id": part["vec_id"].take(rows),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(rows), centre.n)),
                "deviation": deviation.take(rows),
                "whitened": pa.array((centre.centred(x) @ axes).ravel()),
                **{name: pa.array(np.tile(values, len(x))) for name, values in facts.items()},
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _steps(vector: Column, scale: int) -> Column:
    """Entries as whole numbers of 1/scale, rounded down; null for a vector with a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c * scale)))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project embeddings on their first principal components, each with variance one.

    Takes ``vec_id`` and ``embedding``; other columns don't matter. Entries are rounded down to
    multiples of 1/``scale``, which makes counts, sums and deviations exact. Equal vectors count
    once for mean and variance, but every row is returned, also without an id. Rows without a
    vector, with an empty one, or with a null or non-finite entry are left out, and so are
    vectors of another length than most different ones have (if tied, the longest).

    Returns a row for each vector and component: ``vec_id``; ``component`` from 1, by falling
    variance; ``n``, the different vectors; ``deviation``, the squared distance of n times the
    vector (in steps of 1/scale) from the sum of all, null if it exceeds 64 bits; ``whitened``;
    ``explained``, the component's share of all variance; and ``identity_error``, the largest
    difference between the covariance of the results and the identity matrix. A component without
    variance beyond rounding errors is left out; without any, or in an empty table, no rows are
    returned. A component's largest entry is positive.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    result = (
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    rows = vectors.select("vec_id", _steps(F.col("embedding").cast("array<double>"), scale).alias("x")).where("x is not null")
    fit = save(rows.select("x").distinct(), "vectors")
    most = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], result)
    size, n = most
    same = F.size("x") == size
    fit = fit.where(same)
    sums = fit.mapInArrow(_sums(size), "at int, total string").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    centre = Centre(n, [int(total) for _, total in sorted(sums.collect())])

    factor = triangular_factor(
        lambda r: _gram(fit, size, centre, lambda a: np.linalg.solve(r.T, a.T).T), n, size
    )
    _, spread, directions = np.linalg.svd(factor)
    kept = int((spread[:components] > max(spread[0], _EPS) * size * 16 * _EPS).sum())
    if not kept:
        return vectors.sparkSession.createDataFrame([], result)
    axes = directions[:kept].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(kept)]) / (spread[:kept] / np.sqrt(n))
    error = np.abs(_gram(fit, size, centre, lambda a: a @ axes) / n - np.eye(kept)).max()
    facts = {"explained": (spread**2 / (spread**2).sum())[:kept].tolist(), "identity_error": [float(error)] * kept}
    return rows.where(same).mapInArrow(_whitened(size, centre, axes, facts), result)
