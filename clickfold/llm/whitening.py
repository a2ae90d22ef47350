"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors are a tall matrix A that no machine holds. Each pass over
it adds up a small Gram matrix, whose Cholesky factor R turns A into columns
that are closer to orthonormal: A = Q R. The first Gram matrix is shifted a
little along its diagonal, so that it always has a factor however small some
variances are; the next passes apply all factors so far by triangular solves
and repair what the shift left. Once Q is orthonormal, the singular value
decomposition of the small product R gives the components of A.

Vectors hold whole numbers, as quantised embeddings do. Sums are then exact
and the mean doesn't depend on how rows are spread over the cluster. The
driver receives one matrix per pass, as wide as a vector is long.
"""

from __future__ import annotations

import functools
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.sources.storage import remove_scratch, save_scratch

#: Largest absolute entry of a vector, so that sums over a billion vectors stay exact.
LARGEST = 2**31
#: Squared size of a direction below which it is taken for rounding noise of the first pass.
NOISE = 1e-13
WHITENED = "vec_id bigint, whitened array<double>, deviation decimal(38,0)"


class Whitening(NamedTuple):
    """Fitted on ``count`` distinct vectors whose entries sum to ``sums``.

    ``components`` are unit vectors, one per row, by falling variance
    (``variances``); ``explained`` is each one's share of the total variance.
    ``error`` is the largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float


def quantised(embedding: Column, steps: int) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down; null if an entry is null, not finite or too large."""
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * steps))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / steps))
    return F.when(usable, scaled)


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """X with X R = ``rows`` for an upper triangular R, column by column."""
    solved = np.empty_like(rows)
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean, rounded once."""
    return (rows * count - sums) / count


def _sums(batches):
    found: dict[int, list] = {}
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector"))
        for size in pc.unique(sizes).to_pylist():
            rows = _matrix(batch.column("vector").filter(pc.equal(sizes, size)))
            count, total = found.get(size, (0, 0))
            found[size] = [count + len(rows), total + rows.sum(axis=0)]
    for size, (count, total) in found.items():
        yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([count]), pa.array([total.tolist()], pa.list_(pa.int64()))], names=["size", "count", "sums"])


def _gram_rows(batches, turn):
    total = 0
    for batch in batches:
        turned = turn(_matrix(batch.column("vector")))
        total = total + turned.T @ turned
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["line", "gram"])


def _added(table: pa.Table) -> pa.Table:
    return pa.table([table["line"][:1], pa.array([_matrix(table["gram"].combine_chunks()).sum(axis=0).tolist()])], names=["line", "gram"])


def _gram(vectors: DataFrame, turn) -> np.ndarray:
    """Gram matrix of all rows after ``turn``; each of its lines is added up by a task of its own."""
    lines = vectors.mapInArrow(functools.partial(_gram_rows, turn=turn), "line bigint, gram array<double>")
    return np.array([row.gram for row in lines.groupBy("line").applyInArrow(_added, "line bigint, gram array<double>").orderBy("line").collect()])


def _orthonormal(rows: np.ndarray, count: int, sums: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    return functools.reduce(solve_rows, factors, _centred(rows, count, sums))


def _projected(rows: np.ndarray, count: int, sums: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    return _centred(rows, count, sums) @ scaled.T


def fit_whitening(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Fit up to ``most`` components on the distinct values of column ``vector`` (``array<bigint>``).

    Vectors of another length than most are ignored (ties: the longer).
    Directions in which the vectors do not vary give no component. None if there are no vectors.
    """
    spark = vectors.sparkSession
    distinct, path = save_scratch(vectors.select("vector").filter("size(vector) > 0").distinct(), "distinct-vectors")
    # One row per task and length of vector.
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for size, number, part in distinct.mapInArrow(_sums, "size bigint, count bigint, sums array<bigint>").collect():
        before, added = totals.get(size, (0, 0))
        totals[size] = before + number, added + np.array(part)
    if not totals:
        remove_scratch(spark, path)
        return None
    size = max(totals, key=lambda length: (totals[length][0], length))
    (count, sums), distinct = totals[size], distinct.filter(F.size("vector") == size)
    factors, product = [], np.eye(size)
    while True:
        gram = _gram(distinct, functools.partial(_orthonormal, count=count, sums=sums, factors=factors))
        trace = np.trace(gram)
        if trace == 0 or (factors and np.abs(gram @ gram - gram).max() < 1e-13 * size):
            break
        if not factors:
            shifted = gram + np.eye(size) * 11 * (count * size + size * (size + 1)) * np.finfo(float).eps / 2 * trace
        else:
            # Directions without variance stay as they are: stretching them would only blow up rounding errors.
            sizes, directions = np.linalg.eigh(gram)
            empty = directions[:, sizes < NOISE]
            shifted = gram + empty @ empty.T
        factors.append(np.linalg.cholesky(shifted).T)
        product = factors[-1] @ product
    _, singular, components = np.linalg.svd(gram @ product)
    variances = singular**2 / count
    varied = np.flatnonzero(singular > 1e-11 * singular[0])[:most] if trace else []
    components, share = components[varied], variances[varied] / variances.sum() if trace else np.zeros(0)
    scaled = components / np.sqrt(variances[varied])[:, None]
    error = 0.0
    if len(components):
        error = float(np.abs(_gram(distinct, functools.partial(_projected, count=count, sums=sums, scaled=scaled)) / count - np.eye(len(scaled))).max())
    remove_scratch(spark, path)
    return Whitening(count, sums, components, variances[varied], share, error)


def _deviations(apart: np.ndarray) -> pa.Array:
    """Sums of squares as exact whole numbers; in Python's own integers where 64 bits could overflow."""
    if np.square(apart, dtype=float).sum(axis=1).max(initial=0) < 2**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def _whitened(batches, fitted: Whitening):
    scaled = fitted.components / np.sqrt(fitted.variances)[:, None]
    for batch in batches:
        rows = _matrix(batch.column("vector"))
        projected = _projected(rows, fitted.count, fitted.sums, scaled)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(scaled), pa.int32()), pa.array(projected.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, _deviations(rows * fitted.count - fitted.sums)], names=["vec_id", "whitened", "deviation"])


def whiten_vectors(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """``vec_id, whitened, deviation`` for rows of ``vec_id, vector`` (``array<bigint>``).

    ``whitened`` has one entry per component; ``deviation`` is the squared
    distance from the mean times the square of ``fitted.count``, an exact
    whole number. Rows whose vector is null or of another length than those
    fitted are left out, and all rows if nothing was fitted. Repeated and
    null ids change nothing. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    if fitted is None:
        return rows.filter("false").select("vec_id", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
    return rows.filter(F.size("vector") == len(fitted.sums)).mapInArrow(functools.partial(_whitened, fitted=fitted), WHITENED)


def whitening_report(vectors: DataFrame, most: int = 16) -> DataFrame:
    """A row per vector and component: the whitened coordinate, next to figures of the fit.

    Takes rows of ``vec_id, vector`` (``array<bigint>``). A deviation beyond 64 bits is null.
    """
    fitted = fit_whitening(vectors, most)
    explained = F.array(*(F.lit(float(x)) for x in (fitted.explained if fitted else []))).cast("array<double>")
    rows = whiten_vectors(vectors, fitted).select("vec_id", F.posexplode("whitened").alias("place", "whitened"), F.expr("try_cast(deviation as bigint)").alias("deviation"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count if fitted else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.error if fitted else 0.0).alias("identity_error"),
    )
