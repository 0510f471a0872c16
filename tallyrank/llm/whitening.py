"""Whitening of vectors: their leading principal components, scaled to variance one.

The components are found by a block Jacobi-Davidson method that never forms the
covariance matrix.  It only asks for the matrix's products with a few vectors,
and each such product is one pass over the rows: a task multiplies its centred
rows ``C`` as ``C'(C B)``, and Spark adds the tasks' results up.

* Rayleigh-Ritz: the best approximations within the search space.
* Correction: for each of them, MINRES solves the equation that its error
  satisfies, projected away from what is known already.  All equations advance
  together, so a step costs one pass however many they are.
* Locking: leading pairs whose residual is at the level of double precision
  leave the search; all later vectors are kept orthogonal to them.

Vectors of ``d`` numbers keep ``d`` times a few hundred numbers on the driver;
the rows never go there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stage_table
from ..sources.tables import new_location

COMPONENTS = 32
#: A vector's entries become whole multiples of 1 / SCALE, moved up by SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Approximations sought beside the wanted ones; they speed up the last of these.
SPARE = 4
INNER_STEPS = 8
INNER_GAIN = 1e-4
#: Search vectors kept, as a multiple of the pairs sought, before a restart.
WIDEST = 4
#: Numbers that a task handles at once.
PART_NUMBERS = 1 << 21
_EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to orthonormal ``bases``."""
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(2):
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        left, weight, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, weight > 1e-10]
    return new


def _minres(product: Product, shifts: np.ndarray, known: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``P (V - shift) P x = right`` for each column; ``P`` projects away from ``known``.

    Columns advance in step and stop counting once their residual fell by
    ``INNER_GAIN``; a rough solution is enough here.
    """
    project = lambda x: x - known @ (known.T @ x)
    safe = lambda x: np.where(x == 0, 1, x)
    x, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    v_old, v = np.zeros_like(right), project(right)
    beta = np.linalg.norm(v, axis=0)
    v = v / safe(beta)
    start, rest = beta.copy(), beta.copy()
    beta = np.zeros_like(beta)
    cos, sin, cos_old, sin_old = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(min(INNER_STEPS, right.shape[0] - known.shape[1])):
        open_ = np.abs(rest) > INNER_GAIN * start
        if not open_.any():
            break
        image = project(product(v) - v * shifts) - v_old * beta
        alpha = (v * image).sum(axis=0)
        image = project(image - v * alpha)
        beta_new = np.linalg.norm(image, axis=0)
        # Two earlier rotations, then a new one, make the three-term matrix triangular.
        far, near = sin_old * beta, cos_old * beta
        middle, last = cos * near + sin * alpha, cos * alpha - sin * near
        length = np.hypot(last, beta_new)
        cos_old, sin_old, cos, sin = cos, sin, last / safe(length), beta_new / safe(length)
        w_old, w = w, (v - w * middle - w_old * far) / safe(length)
        usable = open_ & (length > 0)
        x = x + w * np.where(usable, cos * rest, 0)
        rest = np.where(usable, -sin * rest, 0)
        v_old, v, beta = v, image / safe(beta_new), beta_new
    return x


def leading_pairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product(B)`` is the symmetric matrix of ``size`` rows times ``B``.
    Residuals end at the level of rounding, relative to the largest eigenvalue.
    """
    count = min(count, size)
    sought = min(size, count + SPARE)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    search = _orthonormal(np.random.default_rng(1).normal(size=(size, sought)))
    images = product(search)
    best, stalled = np.inf, 0
    while values.size < count:
        small = search.T @ images
        theta, rotation = np.linalg.eigh((small + small.T) / 2)
        theta, rotation = theta[::-1], rotation[:, ::-1]
        wanted = min(sought - values.size, theta.size)
        ritz, ritz_images = search @ rotation, images @ rotation
        residual = ritz_images[:, :wanted] - ritz[:, :wanted] * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        size_left = np.linalg.norm(residual, axis=0)
        top = max(values.max(initial=0), theta[0])
        done = size_left <= 4 * np.sqrt(size) * _EPS * top
        whole = search.shape[1] + locked.shape[1] == size  # nothing lies outside: only rounding is left
        ready = wanted if whole else int(np.argmin(np.r_[done, False]))
        # Rounding differs between passes; stop where it, not the search, sets the residual.
        worst = size_left[ready:].max(initial=0)
        stalled = stalled + 1 if not ready and worst > best / 2 else 0
        best = min(best, worst) if not ready else np.inf
        if stalled > 20:
            raise ArithmeticError(f"residual {worst} of eigenvalue {top} does not fall any more")
        ready = min(ready, count - values.size)
        locked, values = np.c_[locked, ritz[:, :ready]], np.r_[values, theta[:ready]]
        if values.size == count:
            break
        search, images = ritz[:, ready:], ritz_images[:, ready:]
        theta, residual = theta[ready:], residual[:, ready:]
        pairs = residual.shape[1]
        if search.shape[1] > WIDEST * sought:
            search, images = search[:, : 2 * pairs], images[:, : 2 * pairs]
        known = np.c_[locked, search[:, :pairs]]
        step = _minres(product, theta[:pairs], known, -residual) if known.shape[1] < size else residual
        new = _orthonormal(step, locked, search)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(values.size + search.shape[1]).normal(size=(size, pairs)), locked, search)
        search, images = np.c_[search, new], np.c_[images, product(new)]
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as the rows of a matrix."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = len(batch.column(column)[0])
        step = max(1, PART_NUMBERS // length)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, length)


class Centred:
    """Saved whole-number vectors, seen relative to their mean."""

    def __init__(self, rows: DataFrame, n: int, sums: list[int]):
        self.rows, self.n, self.sums = rows, n, np.array(sums, np.int64)
        # Mean = base + rest: subtracting the whole part first keeps all digits.
        self.base = self.sums // n
        self.rest = (self.sums - self.base * n) / n

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``, in one pass over the rows."""
        base, rest, n = self.base, self.rest, self.n

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for _, x in _parts(batches, 0):
                centred = (x - base) - rest
                total += centred.T @ (centred @ block)
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["at", "line"])

        sums = [F.sum(F.col("line")[j]).alias(f"s{j}") for j in range(block.shape[1])]
        found = self.rows.select("x").mapInArrow(partial, "at int, line array<double>").groupBy("at").agg(*sums).toArrow()
        out = np.zeros_like(block)
        if found.num_rows:
            out[found["at"].to_numpy()] = np.stack([found[f"s{j}"].to_numpy() for j in range(block.shape[1])], axis=1)
        return out / n


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    A vector's entries are first rounded down to multiples of 1 / ``SCALE``.
    ``whitened`` is its centred projection on the component in standard
    deviations; components are numbered from 1 by falling variance, of which
    ``explained`` is the share.  ``n`` counts the vectors, ``deviation`` is the
    squared length of ``n`` times the centred vector (null beyond 64 bits), and
    ``identity_error`` the largest difference between the covariance of the
    whitened vectors and the identity.

    Vectors that are null or hold a null or non-finite entry, or one too large
    for 64 bits, are left out; so are vectors of another length than most (ties:
    the longest).  Directions without variance have no component.  An empty
    table, or one of equal vectors, gives no rows.  Ids may repeat or be null;
    other columns are ignored.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col).cast("array<double>")
    fits = F.forall(entries, lambda c: F.coalesce(F.abs(c) < 2.0**56, F.lit(False)))
    whole = F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    kept = vectors.filter(fits & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))
    kept = stage_table(kept, new_location(spark, "whole-vectors"))
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"id {kept.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    if lengths is None:
        return nothing
    length, n = lengths
    rows = kept.filter(F.size("x") == length)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(axis=0) for _, x in _parts(batches, 0)), np.zeros(length, np.int64))
        yield pa.record_batch([pa.array(np.arange(length, dtype=np.int32)), pa.array(total)], names=["at", "total"])

    sums = rows.select("x").mapInArrow(add, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").toArrow()
    centred = Centred(rows, n, sums["total"].to_pylist())
    values, axes = leading_pairs(centred.covariance_times, length, count)
    usable = values > length * _EPS * max(values[0], 0)
    values, axes = values[usable], axes[:, usable]
    if not values.size:
        return nothing
    axes = axes / np.sqrt(values)
    error = float(np.abs(axes.T @ centred.covariance_times(axes) - np.eye(values.size)).max())
    return _projected(centred, axes, values / _total_variance(centred), error, schema).withColumnRenamed("id", id_col)


def _total_variance(centred: Centred) -> float:
    """The trace of the covariance matrix."""
    base, rest = centred.base, centred.rest

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float((((x - base) - rest) ** 2).sum()) for _, x in _parts(batches, 0))
        yield pa.record_batch([pa.array([float(total)])], names=["total"])

    return centred.rows.select("x").mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / centred.n


def _projected(centred: Centred, axes: np.ndarray, shares: np.ndarray, error: float, schema: str) -> DataFrame:
    base, rest, sums, n = centred.base, centred.rest, centred.sums, centred.n
    count = shares.size
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _parts(batches, 1):
            moved = (x - base) - rest
            rows = len(x)
            far = (moved**2).sum(axis=1) * float(n) ** 2 >= 2.0**62
            deviation = pa.array(((x * n - sums) ** 2).sum(axis=1), mask=far)  # exact, as the sum fits
            each = np.repeat(np.arange(rows), count)
            yield pa.record_batch([
                part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(each.size, n)), deviation.take(pa.array(each)), pa.array((moved @ axes).ravel()),
                pa.array(np.tile(shares, rows)), pa.array(np.full(each.size, error)),
            ], names=names)

    return centred.rows.mapInArrow(projected, schema)
