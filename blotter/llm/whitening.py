"""Embedding whitening by incremental eigendecomposition.

The covariance is that of each distinct vector once. Every task keeps the eigenvalues and
eigenvectors of the rows it has read and brings them up to date by rank-one changes: the new
eigenvalues are the roots of a secular equation, and directions that a change does not touch
are left out of it (deflation). The rows of a batch are centred and first turned into at most
one change per dimension, which leaves their scatter as it is. The tasks' spectra are combined
in the same way, some at a time. Rayleigh-Ritz steps over all rows then refine the leading
components to double precision.

Vectors that are null, empty, hold null or non-finite entries or have another dimension than
most take no part. Rows without an id and repeated rows are whitened like any other. An empty
table gives an empty result, and directions in which the vectors don't differ give no component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import stored
from blotter.llm.vectors import common_dimension, matrix, whole_vectors

#: Partial results that one step combines.
FAN_IN = 32
#: Directions refined beside those wanted; they speed up the refinement.
SPARE = 8


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))`` for rising poles and positive weights,
    each as the number of its nearest pole and the distance from it.

    Distances from the nearest pole keep their digits however close a root is to it."""
    m = len(poles)
    room = np.append(np.diff(poles), weights.sum())
    middle = poles + room / 2
    left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) > 0
    left[-1] = True
    near = np.arange(m) + ~left
    low, high = np.where(left, 0.0, -room / 2), np.where(left, room / 2, 0.0)
    high[-1] = room[-1]
    gaps = poles - poles[near][:, None]
    others = np.where(np.arange(m) == near[:, None], 0.0, weights)
    own = weights[near]
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(50):
            x = (low + high) / 2
            below = 1 + (weights / (gaps - x[:, None])).sum(axis=1) < 0
            low, high = np.where(below, x, low), np.where(below, high, x)
        # The pole itself is multiplied away, so a few Newton steps find the last digits.
        x = (low + high) / 2
        for _ in range(4):
            away = gaps - x[:, None]
            terms = np.where(others > 0, others / away, 0.0)
            slope = 1 + terms.sum(axis=1) + x * np.where(others > 0, terms / away, 0.0).sum(axis=1)
            step = (x * (1 + terms.sum(axis=1)) - own) / slope
            x = np.where(np.isfinite(step), np.clip(x - step, low, high), x)
    return near, np.where(x == 0, np.where(left, 1, -1) * np.finfo(float).tiny, x)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues (rising) and eigenvectors (columns) of a symmetric matrix after
    ``outer(change, change)`` is added to it."""
    z = vectors.T @ change
    size = math.sqrt(z @ z)
    small = 8 * np.finfo(float).eps * max(np.abs(values).max(), size * size)
    if size * size <= small:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    z[np.abs(z) * size <= small] = 0
    last = -1
    for j in np.flatnonzero(z):
        if last >= 0:
            # Turn two directions of nearly equal eigenvalues so that one is not touched.
            length = math.hypot(z[last], z[j])
            c, s = z[j] / length, z[last] / length
            if abs((values[j] - values[last]) * c * s) <= small:
                a, b = vectors[:, last].copy(), vectors[:, j].copy()
                vectors[:, last], vectors[:, j] = c * a - s * b, s * a + c * b
                va, vb = values[last], values[j]
                values[last], values[j] = c * c * va + s * s * vb, s * s * va + c * c * vb
                z[last], z[j] = 0, length
        last = j
    live = np.flatnonzero(z)
    live = live[np.argsort(values[live], kind="stable")]
    poles, parts = values[live], z[live]
    near, beyond = secular_roots(poles, parts * parts)
    away = poles[:, None] - poles[near] - beyond
    # Weights for which the computed roots are exact keep the eigenvectors orthogonal.
    ratios = away / np.where(np.eye(len(live), dtype=bool), -1.0, poles[:, None] - poles)
    parts = np.copysign(np.sqrt(np.abs(ratios.prod(axis=1))), parts)
    turn = parts[:, None] / away
    turn /= np.linalg.norm(turn, axis=0)
    vectors[:, live] = vectors[:, live] @ turn
    values[live] = poles[near] + beyond
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """The scatter of ``n`` whole-number rows about their mean, by eigenvalues and eigenvectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension, np.int64), np.zeros(dimension), np.eye(dimension))

    def add(self, n: int, sums: np.ndarray, factor: np.ndarray) -> Spectrum:
        """Take in ``n`` more rows, whose scatter about their own mean is ``factor.T @ factor``."""
        if self.n and n:
            apart = (sums / n - self.sums / self.n) * math.sqrt(self.n / (self.n + n) * n)
            factor = np.vstack([factor, apart])
        for change in factor:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + n, self.sums + sums
        return self

    def add_rows(self, rows: np.ndarray) -> Spectrum:
        """Take in whole-number rows."""
        centred = rows - rows.sum(axis=0) / len(rows)
        if len(rows) > rows.shape[1]:
            centred = np.linalg.qr(centred, mode="r")
        return self.add(len(rows), rows.sum(axis=0), centred)

    def join(self, other: Spectrum) -> Spectrum:
        """Take in the rows behind another spectrum, one of its directions after the other."""
        return self.add(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)


@dataclass
class Whitening:
    """``axes`` holds a unit component per column, by falling eigenvalue, at most as many as
    were wanted; ``trace`` is the whole variance, and ``identity_error`` how far the covariance
    of the whitened vectors is from the identity at most."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.axes / np.sqrt(self.variances)


def _summed(rows: DataFrame, dimension: int, start: Callable, take: Callable, join: Callable):
    """One value over all rows of ``x``: each task starts with ``start()`` and takes in batches;
    Spark joins the tasks' values, ``FAN_IN`` at a time, and the driver the last few."""

    def part(batches: Iterable[pa.RecordBatch]):
        value = None
        for batch in batches:
            if batch.num_rows:
                value = take(start() if value is None else value, matrix(batch.column("x"), dimension))
        if value is not None:
            yield pa.RecordBatch.from_pydict({"value": [cloudpickle.dumps(value)]})

    def joined(table: pa.Table) -> pa.Table:
        values = map(cloudpickle.loads, table.column("value").to_pylist())
        return pa.table({"task": table.column("task")[:1].cast(pa.int32()), "value": [cloudpickle.dumps(reduce(join, values))]})

    parts = rows.select("x").mapInArrow(part, "value binary").select(F.spark_partition_id().alias("task"), "value")
    parts = stored(parts, "whitening-parts")
    while parts.count() > FAN_IN:
        groups = parts.withColumn("task", F.floor(F.col("task") / FAN_IN).cast("int")).groupBy("task")
        parts = stored(groups.applyInArrow(joined, "task int, value binary"), "whitening-parts")
    return reduce(join, (cloudpickle.loads(r.value) for r in parts.orderBy("task").collect()))


def fit_whitening(vectors: DataFrame, components: int = 4, scale: int = 256, refinements: int = 20) -> Whitening | None:
    """Learn from ``embedding``; None if no vector can be used.

    Components are refined until the covariance turns none of them by more than rounding
    does, in at most ``refinements`` passes over the distinct vectors."""
    rows = stored(whole_vectors(vectors, scale).distinct(), "distinct-vectors")
    d, n = common_dimension(rows)
    if not n:
        return None
    rows = rows.where(F.size("x") == d)
    whole = _summed(rows, d, lambda: Spectrum.empty(d), Spectrum.add_rows, Spectrum.join)
    mean, trace = whole.sums / n, float(whole.values.sum() / n)
    basis = whole.vectors[:, ::-1][:, : components + SPARE]
    left = math.inf
    for _ in range(refinements):

        def take(total, x, basis=basis):
            centred = x - mean
            return total + centred.T @ (centred @ basis)

        image = _summed(rows, d, lambda: 0.0, take, lambda a, b: a + b) / n
        inner = basis.T @ image
        variances, turn = np.linalg.eigh((inner + inner.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        axes, image = basis @ turn, image @ turn
        before, left = left, np.linalg.norm(image - axes * variances, axis=0)[:components].max()
        if left <= 1e-14 * variances[0] or left > before / 2:
            break
        basis = np.linalg.qr(image)[0]
    real = variances[:components] > trace * d * 1e-14
    axes, variances = axes[:, :components][:, real], variances[:components][real]
    model = Whitening(n, whole.sums, axes, variances, trace, 0.0)
    if len(variances):

        def moments(total, x):
            y = np.column_stack([np.ones(len(x)), model.project(x)])
            return total + y.T @ y

        seen = _summed(rows, d, lambda: 0.0, moments, lambda a, b: a + b) / n
        covariance = seen[1:, 1:] - np.outer(seen[0, 1:], seen[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(len(variances))).max())
    return model


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row the sum of ``(n * x - sums)^2``, exactly; None where it needs over 64 bits."""
    if len(x) and len(sums) * (float(n) * float(np.abs(x).max()) + float(np.abs(sums).max())) ** 2 < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, model: Whitening, scale: int = 256) -> DataFrame:
    """``vec_id, deviation, whitened``: per usable vector its squared distance from the mean,
    times the square of the number of distinct vectors, and its whitened components."""
    d = len(model.sums)

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            x = matrix(batch.column("x"), d)
            whitened = pa.array(list(model.project(x)), pa.list_(pa.float64()))
            far = pa.array(deviations(x, model.n, model.sums), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), far, whitened], ["vec_id", "deviation", "whitened"])

    rows = whole_vectors(vectors, scale, "vec_id").where(F.size("x") == d).withColumn("vec_id", F.col("vec_id").cast("long"))
    return rows.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
