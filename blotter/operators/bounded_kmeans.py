"""K-means for many centres, with most distances left out.

Every point keeps its nearest centre and two bounds: how far that centre is at most, and how
far every other one is at least. When centres move, the bounds widen by how far they moved. As
long as they don't meet, the point stays where it is and no distance is computed. The bounds
are written as a table and used for several passes; once too many points need new distances,
the table is written anew. A pass reads that table and returns one row per cluster and task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import quote
from blotter.operators.kmeans import Center, KMeansFit, center_shift, updated_centers, usable
from blotter.plans.workspace import stored

#: Farther than any point; stands for the distance to a second centre where there is only one.
FAR = 1e300
#: Rounding errors of distances stay far below this share of them.
SLACK = 1e-9
#: Share of the points that may need new distances before the bounds are written anew.
RENEW_SHARE = 0.1
#: Distances held in memory at once.
BLOCK = 1 << 20


def _nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centre of every point (ties to the first), its distance and that of the next
    one. Squared terms are added in feature order."""
    label, own, other = np.empty(len(points), np.int32), np.empty(len(points)), np.full(len(points), FAR)
    step = max(BLOCK // len(centers), 1)
    for lo in range(0, len(points), step):
        part = slice(lo, lo + step)
        far = np.zeros((len(points[part]), len(centers)))
        for values, place in zip(points[part].T, centers.T):
            far += (values[:, None] - place[None, :]) ** 2
        label[part] = far.argmin(axis=1)
        if len(centers) > 1:
            far.partition(1, axis=1)
            other[part] = np.sqrt(far[:, 1])
        own[part] = np.sqrt(far[:, 0])
    return label, own, other


@dataclass
class Move:
    """Centres now, and for each how far it moved since the bounds were written, how far any
    other one did, and how far from it the next centre is."""

    centers: np.ndarray
    moved: np.ndarray
    others: np.ndarray
    gap: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray) -> Move:
        moved = np.sqrt(((new - old) ** 2).sum(axis=1))
        others = np.full(len(moved), moved.max())
        others[moved.argmax()] = np.delete(moved, moved.argmax()).max(initial=0)
        return cls(new, moved, others, _nearest(new, new)[2])

    def follow(self, points: np.ndarray, label: np.ndarray, own: np.ndarray, other: np.ndarray):
        """``(label, own, other, renewed)``: labels and bounds for the centres now, and for which
        points they took new distances."""
        slack = SLACK * (own + other + self.gap[label] + self.moved[label])
        own = own + self.moved[label]
        other = np.maximum(other - self.others[label], self.gap[label] - own)
        renewed = ~(own + slack < other)
        label = label.copy()
        label[renewed], own[renewed], other[renewed] = _nearest(points[renewed], self.centers)
        return label, own, other, renewed


def _read(batch: pa.RecordBatch, dims: int):
    columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
    return np.column_stack(columns[:dims]), *columns[dims : dims + 3]


def _with_bounds(state: DataFrame, dims: int, move: Move) -> DataFrame:
    def run(batches):
        for batch in batches:
            points, *known = _read(batch, dims)
            found = [pa.array(v) for v in move.follow(points, *known)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:dims], *found], [*batch.schema.names[:dims], "label", "own", "other", "renewed"])

    features = ", ".join(f"_f{j} double" for j in range(dims))
    return stored(state.mapInArrow(run, f"{features}, label int, own double, other double, renewed boolean"), "kmeans-bounds")


def _pass(state: DataFrame, dims: int, move: Move, integral: bool) -> tuple[dict[int, tuple], int]:
    """``{centre: (n, sums, NaN)}`` of the centres with members, and the number of points that
    took new distances."""
    kind = np.int64 if integral else np.float64

    def run(batches):
        n, renewed = np.zeros((2, len(move.centers)), np.int64)
        sums = np.zeros((len(move.centers), dims), kind)
        for batch in batches:
            points, *known = _read(batch, dims)
            label, _, _, again = move.follow(points, *known)
            np.add.at(sums, label, points.astype(kind))
            n += np.bincount(label, minlength=len(n))
            renewed += np.bincount(label[again], minlength=len(n))
        used = np.flatnonzero(n)
        columns = [used.astype(np.int32), n[used], renewed[used], *sums[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["label", "n", "renewed", *(f"s{j}" for j in range(dims))])

    parts = ", ".join(f"s{j} {'long' if integral else 'double'}" for j in range(dims))
    total = [F.sum(F.col(f"s{j}").cast("decimal(20,0)") if integral else f"s{j}").alias(f"s{j}") for j in range(dims)]
    found = state.mapInArrow(run, f"label int, n long, renewed long, {parts}").groupBy("label")
    rows = found.agg(F.sum("n").alias("n"), F.sum("renewed").alias("renewed"), *total).collect()
    number = int if integral else float
    stats = {r["label"]: (r["n"], tuple(number(r[f"s{j}"]) for j in range(dims)), math.nan) for r in rows}
    return stats, sum(r["renewed"] for r in rows)


def fit_many_centers(
    points: DataFrame, features: Sequence[str], centers: Sequence[Center], tol: float = 0.1, max_iter: int = 20, integral: bool = False
) -> tuple[KMeansFit, int]:
    """The fit that ``kmeans.lloyd`` gives from these centres, and how many distances between
    points and centres it took. ``lloyd`` takes one for every point and centre in each pass.

    Costs are not computed; they are NaN in the fit's trace. With ``integral``, features are
    whole numbers and sums are exact. A null, NaN or infinite feature fails the job; without
    points, every centre stays."""
    centers = sorted((int(c), tuple(map(float, place))) for c, place in centers)
    ids, dims = [c for c, _ in centers], len(features)
    place = lambda of: np.array([p for _, p in of])
    state = points.select(*(usable(F.col(quote(f)), j).cast("double").alias(f"_f{j}") for j, f in enumerate(features)))
    state = state.selectExpr("*", "0 AS label", f"{FAR}D AS own", "0D AS other")
    base, renew, distances, trace = place(centers), True, 0, []
    for number in range(1, max_iter + 1):
        if renew:
            state = _with_bounds(state, dims, Move.between(base, place(centers)))
            base = place(centers)
            distances += state.where("renewed").count() * len(ids)
        stats, renewed = _pass(state, dims, Move.between(base, place(centers)), integral)
        distances += renewed * len(ids)
        stats = {ids[at]: found for at, found in stats.items()}
        moved = updated_centers(centers, stats)
        trace.append((number, center_shift(centers, moved), math.nan))
        n = {c: stats[c][0] if c in stats else 0 for c in ids}
        fit = KMeansFit(0, moved, centers, n, {c: s[1] for c, s in stats.items()}, number, trace)
        centers = moved
        if fit.last_shift <= tol:
            break
        renew = renewed > RENEW_SHARE * sum(n.values())
    return fit, distances
