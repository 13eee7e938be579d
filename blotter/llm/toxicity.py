"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are the words it uses and their leading letters, each with whether it
occurs once, twice or more often. One weight vector serves every grade; grades differ
only in their ordered thresholds: P(grade > j) = sigmoid(weights . features - threshold[j]).
The output is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geometry import quote
from blotter.llm.hashing import Hasher, text_slices

FEATURE_BITS = 20
#: Leading bytes of a longer word that are features too, besides the whole word.
PREFIXES = (5, 6, 7, 8, 9)
#: A feature counts at these numbers of occurrences in a text.
LEVELS = (1, 2, 4)
#: Every ASCII character but letters and digits ends a word.
BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())


@dataclass(frozen=True)
class SeverityModel:
    """``features`` are feature numbers in order, ``thresholds`` rise with the grade."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(scores[:, None] - self.thresholds[None, :]).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Features:
    """Sparse features of texts: ``(text, feature)`` pairs, each at most once."""

    def __init__(self, wanted: np.ndarray | None = None):
        self.hasher = Hasher(BREAKS, fold_case=True)
        self.wanted = None
        if wanted is not None:
            self.wanted = np.zeros(1 << FEATURE_BITS, bool)
            self.wanted[wanted // len(LEVELS)] = True

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, bounds = self.hasher.words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        keys = []
        for cut in (None, *PREFIXES):
            longer = slice(None) if cut is None else np.flatnonzero(ends - starts > cut)
            first = starts[longer]
            last = ends[longer] if cut is None else first + cut
            hashed = self.hasher.spans(data, first, last) + np.uint64(cut or 0)
            number = (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            of = text[longer]
            if self.wanted is not None:
                kept = self.wanted[number]
                number, of = number[kept], of[kept]
            keys.append((of << FEATURE_BITS) | number)
        pairs, times = np.unique(np.concatenate(keys), return_counts=True)
        number, of = pairs & ((1 << FEATURE_BITS) - 1), pairs >> FEATURE_BITS
        reached = [times >= level for level in LEVELS]
        return (
            np.concatenate([of[r] for r in reached]),
            np.concatenate([number[r] * len(LEVELS) + i for i, r in enumerate(reached)]),
        )


def _sparse_rows(graded: DataFrame) -> DataFrame:
    """``grade, features``: each text's feature numbers, packed as 32-bit integers."""

    def run(batches):
        extract = Features()
        for batch in batches:
            grades = batch.column("grade")
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                text, feature = extract(data, offsets)
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(hi - lo + 1))
                packed = feature[order].astype("<i4")
                rows = [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([grades[lo:hi], pa.array(rows, pa.binary())], ["grade", "features"])

    return graded.select("grade", "text").mapInArrow(run, "grade int, features binary")


def fit_severity(
    graded: DataFrame, fit_rows: int = 3000, max_features: int = 4000, penalty: float = 2e-4
) -> SeverityModel:
    """Fit on rows ``doc_id, text, grade`` (grades 0, 1, 2 ...; rows without one are left out).

    At most ``fit_rows`` texts of each grade are used, chosen by a hash of their id and
    weighted so that each grade keeps its share among all rows; that bounds what reaches
    the driver. Without rows of two grades the model gives every text severity 0.
    Where labels only tell 0 from 1, the texts of grade 1 that hold more telling features
    than the median one become grade 2.
    """
    graded = graded.where(F.col("grade").isNotNull())
    sizes = {int(r["grade"]): int(r["count"]) for r in graded.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.full(1, 40.0))
    parts = []
    for grade in sorted(sizes):
        own = graded.where(F.col("grade") == grade).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
        parts.append(own)
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.unionAll(part)
    rows = _sparse_rows(graded.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")).toArrow()
    y = rows.column("grade").to_numpy().astype(np.int64)
    packed = [np.frombuffer(v.as_py(), "<i4") for v in rows.column("features")]
    text = np.repeat(np.arange(len(packed)), [len(p) for p in packed])
    feature = np.concatenate(packed).astype(np.int64)
    weight = np.array([sizes[g] for g in y]) / np.bincount(y)[y]
    return _fit(text, feature, y, weight / weight.sum(), max_features, penalty)


def _fit(text, feature, y, weight, max_features, penalty, steps: int = 400) -> SeverityModel:
    # Keep the features whose presence says most about being above grade 0.
    size = (1 << FEATURE_BITS) * len(LEVELS)
    positive = y > 0
    seen = np.bincount(feature, minlength=size)
    seen_positive = np.bincount(feature[positive[text]], minlength=size)
    share = positive.mean()
    surprise = (seen_positive - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    surprise[seen < 4] = 0
    features = np.sort(np.argsort(-np.abs(surprise), kind="stable")[:max_features])
    features = features[surprise[features] != 0]
    if y.max() == 1:
        telling = np.bincount(text, surprise[feature] > 8, minlength=len(y))
        y = y + (positive & (telling > np.median(telling[positive])))
    column = np.full(size, -1)
    column[features] = np.arange(len(features))
    kept = column[feature] >= 0
    text, column = text[kept], column[feature[kept]]

    grades = int(y.max())
    weights = np.zeros(len(features))
    above = y[:, None] > np.arange(grades)[None, :]
    gaps = np.linspace(0.5, 0.5 + grades, grades)
    # Accelerated proximal gradient; a sum of sigmoids per threshold shares the weights.
    look, look_t, pace = weights.copy(), gaps.copy(), 1.0
    rate = 4.0 / max(np.bincount(text, minlength=len(y)).max(initial=1) ** 0.5, 1)
    for _ in range(steps):
        scores = np.bincount(text, look[column], minlength=len(y))
        error = (_sigmoid(scores[:, None] - look_t[None, :]) - above) * weight[:, None]
        slope = np.bincount(column, error.sum(axis=1)[text], minlength=len(features))
        stepped = look - rate * slope
        stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * penalty, 0)
        stepped_t = np.maximum.accumulate(look_t + rate * error.sum(axis=0))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        look = stepped + (pace - 1) / faster * (stepped - weights)
        look_t = stepped_t + (pace - 1) / faster * (stepped_t - gaps)
        weights, gaps, pace = stepped, stepped_t, faster
    used = weights != 0
    return SeverityModel(features[used], weights[used], gaps)


def severity(documents: DataFrame, model: SeverityModel, carry: tuple[str, ...] = ("doc_id",), name: str = "severity") -> DataFrame:
    """The columns ``carry`` and, as ``name``, the expected grade of every whole text, in place
    of any column of that name. A null or empty text scores as a text without features."""
    carry = [c for c in carry if c.lower() != name.lower()]
    # Names of their own for the columns that pass through, so that any name will do.
    inner = [f"_column{i}" for i in range(len(carry))]
    named = documents.select("text", *(F.col(quote(c)).alias(own) for c, own in zip(carry, inner)))

    def run(batches):
        extract = Features(model.features)
        weights = np.zeros((1 << FEATURE_BITS) * len(LEVELS))
        weights[model.features] = model.weights
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                text, feature = extract(data, offsets)
                scores = np.bincount(text, weights[feature], minlength=hi - lo)
                values = pa.array(model.expected(scores), pa.float64())
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[lo:hi] for c in inner), values], [*inner, "severity"])

    schema = T.StructType([*named.schema.fields[1:], T.StructField("severity", T.DoubleType())])
    return named.mapInArrow(run, schema).toDF(*carry, name)
