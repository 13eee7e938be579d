"""K-means on DataFrames: seeds, assignment, one aggregate per pass, convergence.

Design for scale:

* The points are projected to ``id + features`` and persisted once; every pass is
  built fresh from that projection and the current centres, so the plan never grows
  with the number of passes.
* Centres are bounded (k per model) and are inlined into the pass as literals: the
  nearest-centre search is a projection with no join, and the per-cluster sums are a
  hash aggregate combined map-side, so each task ships at most k rows per model to
  the shuffle no matter how skewed the clusters are. Only those k rows reach the
  driver, where the new centres and the shift are computed.
* Several models (centroid sets, or the same data at several k) run in the same
  scan: each pass labels every point once per still-active model and aggregates by
  ``(model, cluster_id)``.
* When the features are whole numbers (the incident codes), sums are exact: each
  value is split into a high and a low part that are summed as 64-bit integers, and
  recombined without rounding on the driver. The exact sum over a cluster of
  several billion rows then neither overflows nor depends on partitioning, and the
  centre is the double nearest the exact mean.

Semantics: a pass labels each point with its nearest current centre (squared
Euclidean distance, terms in feature order, ties to the lowest cluster id), then
moves each centre to the mean of its members; an empty cluster keeps its centre with
``n = 0``. ``shift`` is the sum over cluster ids, in id order, of the squared distance
between a centre before and after the pass (paired by id). Passes repeat until a
pass's shift is at most ``tol`` or ``max_iter`` passes ran. The labels of a fit are
those of its last pass, so every centre is the mean of its labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geometry import distance_to_own_sql, quote, sq_distance_sql, sql_double

Center = tuple[int, tuple[float, ...]]

# Split point for exact integer sums: value = high * 2**20 + low with 0 <= low < 2**20.
# For values below 2**31 in magnitude, both parts sum in 64 bits for over 2**43 rows.
_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1

# Given centres are collected to the driver only up to this number.
MAX_GIVEN_CENTERS = 1_000_000
# Models whose k x dims stays within this many squared terms get compiled arithmetic;
# larger ones use array functions, whose code size does not grow with k or dims.
INLINE_TERMS = 192


@dataclass
class KMeansFit:
    """Outcome of fitting one model.

    ``centers`` are the centres after the last pass, ``label_centers`` those the last
    pass labelled against (the labels lag the centres by one update), ``n`` and
    ``sums`` the last pass's member counts and feature sums, and ``trace`` one
    ``(pass, shift, cost)`` per pass, where cost is the sum of the members' squared
    distances to the centre they were labelled with.
    """

    key: Hashable
    centers: list[Center]
    label_centers: list[Center]
    n: dict[int, int]
    sums: dict[int, tuple]
    passes: int
    trace: list[tuple[int, float, float]] = field(default_factory=list)

    @property
    def last_shift(self) -> float:
        return self.trace[-1][1] if self.trace else 0.0


def _sorted(centers: Sequence[Center]) -> list[Center]:
    out = sorted(((int(c), tuple(float(v) for v in coords)) for c, coords in centers), key=lambda c: c[0])
    ids = [c for c, _ in out]
    if len(set(ids)) != len(ids):
        raise ValueError("cluster ids within a model must be unique")
    return out


def _feature_cols(features: Sequence[str | Column]) -> list[Column]:
    return [F.col(f) if isinstance(f, str) else f for f in features]


def _sum_exprs(cols: Sequence[Column], integral: bool) -> list[Column]:
    out = []
    for j, c in enumerate(cols):
        if integral:
            whole = c.cast("bigint")
            out.append(F.sum(F.shiftright(whole, _LOW_BITS)).alias(f"_hi{j}"))
            out.append(F.sum(whole.bitwiseAND(F.lit(_LOW_MASK))).alias(f"_lo{j}"))
        else:
            out.append(F.sum(c).alias(f"_s{j}"))
    return out


def _read_sums(row, dims: int, integral: bool) -> tuple:
    if integral:
        return tuple((int(row[f"_hi{j}"]) << _LOW_BITS) + int(row[f"_lo{j}"]) for j in range(dims))
    return tuple(float(row[f"_s{j}"]) for j in range(dims))


def with_nearest(
    df: DataFrame,
    features: Sequence[str],
    centers: Sequence[Center],
    label: str = "cluster_id",
    dist: str | None = None,
) -> DataFrame:
    """``df`` plus ``label``, the id of the nearest centre (ties to the lowest id), and
    optionally ``dist``, the squared distance to it. A projection: no join, no shuffle.

    For small models each distance is its own projected column, the minimum is their
    ``least`` and the label the first id, in id order, whose distance equals it; this
    compiles to plain arithmetic. Larger models compare against one literal array of
    centres with array functions instead, which keeps the generated code small. Both
    forms add the squared terms in feature order and give identical results.
    """
    centers = _sorted(centers)
    keep = [quote(c) for c in df.columns]
    extra = []
    if len(centers) * len(features) <= INLINE_TERMS:
        names = [f"_dist{j}" for j in range(len(centers))]
        staged = df.selectExpr(
            *keep, *[f"{sq_distance_sql(features, coords)} AS {n}" for n, (_, coords) in zip(names, centers)]
        )
        best = f"least({', '.join(names)})" if len(names) > 1 else names[0]
        arms = " ".join(f"WHEN {n} = {best} THEN {cid}" for n, (cid, _) in zip(names, centers))
        if dist:
            extra = [f"{best} AS {quote(dist)}"]
        return staged.selectExpr(*keep, f"CASE {arms} END AS {quote(label)}", *extra)
    table = ", ".join(
        f"named_struct('id', {cid}, 'c', array({', '.join(sql_double(v) for v in coords)}))" for cid, coords in centers
    )
    point = f"array({', '.join(quote(f) for f in features)})"
    dist_expr = f"aggregate(zip_with({point}, c.c, (a, b) -> (a - b) * (a - b)), CAST(0 AS DOUBLE), (acc, t) -> acc + t)"
    nearest = f"array_min(transform(array({table}), c -> named_struct('d', {dist_expr}, 'id', c.id)))"
    staged = df.selectExpr(*keep, f"{nearest} AS _nearest")
    if dist:
        extra = [f"_nearest.d AS {quote(dist)}"]
    return staged.selectExpr(*keep, f"_nearest.id AS {quote(label)}", *extra)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with identical column order."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def _chunks(models: list[tuple[int, list[Center]]], dims: int) -> list[list[tuple[int, list[Center]]]]:
    """Models packed, in order, into groups of at most ``INLINE_TERMS`` squared terms;
    a model too large to inline forms a group of its own."""
    out: list[list[tuple[int, list[Center]]]] = []
    current: list[tuple[int, list[Center]]] = []
    used = 0
    for idx, centers in models:
        terms = len(centers) * dims
        if terms > INLINE_TERMS:
            out.append([(idx, centers)])
            continue
        if current and used + terms > INLINE_TERMS:
            out.append(current)
            current, used = [], 0
        current.append((idx, centers))
        used += terms
    if current:
        out.append(current)
    return out


def label_many(base: DataFrame, features: Sequence[str], models: list[tuple[int, list[Center]]]) -> list[DataFrame]:
    """For every model ``(idx, centres)``, columns ``_l<idx>`` (nearest id) and ``_d<idx>``
    (its squared distance) next to ``base``'s columns, as one frame per group of
    models. Models in a group share one scan and one compiled projection, which
    stays small enough to be compiled to native code; there is no join."""
    keep = [quote(c) for c in base.columns]
    frames = []
    for group in _chunks(models, len(features)):
        if len(group) == 1 and len(group[0][1]) * len(features) > INLINE_TERMS:
            idx, centers = group[0]
            frames.append(with_nearest(base, features, centers, f"_l{idx}", f"_d{idx}"))
            continue
        dist_cols, label_cols = [], []
        for idx, centers in group:
            centers = _sorted(centers)
            names = [f"_m{idx}_{j}" for j in range(len(centers))]
            dist_cols += [f"{sq_distance_sql(features, coords)} AS {n}" for n, (_, coords) in zip(names, centers)]
            best = f"least({', '.join(names)})" if len(names) > 1 else names[0]
            arms = " ".join(f"WHEN {n} = {best} THEN {cid}" for n, (cid, _) in zip(names, centers))
            label_cols += [f"CASE {arms} END AS _l{idx}", f"{best} AS _d{idx}"]
        frames.append(base.selectExpr(*keep, *dist_cols).selectExpr(*keep, *label_cols))
    return frames


def pass_aggregate(
    points: DataFrame,
    features: Sequence[str | Column],
    models: dict[Hashable, Sequence[Center]],
    integral: bool = False,
) -> dict[Hashable, dict[int, tuple[int, tuple, float]]]:
    """One labelling pass for every model in one job.

    Models are labelled in groups (see ``label_many``), each point yields one row per
    model, and one aggregate by ``(model, cluster_id)``, combined map-side, gives
    every cluster's count, exact sums and cost: each task ships at most one row per
    cluster to the shuffle. Returns, per model key, ``{cluster_id: (n, sums, cost)}``
    for clusters with members.
    """
    cols = _feature_cols(features)
    keys = list(models)
    base = points.select(*[c.alias(f"_f{j}") for j, c in enumerate(cols)])
    fnames = [f"_f{j}" for j in range(len(cols))]
    indexed = [(i, list(models[k])) for i, k in enumerate(keys)]
    frames = label_many(base, fnames, indexed)
    branches = []
    for frame in frames:
        present = [i for i, _ in indexed if f"_l{i}" in frame.columns]
        rows = ", ".join(f"named_struct('model', {i}, 'cluster_id', _l{i}, '_d', _d{i})" for i in present)
        branches.append(frame.selectExpr(*fnames, f"inline(array({rows}))"))
    rows = (
        _union_all(branches)
        .groupBy("model", "cluster_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_d").alias("cost"), *_sum_exprs([F.col(f) for f in fnames], integral))
        .collect()
    )
    out: dict[Hashable, dict[int, tuple[int, tuple, float]]] = {k: {} for k in keys}
    for r in rows:
        out[keys[r["model"]]][int(r["cluster_id"])] = (int(r["n"]), _read_sums(r, len(cols), integral), float(r["cost"]))
    return out


def updated_centers(centers: Sequence[Center], stats: dict[int, tuple[int, tuple, float]]) -> list[Center]:
    """Each centre moved to its members' mean; a centre without members stays put.
    Exact integer sums give the double nearest the exact mean."""
    out = []
    for cid, coords in centers:
        n, sums, _ = stats.get(cid, (0, None, 0.0))
        out.append((cid, tuple(s / n for s in sums) if n > 0 else coords))
    return out


def center_shift(old: Sequence[Center], new: Sequence[Center]) -> float:
    """Sum over cluster ids, in id order, of the squared distance between paired centres."""
    new_by_id = dict(new)
    shift = 0.0
    for cid, coords in sorted(old, key=lambda c: c[0]):
        other = new_by_id[cid]
        d = None
        for a, b in zip(coords, other, strict=True):
            term = (a - b) * (a - b)
            d = term if d is None else d + term
        shift += d
    return shift


def usable(feature: Column, number: int) -> Column:
    """The feature, or an error where k-means can't use it."""
    value = feature.cast("double")
    bad = value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(bad, F.raise_error(F.lit(f"k-means feature {number + 1} is null, NaN or infinite")).cast("double")).otherwise(feature)


def unusable_features(points: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """``id_col, feature, problem`` for every value that k-means refuses: ``null``, ``nan`` or
    ``infinite``. Repeated points count once."""
    value = F.col("value")
    problem = F.when(value.isNull(), "null").when(F.isnan(value), "nan").when(F.abs(value) == float("inf"), "infinite")
    each = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
    return points.select(id_col, F.inline(each)).select(id_col, "feature", problem.alias("problem")).where("problem is not null").distinct()


def lloyd(
    points: DataFrame,
    features: Sequence[str | Column],
    models: dict[Hashable, Sequence[Center]],
    tol: float = 0.1,
    max_iter: int = 20,
    integral: bool = False,
    persist: bool | None = None,
) -> dict[Hashable, KMeansFit]:
    """Run Lloyd passes for all ``models`` over the same points until each converges.

    The feature projection is persisted for the passes unless ``persist`` is False
    (or, by default, unless ``points`` is already cached). The job fails on the first
    feature that is null, NaN or infinite."""
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    state = {k: _sorted(c) for k, c in models.items()}
    fits: dict[Hashable, KMeansFit] = {}
    cached = (not points.is_cached) if persist is None else persist
    cols = _feature_cols(features)
    pts = points.select(*[usable(c, j).alias(f"_f{j}") for j, c in enumerate(cols)])
    if cached:
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    fcols = [f"_f{j}" for j in range(len(cols))]
    try:
        active = dict(state)
        for p in range(1, max_iter + 1):
            if not active:
                break
            stats = pass_aggregate(pts, fcols, active, integral)
            for key in list(active):
                old = active[key]
                new = updated_centers(old, stats[key])
                shift = center_shift(old, new)
                cost = 0.0
                for cid, _ in old:
                    cost += stats[key].get(cid, (0, (), 0.0))[2]
                fit = fits.get(key)
                trace = (fit.trace if fit else []) + [(p, shift, cost)]
                fits[key] = KMeansFit(
                    key=key,
                    centers=new,
                    label_centers=old,
                    n={cid: stats[key].get(cid, (0,))[0] for cid, _ in old},
                    sums={cid: stats[key][cid][1] for cid, _ in old if cid in stats[key]},
                    passes=p,
                    trace=trace,
                )
                if shift <= tol:
                    del active[key]
                else:
                    active[key] = new
    finally:
        if cached:
            pts.unpersist()
    return fits


def final_costs(points: DataFrame, features: Sequence[str | Column], fits: dict[Hashable, KMeansFit]) -> dict[Hashable, float]:
    """Per model, the sum over points of the squared distance to the final centre of
    the cluster the last pass labelled them with; all models in one job."""
    cols = _feature_cols(features)
    base = points.select(*[c.alias(f"_f{j}") for j, c in enumerate(cols)])
    fnames = [f"_f{j}" for j in range(len(cols))]
    keys = list(fits)
    indexed = [(i, fits[k].label_centers) for i, k in enumerate(keys)]
    branches = []
    for frame in label_many(base, fnames, indexed):
        present = [i for i, _ in indexed if f"_l{i}" in frame.columns]
        rows = ", ".join(
            f"named_struct('model', {i}, '_d', {distance_to_own_sql(fnames, f'_l{i}', _sorted(fits[keys[i]].centers))})"
            for i in present
        )
        branches.append(frame.selectExpr(f"inline(array({rows}))"))
    rows = _union_all(branches).groupBy("model").agg(F.sum("_d").alias("cost")).collect()
    return {keys[r["model"]]: float(r["cost"]) for r in rows}


def standardize(
    points: DataFrame, features: Sequence[str], prefix: str = "z_"
) -> tuple[DataFrame, list[float], list[float]]:
    """``points`` plus ``<prefix><feature>`` = (value - mean) / population standard
    deviation for every feature (a constant feature keeps scale 1), with the means
    and deviations. One global aggregate; only 2 x dims numbers reach the driver."""
    stats = points.agg(
        *[F.avg(f).alias(f"m{j}") for j, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{j}") for j, f in enumerate(features)],
    ).first()
    means = [float(stats[f"m{j}"]) for j in range(len(features))]
    stds = [float(stats[f"s{j}"]) or 1.0 for j in range(len(features))]
    scaled = points.selectExpr(
        *[quote(c) for c in points.columns],
        *[
            f"({quote(f)} - {sql_double(m)}) / {sql_double(sd)} AS {quote(prefix + f)}"
            for f, m, sd in zip(features, means, stds, strict=True)
        ],
    )
    return scaled, means, stds


def unscale_centers(centers: Sequence[Center], means: Sequence[float], stds: Sequence[float]) -> list[Center]:
    """Centres in standardised units mapped back to the features' own units."""
    return [(cid, tuple(c * sd + m for c, m, sd in zip(coords, means, stds, strict=True))) for cid, coords in centers]


def seed_order(id_col: str, seed: int = 1000) -> Column:
    """Reproducible draw order: lower-case hex MD5 of ``'<seed>:<id>'``."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(id_col).cast("string")))


def sample_seeds(
    points: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int = 10,
    seed: int = 1000,
    tiebreak: Sequence[str] = (),
) -> list[tuple[int, object, tuple[float, ...]]]:
    """The first ``k`` points in seed order, numbered 1..k: ``(cluster_id, id, coords)``.

    A distributed top-k: each task keeps its own k best rows and only those are merged.
    Fewer than ``k`` points is an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = (
        points.select(seed_order(id_col, seed).alias("_draw"), id_col, *tiebreak, *features)
        .orderBy("_draw", id_col, *tiebreak)
        .limit(k)
        .collect()
    )
    if len(rows) < k:
        raise ValueError(f"k-means needs at least k={k} points, found {len(rows)}")
    for j, f in enumerate(features):
        if not all(r[f] is not None and math.isfinite(r[f]) for r in rows):
            raise ValueError(f"k-means feature {j + 1} is null, NaN or infinite")
    return [(i + 1, r[id_col], tuple(float(r[f]) for f in features)) for i, r in enumerate(rows)]


def seeds_as_centers(seeds: Sequence[tuple[int, object, tuple[float, ...]]]) -> list[Center]:
    return [(cid, coords) for cid, _, coords in seeds]


def fit_kmeans(
    points: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int = 10,
    seed: int = 1000,
    tol: float = 0.1,
    max_iter: int = 20,
    integral: bool = False,
    init: Sequence[Center] | None = None,
    tiebreak: Sequence[str] = (),
    persist: bool | None = None,
) -> KMeansFit:
    """Fit one model from the reproducible seeds, or from ``init`` centres if given.

    Unless ``points`` is already cached (or ``persist`` is False), the narrow
    projection of id, tie-break and feature columns is dealt out evenly and persisted once.
    It serves both the seed draw and every pass and is released before returning.
    """
    do_persist = (not points.is_cached) if persist is None else persist
    narrow = points.select(id_col, *[c for c in tiebreak if c != id_col], *features)
    if do_persist:
        narrow = narrow.repartition(id_col).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        if init is not None:
            centers = list(init)
        else:
            centers = seeds_as_centers(sample_seeds(narrow, id_col, features, k, seed, tiebreak))
        return lloyd(narrow, features, {0: centers}, tol=tol, max_iter=max_iter, integral=integral, persist=False)[0]
    finally:
        if do_persist:
            narrow.unpersist()


def with_labels(points: DataFrame, features: Sequence[str | Column], centers: Sequence[Center], name: str = "cluster_id") -> DataFrame:
    """``points`` plus the id of the nearest of ``centers`` (a projection, no shuffle)."""
    return with_nearest(points, features, centers, name)


def with_own_distance(
    points: DataFrame, features: Sequence[str], label: str, centers: Sequence[Center], name: str = "dist"
) -> DataFrame:
    """``points`` plus the squared distance to the centre named by ``label``."""
    return points.selectExpr(*[quote(c) for c in points.columns], f"{distance_to_own_sql(features, label, _sorted(centers))} AS {quote(name)}")


def centers_frame(
    spark: SparkSession,
    fit: KMeansFit,
    names: Sequence[str],
    extra: dict[str, tuple[object, T.DataType]] | None = None,
) -> DataFrame:
    """One row per cluster: ``[extra...], cluster_id, n, <names...>, passes``."""
    extra = extra or {}
    fields = [T.StructField(k, t, False) for k, (_, t) in extra.items()]
    fields += [T.StructField("cluster_id", T.IntegerType(), False), T.StructField("n", T.LongType(), False)]
    fields += [T.StructField(n, T.DoubleType(), False) for n in names]
    fields += [T.StructField("passes", T.IntegerType(), False)]
    rows = [
        tuple(v for v, _ in extra.values()) + (cid, fit.n.get(cid, 0), *coords, fit.passes)
        for cid, coords in fit.centers
    ]
    return spark.createDataFrame(rows, T.StructType(fields))


def vector_centers_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """One row per cluster: ``cluster_id, n, centroid ARRAY<DOUBLE>, passes``."""
    schema = T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType(), False),
            T.StructField("n", T.LongType(), False),
            T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
            T.StructField("passes", T.IntegerType(), False),
        ]
    )
    rows = [(cid, fit.n.get(cid, 0), list(coords), fit.passes) for cid, coords in fit.centers]
    return spark.createDataFrame(rows, schema)


def trace_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """One row per pass: ``pass, shift, cost``."""
    schema = "pass INT, shift DOUBLE, cost DOUBLE"
    return spark.createDataFrame([(p, s, c) for p, s, c in fit.trace], schema)


def collect_center_sets(
    sets: DataFrame,
    names: Sequence[str],
    set_col: str = "set_id",
    id_col: str = "cluster_id",
    max_centers: int = MAX_GIVEN_CENTERS,
) -> dict[int, list[Center]]:
    """Given centroid sets as ``{set_id: [(cluster_id, coords), ...]}``.

    Centroid sets are model parameters, so they are collected, but only after
    checking that they fit there.
    """
    total = sets.count()
    if total > max_centers:
        raise ValueError(f"{total} given centres exceed the bound of {max_centers}")
    out: dict[int, list[Center]] = {}
    for r in sets.select(set_col, id_col, *names).collect():
        out.setdefault(int(r[set_col]), []).append((int(r[id_col]), tuple(float(r[n]) for n in names)))
    return {k: _sorted(v) for k, v in sorted(out.items())}


def assign_to_sets(
    points: DataFrame, id_col: str, features: Sequence[str], sets: dict[int, Sequence[Center]]
) -> DataFrame:
    """``set_id, <id>, cluster_id``: each point's nearest centre within every set."""
    base = points.select(id_col, *features)
    indexed = [(int(sid), list(centers)) for sid, centers in sets.items()]
    branches = []
    for frame in label_many(base, features, indexed):
        present = [i for i, _ in indexed if f"_l{i}" in frame.columns]
        rows = ", ".join(f"named_struct('set_id', {i}, 'cluster_id', _l{i})" for i in present)
        branches.append(frame.selectExpr(f"inline(array({rows}))", quote(id_col)).select("set_id", id_col, "cluster_id"))
    return _union_all(branches)


def distances_to_sets(
    points: DataFrame, id_col: str, features: Sequence[str], sets: dict[int, Sequence[Center]]
) -> DataFrame:
    """``set_id, <id>, cluster_id, sq_distance`` for every point and every given centre,
    in one scan: each point yields one row per centre."""
    entries = ", ".join(
        f"named_struct('set_id', {int(sid)}, 'cluster_id', {cid}, 'sq_distance', {sq_distance_sql(features, coords)})"
        for sid, centers in sets.items()
        for cid, coords in _sorted(centers)
    )
    return points.selectExpr(quote(id_col), f"inline(array({entries}))").select("set_id", id_col, "cluster_id", "sq_distance")
