"""K-means: the golden update, one step against convergence, ties, empty clusters,
exact sums and the laws every fit must satisfy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import clustering
from pyspark.sql import functions as F

from blotter.operators import bounded_kmeans, kmeans
from blotter.plans import queries

# Feature sums and counts of ten clusters from a logged run of the one-step job, with
# the centroids it printed for them.
GOLDEN = [
    (4, 182982272898, 140757, 7139, 198, (9.241528934242424e8, 710.8939393939394, 36.05555555555556)),
    (1, 244348657976, 176452, 9566, 240, (1.0181194082333333e9, 735.2166666666667, 39.858333333333334)),
    (6, -112900290710, 99591, 4741, 122, (-9.254122189344262e8, 816.3196721311475, 38.86065573770492)),
    (3, 15739470592, 73226, 4057, 106, (1.484855716226415e8, 690.811320754717, 38.27358490566038)),
    (7, -183905330224, 72176, 3284, 92, (-1.9989709806956522e9, 784.5217391304348, 35.69565217391305)),
    (9, -45692525967, 225642, 11491, 308, (-1.483523570357143e8, 732.6038961038961, 37.30844155844156)),
    (8, 74940864825, 63184, 3052, 81, (9.25195862037037e8, 780.0493827160494, 37.67901234567901)),
    (10, 477505027592, 185963, 8705, 239, (1.9979289857405858e9, 778.0878661087866, 36.42259414225941)),
    (5, -354399188110, 212395, 11060, 290, (-1.2220661658965516e9, 732.3965517241379, 38.13793103448276)),
    (2, 532047383327, 192915, 10406, 266, (2.0001781328082707e9, 725.2443609022556, 39.1203007518797)),
]


def test_golden_centroid_update():
    centers = [(cid, (0.0, 0.0, 0.0)) for cid, *_ in GOLDEN]
    stats = {cid: (n, (st, sc, sa), 0.0) for cid, st, sc, sa, n, _ in GOLDEN}
    got = dict(kmeans.updated_centers(centers, stats))
    for cid, *_, expected in GOLDEN:
        assert got[cid] == expected


def _points(spark, xs, axis=0):
    rows = []
    for i, x in enumerate(xs, start=1):
        v = [0.0, 0.0, 0.0]
        v[axis] = float(x)
        rows.append((i, *v))
    return spark.createDataFrame(rows, "row_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE")


XS = [0, 2, 3, 10, 11, 1]


@pytest.mark.parametrize("axis", [0, 1, 2])
def test_one_step_against_convergence(spark, axis):
    pts = _points(spark, XS, axis)
    seed = [(1, tuple(0.0 if j != axis else 0.0 for j in range(3))), (2, tuple(0.0 if j != axis else 2.0 for j in range(3)))]
    one = kmeans.fit_kmeans(pts, "row_id", ["x", "y", "z"], init=seed, max_iter=1)
    assert [c[axis] for _, c in one.centers] == [0.5, 6.5]
    assert one.trace[0][1] == 20.5
    labels = {r["row_id"]: r["cluster_id"] for r in kmeans.with_labels(pts, ["x", "y", "z"], one.label_centers).collect()}
    assert [labels[i] for i in range(1, 7)] == [1, 2, 2, 2, 2, 1]
    full = kmeans.fit_kmeans(pts, "row_id", ["x", "y", "z"], init=seed, max_iter=20, tol=0.1)
    assert [s for _, s, _ in full.trace] == [20.5, 17.0, 0.0]
    assert full.passes == 3
    assert [c[axis] for _, c in full.centers] == [1.5, 10.5]
    costs = [c for _, _, c in full.trace]
    assert costs == sorted(costs, reverse=True)


def test_empty_cluster_keeps_its_centre(spark):
    pts = _points(spark, XS)
    seed = [(1, (0.0, 0.0, 0.0)), (2, (0.0, 0.0, 0.0))]
    fit = kmeans.fit_kmeans(pts, "row_id", ["x", "y", "z"], init=seed, max_iter=1)
    assert fit.n == {1: 6, 2: 0}
    assert dict(fit.centers) == {1: (4.5, 0.0, 0.0), 2: (0.0, 0.0, 0.0)}


def test_too_few_points_is_an_error(spark):
    with pytest.raises(ValueError, match="at least k=7"):
        kmeans.sample_seeds(_points(spark, XS), "row_id", ["x", "y", "z"], k=7)


def test_seed_order_is_md5_of_seed_and_id(spark):
    import hashlib

    pts = _points(spark, range(40))
    seeds = kmeans.sample_seeds(pts, "row_id", ["x", "y", "z"], k=5, seed=1000)
    expected = sorted(range(1, 41), key=lambda i: (hashlib.md5(f"1000:{i}".encode()).hexdigest(), i))[:5]
    assert [s[1] for s in seeds] == expected
    assert [s[0] for s in seeds] == [1, 2, 3, 4, 5]


def _brute_force(x: np.ndarray, centers: np.ndarray, tol: float, max_iter: int, integral: bool):
    """Plain NumPy Lloyd passes with the same rules, for comparison."""
    trace = []
    for p in range(1, max_iter + 1):
        d = np.zeros((len(x), len(centers)))
        for j in range(len(centers)):
            acc = None
            for i in range(x.shape[1]):
                t = (x[:, i] - centers[j, i]) * (x[:, i] - centers[j, i])
                acc = t if acc is None else acc + t
            d[:, j] = acc
        labels = np.argmin(d, axis=1)  # first minimum: lowest id wins ties
        new = centers.copy()
        for j in range(len(centers)):
            m = labels == j
            if m.any():
                if integral:
                    new[j] = [int(v) / int(m.sum()) for v in x[m].astype(np.int64).sum(axis=0)]
                else:
                    new[j] = x[m].sum(axis=0) / m.sum()
        shift = 0.0
        for j in range(len(centers)):
            dj = None
            for i in range(x.shape[1]):
                t = (centers[j, i] - new[j, i]) * (centers[j, i] - new[j, i])
                dj = t if dj is None else dj + t
            shift += dj
        trace.append(shift)
        label_centers, centers = centers, new
        if shift <= tol:
            break
    return centers, labels, trace


def test_matches_brute_force_on_integer_points(spark):
    rng = np.random.default_rng(7)
    # Integer-valued points made up for the test, with some exact repeats.
    x = np.concatenate([rng.integers(-2_000_000_000, 2_000_000_000, size=(300, 1)), rng.integers(100, 1000, size=(300, 1)), rng.integers(1, 78, size=(300, 1))], axis=1).astype(float)
    x[50:60] = x[40:50]
    rows = [(i + 1, *map(float, x[i])) for i in range(len(x))]
    pts = spark.createDataFrame(rows, "row_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE").repartition(5)
    seeds = kmeans.sample_seeds(pts, "row_id", ["x", "y", "z"], k=6)
    init = np.array([c for _, _, c in seeds])
    fit = kmeans.fit_kmeans(pts, "row_id", ["x", "y", "z"], init=kmeans.seeds_as_centers(seeds), integral=True)
    centers, labels, trace = _brute_force(x, init, 0.1, 20, True)
    assert [c for _, c in fit.centers] == [tuple(r) for r in centers]
    assert [s for _, s, _ in fit.trace] == trace
    got = {r["row_id"]: r["cluster_id"] for r in kmeans.with_labels(pts, ["x", "y", "z"], fit.label_centers).collect()}
    assert [got[i + 1] for i in range(len(x))] == [int(v) + 1 for v in labels]


def test_partitioning_does_not_change_the_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(rng.integers(-10**9, 10**9, size=(400, 3)))]
    df = spark.createDataFrame(rows, "row_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE")
    fits = [
        kmeans.fit_kmeans(df.repartition(n), "row_id", ["x", "y", "z"], k=5, integral=True) for n in (1, 3, 8)
    ]
    assert fits[0].centers == fits[1].centers == fits[2].centers
    assert fits[0].n == fits[1].n == fits[2].n


def test_several_models_share_passes_and_match_single_fits(spark):
    pts = _points(spark, XS)
    models = {"a": [(1, (0.0, 0, 0)), (2, (2.0, 0, 0))], "b": [(1, (10.0, 0, 0)), (2, (11.0, 0, 0)), (3, (3.0, 0, 0))]}
    together = kmeans.lloyd(pts, ["x", "y", "z"], models)
    for key, init in models.items():
        alone = kmeans.fit_kmeans(pts, "row_id", ["x", "y", "z"], init=init)
        assert together[key].centers == alone.centers
        assert together[key].passes == alone.passes


def test_array_path_equals_inline_path(spark):
    rng = np.random.default_rng(11)
    names = [f"e{i}" for i in range(70)]
    rows = [(i, *map(float, rng.normal(size=70))) for i in range(120)]
    pts = spark.createDataFrame(rows, ", ".join(["row_id BIGINT"] + [f"{n} DOUBLE" for n in names]))
    centers = [(j + 1, tuple(map(float, rng.normal(size=70)))) for j in range(4)]
    arr = {r["row_id"]: (r["cluster_id"], r["d"]) for r in kmeans.with_nearest(pts, names, centers, "cluster_id", "d").collect()}
    x = np.array([r[1:] for r in rows])
    for i, row in enumerate(rows):
        ds = []
        for _, c in centers:
            acc = 0.0
            for a, b in zip(x[i], c):
                acc = acc + (a - b) * (a - b)
            ds.append(acc)
        assert arr[row[0]] == (int(np.argmin(ds)) + 1, ds[int(np.argmin(ds))])


def test_ties_go_to_the_lowest_cluster_id(spark):
    pts = _points(spark, [5])
    centers = [(3, (4.0, 0, 0)), (1, (6.0, 0, 0)), (2, (6.0, 0, 0))]
    got = kmeans.with_labels(pts, ["x", "y", "z"], centers).first()["cluster_id"]
    assert got == 1


def test_exact_sums_survive_large_magnitudes(spark):
    big = 2_147_483_646.0
    rows = [(i, big if i % 2 else -big, 0.0, 1.0) for i in range(1, 2001)]
    pts = spark.createDataFrame(rows, "row_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE").repartition(7)
    stats = kmeans.pass_aggregate(pts, ["x", "y", "z"], {0: [(1, (0.0, 0.0, 0.0))]}, integral=True)
    n, sums, _ = stats[0][1]
    assert n == 2000 and sums == (0, 0, 2000)


def test_assignment_needs_no_shuffle(spark):
    pts = _points(spark, XS)
    plan = kmeans.with_labels(pts, ["x", "y", "z"], [(1, (0.0, 0, 0)), (2, (5.0, 0, 0))])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_standardised_fit_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    # Points made up for the test: one axis spans billions, the others hundreds.
    x = np.column_stack([rng.integers(-2_000_000_000, 2_000_000_000, 200), rng.integers(300, 900, 200), rng.integers(1, 78, 200)]).astype(float)
    rows = [(i + 1, *map(float, x[i])) for i in range(len(x))]
    pts = spark.createDataFrame(rows, "row_id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE")
    scaled, means, stds = kmeans.standardize(pts, ["x", "y", "z"])
    assert np.allclose(means, x.mean(axis=0)) and np.allclose(stds, x.std(axis=0))
    names = ["z_x", "z_y", "z_z"]
    fit = kmeans.fit_kmeans(scaled, "row_id", names, k=4, tol=1e-9)
    got = {r["row_id"]: [r[n] for n in names] for r in scaled.collect()}
    z = np.array([got[i + 1] for i in range(len(x))])
    init = np.array([c for _, c in kmeans.seeds_as_centers(kmeans.sample_seeds(scaled, "row_id", names, k=4))])
    centers, _, trace = _brute_force(z, init, 1e-9, 20, False)
    assert np.allclose([c for _, c in fit.centers], centers, rtol=1e-9, atol=1e-9)
    back = kmeans.unscale_centers(fit.centers, means, stds)
    assert np.allclose([c for _, c in back], centers * np.array(stds) + np.array(means))


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf"), float("-inf")])
@pytest.mark.parametrize("k", [2, 100])
def test_unusable_features_are_refused(spark, bad, k):
    df = spark.createDataFrame([(i, float(i)) for i in range(120)] + [(999, bad)], "id long, x double")
    centers = [(i + 1, (float(i),)) for i in range(k)]
    with pytest.raises(Exception, match="null, NaN or infinite"):
        kmeans.fit_kmeans(df, "id", ["x"], init=centers)


@pytest.mark.parametrize("renew_share", [0, 0.1, 1])
def test_bounds_change_no_result(spark, monkeypatch, renew_share):
    monkeypatch.setattr(bounded_kmeans, "RENEW_SHARE", renew_share)
    r = np.random.default_rng(7)
    # Groups, many ties on a grid, and repeated rows.
    places = np.concatenate([r.normal(size=(1500, 2)) * 40 + r.integers(0, 12, (1500, 1)) * 1000, np.tile([[5, 5], [7, 5]], (50, 1))]).round()
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(places)], "row_id BIGINT, x DOUBLE, y DOUBLE")
    seeds = [(40 - i, tuple(map(float, places[i]))) for i in range(30)] + [(90, (6.0, 5.0)), (91, (1e7, 0.0))]
    want = kmeans.lloyd(points, ["x", "y"], {0: seeds}, tol=0, max_iter=30, integral=True)[0]
    got, distances = bounded_kmeans.fit_many_centers(points, ["x", "y"], seeds, tol=0, max_iter=30, integral=True)
    assert (got.centers, got.label_centers, got.n, got.sums, got.passes) == (want.centers, want.label_centers, want.n, want.sums, want.passes)
    assert [t[:2] for t in got.trace] == [t[:2] for t in want.trace]
    # Bounds that are never written anew save less.
    assert distances < len(places) * len(seeds) * got.passes * (0.5 if renew_share < 1 else 1)


def test_bounds_with_one_center_no_points_or_bad_ones(spark):
    points = spark.createDataFrame([(1.0,), (4.0,)], "`a.b` DOUBLE")
    fit, distances = bounded_kmeans.fit_many_centers(points, ["a.b"], [(1, (0.0,))])
    assert (fit.centers, fit.n, fit.passes, distances) == ([(1, (2.5,))], {1: 2}, 2, 2)
    fit, distances = bounded_kmeans.fit_many_centers(points.limit(0), ["a.b"], [(1, (0.0,)), (2, (1.0,))])
    assert (fit.centers, fit.n, distances) == ([(1, (0.0,)), (2, (1.0,))], {1: 0, 2: 0}, 0)
    with pytest.raises(Exception, match="null, NaN or infinite"):
        bounded_kmeans.fit_many_centers(points.selectExpr("nullif(`a.b`, 4) AS x"), ["x"], [(1, (0.0,))])


def test_library_kmeans_gets_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    """Points for Spark ML are dealt out by number, even if one file holds them all."""
    # Lines made up for the test.
    clock = "lpad(id % 12 + 1, 2, '0'), ':', lpad(id % 60, 2, '0'), ':00 AM'"
    lines = spark.range(0, 2_000, 1, 1).selectExpr("id AS line_id", f"concat('01/02/2024 ', {clock}, ',THEFT,STREET,', id % 77) AS line")
    lines.write.parquet(f"{scratch}/incident_lines.parquet")
    seen, fit = [], clustering.KMeans.fit

    def watched(self, points):
        seen.extend(r["count"] for r in points.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, points)

    monkeypatch.setattr(clustering.KMeans, "fit", watched)
    monkeypatch.setattr(queries, "ML_POINTS_PER_TASK", 300, raising=False)
    monkeypatch.setattr(queries, "MAX_ITER", 2)
    found = queries.kmeans_parallel_init(spark, scratch).collect()
    assert sum(seen) == sum(r.n for r in found) == 2_000
    assert max(seen) <= 300
    # Sums of fractions may differ in their last digits.
    again = queries.kmeans_parallel_init(spark, scratch).collect()
    assert [tuple(r) for r in again] == [pytest.approx(tuple(r), rel=1e-9) for r in found]
