"""Whitening and hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import hard_negatives
from blotter.llm.hard_negatives import mine_negatives, walk_lists
from blotter.llm.whitening import Spectrum, deviations, fit_whitening, rank_one_update, whiten

COLUMNS = "vec_id long, label int, embedding array<double>"
ODD = [(900, 1, None), (901, 1, []), (902, 1, [0.5, None, 0.5]), (903, 1, [float("nan")] * 3), (904, 1, [float("inf"), 0.0, 0.0]), (905, 1, [1.0])]


def scatter(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("kind", ["plain", "repeated", "flat", "uneven"])
def test_rank_one_changes_keep_the_decomposition(kind):
    random = np.random.default_rng(3)
    x = np.floor(random.normal(size=(300, 12)) * 40)
    if kind == "repeated":
        x = np.repeat(np.eye(12) * 7, 25, axis=0)
    elif kind == "flat":
        x[:, 3:] = x[:, :1]
    elif kind == "uneven":
        x[:, 0] *= 1e6
    x = x.astype(np.int64)
    row_by_row = Spectrum.empty(12)
    for row in x:
        row_by_row.add_rows(row[None, :])
    joined = Spectrum.empty(12)
    for part in np.array_split(x, 4):
        joined.join(Spectrum.empty(12).add_rows(part))
    for got in (row_by_row, joined):
        size = np.linalg.eigvalsh(scatter(x)).max()
        assert got.n == 300 and (got.sums == x.sum(axis=0)).all()
        assert np.abs(got.vectors.T @ got.vectors - np.eye(12)).max() < 1e-12
        assert np.abs(got.vectors @ np.diag(got.values) @ got.vectors.T - scatter(x)).max() < 1e-12 * size


def test_a_change_of_nothing_changes_nothing():
    values, vectors = np.array([1.0, 2.0]), np.eye(2)
    assert rank_one_update(values, vectors, np.zeros(2)) == (values, vectors)


def test_whitening(spark):
    random = np.random.default_rng(4)
    points = random.normal(size=(400, 3)) * [1.0, 0.5, 0.1]
    rows = [(i, 1, p.tolist()) for i, p in enumerate(points)]
    copies = [(None, 1, rows[0][2])] + [(1000 + i, None, rows[1][2]) for i in range(300)]
    df = spark.createDataFrame(rows + copies + ODD, COLUMNS).repartition(7).withColumn("x", F.lit("clash"))
    x = np.floor(points * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(scatter(distinct) / n)
    model = fit_whitening(df, components=2)
    assert model.n == n and (model.sums == sums).all() and model.identity_error < 1e-10
    assert model.variances == pytest.approx(variances[:0:-1], rel=1e-12)
    assert model.trace == pytest.approx(variances.sum(), rel=1e-12)
    got = {r.vec_id: r for r in whiten(df, model).collect()}
    assert got.keys() == {*range(400), *range(1000, 1300), None}
    want = (x - sums / n) @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    found = np.array([got[i].whitened for i in range(400)])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-10)
    assert [got[i].deviation for i in range(400)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got[None][1:] == got[0][1:] and got[1299][1:] == got[1][1:]


def test_nothing_to_whiten(spark):
    assert fit_whitening(spark.createDataFrame(ODD[:5], COLUMNS)) is None
    same = spark.createDataFrame([(1, 1, [0.5, 0.5]), (2, 1, [0.5, 0.5])], COLUMNS)
    assert [tuple(r) for r in whiten(same, fit_whitening(same)).collect()] == [(1, 0, []), (2, 0, [])]


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[2**40], [1]])
    assert deviations(x, 2**25, np.array([2**25])) == [None, 0]


def mined(rows, positives=2, negatives=3):
    """What the search has to return, from all scores."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.floor(np.array([r[2] for r in rows]) * 256).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:negatives])}
    return out


def test_hard_negatives(spark, monkeypatch):
    random = np.random.default_rng(5)
    points = random.normal(size=(300, 3))
    points[50:120] = points[50]
    points[130] = 0
    rows = [(i, int(random.integers(3)), p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows + rows[:5] + ODD + [(None, 1, [1.0] * 3), (906, None, [1.0] * 3)], COLUMNS)
    for cell in (10**6, 60):
        monkeypatch.setattr(hard_negatives, "CELL_VALUES", cell)
        monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", cell // 2)
        got = mine_negatives(df, F.col("vec_id") % 10 == 0, positives=2, negatives=3, clusters=4)
        assert {tuple(r) for r in got.collect()} == mined(rows)
    assert mine_negatives(df, F.lit(False)).count() == 0
    assert mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_walks_end_before_the_list_does():
    random = np.random.default_rng(6)
    members = random.normal(size=(5, 4)) * 3 + 200
    candidates = np.concatenate([members + 1, random.normal(size=(20_000, 4)) * 30])
    wanted = [[hard_negatives.Wanted(0, 0, -(10**9), 10**9, 3)] for _ in members]
    scored = walk_lists(members, wanted, candidates, lambda member, rows: (rows, np.ones(len(rows), bool)))
    for member, (want,) in zip(members, wanted):
        assert sorted(want.ids) == sorted(np.argsort(-(candidates @ member).astype(int), kind="stable")[:3])
    assert scored < 0.2 * members.shape[0] * len(candidates)
