"""Repeats, rises, daily summaries, silhouettes and clusters that follow the feed."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from blotter.operators import summaries
from blotter.operators.features import build_features
from blotter.operators.separation import silhouettes
from blotter.streaming import feed as stream
from blotter.streaming import follow

DAY = dt.date(2024, 3, 1)


def monthly(spark, areas):
    """Counts per month from March on; months without incidents have no row."""
    rows = [(dt.date(2024 + (m + 2) // 12, (m + 2) % 12 + 1, 1), a, n) for a, counts in areas.items() for m, n in enumerate(counts) if n]
    return spark.createDataFrame(rows, "month DATE, area INT, n LONG")


def test_summaries_of_days_keep_their_bound(spark):
    r = random.Random(3)
    # Half of the values are frequent ones, the others nearly all differ.
    values = [str(int(r.expovariate(0.2))) if r.random() < 0.5 else f"rare{r.random()}" for _ in range(40_000)]
    rows = [(DAY + dt.timedelta(i % 31), v, "t", 5) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "day DATE, category STRING, time_of_day STRING, area INT")
    got = summaries.frequent_values(summaries.summarise_days(df)).collect()
    assert {(x.feature, x.value, x.n_estimate, x.n_month) for x in got if x.feature != "category"} == {("time_of_day", "t", 40_000, 40_000), ("area", "5", 40_000, 40_000)}
    found = {x.value: x.n_estimate for x in got if x.feature == "category"}
    true = {v: values.count(v) for v in set(values) if not v.startswith("rare")}
    assert {v for v, n in true.items() if n >= 800} <= found.keys() <= {v for v, n in true.items() if n >= 400}
    assert all(abs(n - true[v]) <= 200 for v, n in found.items())


def silhouette(points, labels):
    """The definition, over all pairs."""
    out = []
    for i, x in enumerate(points):
        far = ((points - x) ** 2).sum(axis=1)
        own = [far[j] for j in range(len(points)) if labels[j] == labels[i] and j != i]
        others = [far[labels == k].mean() for k in set(labels) - {labels[i]}]
        a, b = np.mean(own) if own else 0, min(others, default=0)
        out.append((b - a) / max(a, b) if own and others and max(a, b) > 0 else 0)
    return np.array(out)


@pytest.mark.parametrize("labels", [[1] * 8 + [2] * 6 + [4], [1] * 15, [1] * 3 + [2] * 12])
def test_silhouettes(spark, labels):
    random_, labels = np.random.default_rng(2), np.array(labels)
    points = np.round(random_.normal(size=(15, 2)) * 50) + labels[:, None] * 60 + 1e9
    points[:4] = points[0]
    df = spark.createDataFrame([(int(k), *map(float, p)) for k, p in zip(labels, points)], "cluster_id INT, x DOUBLE, y DOUBLE")
    means = [(k, tuple(points[labels == k].mean(axis=0)) if (labels == k).any() else (0.0, 0.0)) for k in range(1, 5)]
    want = silhouette(points, labels)
    for r in silhouettes(df, ["x", "y"], means).collect():
        own = labels == r.cluster_id
        assert r.n == own.sum() and r.overall == pytest.approx(want.mean())
        assert r.silhouette == (pytest.approx(want[own].mean()) if own.any() else None)


def test_clusters_follow_and_fade(spark, scratch):
    """Messages made up for the test: areas 10 and 30 near one centre, 70 near the other."""
    incident = spark.createDataFrame([("12:00:00", "THEFT", 0)], "time_of_day STRING, category STRING, area INT")
    codes = build_features(incident).first()[3:5]
    start, weights = [(1, (*codes, 0.0)), (2, (*codes, 100.0))], {1: 8, 2: 4}
    message = lambda offset, month, area: (offset, dt.datetime(2024, month, 3), f"01/02/2024 12:00:00 PM,THEFT,x,{area}")
    land = lambda name, rows: spark.createDataFrame(rows, stream.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{name}")

    def states():
        feed = stream.read_feed(spark, f"{scratch}/feed/*")
        stream.await_all([follow.start_months(feed, f"{scratch}/months", f"{scratch}/checkpoint")])
        got = follow.follow_months(spark, f"{scratch}/months", f"{scratch}/states", start, weights)
        return {(r.month.month, r.cluster_id): (r.n, r.weight, r.area_code) for r in got.collect()}

    one = [message(1, 1, 10), message(1, 1, 10), message(2, 1, 30)]
    land("a", [*one, message(3, 3, 70)])
    # January takes two messages to weight 8 / 2: (0 * 4 + 40) / 6.
    want = {(1, 1): (2, 6.0, 40 / 6), (1, 2): (0, 2.0, 100.0), (3, 1): (0, 3.0, 40 / 6), (3, 2): (1, 2.0, 85.0)}
    assert states() == want
    land("b", one)
    assert states() == want
    assert spark.read.parquet(f"{scratch}/states").agg({"revision": "max"}).first()[0] == 1
    # A late message for January changes March as well.
    land("c", [message(4, 1, 20)])
    late = states()
    assert late[1, 1] == (3, 7.0, 60 / 7) and late[3, 1] == (0, 3.5, 60 / 7) and late[3, 2] == want[3, 2]


