"""Cluster profiles under the three rules, mixes, sizes and tightness."""

from __future__ import annotations

import pytest

from blotter.operators import profile
from blotter.operators.features import build_features

MEMBERS = [
    (1, 1, "08:00:00", "NARCOTICS", 30),
    (2, 1, "08:00:00", "NARCOTICS", 30),
    (3, 1, "20:22:00", "THEFT", 8),
    (4, 1, "22:21:00", "BURGLARY", 25),
    (5, 2, "05:00:01", "BA", 5),
    (6, 2, "01:00:00", "AB", 5),
]


@pytest.fixture(scope="module")
def labelled(spark):
    df = spark.createDataFrame(MEMBERS, "line_id BIGINT, cluster_id INT, time_of_day STRING, category STRING, area INT")
    return build_features(df)


@pytest.fixture(scope="module")
def centroids(spark, labelled):
    return labelled.groupBy("cluster_id").agg(
        {"time_code": "avg", "category_code": "avg", "area_code": "avg"}
    ).withColumnsRenamed({"avg(time_code)": "time_code", "avg(category_code)": "category_code", "avg(area_code)": "area_code"})


def _rows(df):
    return {r["cluster_id"]: (r["category"], r["time_of_day"], r["area"]) for r in df.collect()}


def test_min_code(labelled):
    assert _rows(profile.profile_clusters(labelled, "min_code")) == {
        1: ("THEFT", "20:22:00", 8),
        2: ("BA", "05:00:01", 5),
    }


def test_nearest(labelled, centroids):
    assert _rows(profile.profile_clusters(labelled, "nearest", centroids)) == {
        1: ("BURGLARY", "22:21:00", 25),
        2: ("BA", "05:00:01", 5),
    }


def test_mode(labelled):
    assert _rows(profile.profile_clusters(labelled, "mode")) == {
        1: ("NARCOTICS", "08:00:00", 30),
        2: ("AB", "01:00:00", 5),
    }


def test_unknown_rule(labelled):
    with pytest.raises(ValueError):
        profile.profile_clusters(labelled, "median")


def test_mixes_sum_to_one(labelled):
    for mix in (profile.category_mix(labelled), profile.area_mix(labelled)):
        totals = {}
        for r in mix.collect():
            totals[r["cluster_id"]] = totals.get(r["cluster_id"], 0.0) + r["share"]
        assert all(abs(v - 1.0) < 1e-12 for v in totals.values())


def test_hour_mix(labelled):
    got = {(r["cluster_id"], r["hour"]): r["n"] for r in profile.hour_mix(labelled).collect()}
    assert got == {(1, 8): 2, (1, 20): 1, (1, 22): 1, (2, 5): 1, (2, 1): 1}


def test_sizes_include_empty_clusters(labelled):
    got = {r["cluster_id"]: (r["n"], r["share"]) for r in profile.cluster_sizes(labelled, [1, 2, 3]).collect()}
    assert got == {1: (4, 4 / 6), 2: (2, 2 / 6), 3: (0, 0.0)}


def test_quantiles_pick_member_values(spark):
    rows = [(i, 1, float(i)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "line_id BIGINT, cluster_id INT, dist DOUBLE")
    r = profile.distance_quantiles(df).first()
    assert r["n"] == 1000
    assert abs(r["p50"] - 500) <= 11 and abs(r["p90"] - 900) <= 11


def test_profile_of_a_hot_cluster_is_combined_before_the_shuffle(labelled):
    plan = profile.profile_min_code(labelled)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    assert "partial_min_by" in below and "partial_min" in below


def test_nearest_needs_no_join(labelled, centroids):
    plan = profile.profile_nearest(labelled, centroids)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
