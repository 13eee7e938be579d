"""Unusual combinations, monthly figures, clock times of clusters and shared codes."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.operators import diagnostics, kmeans, profile
from blotter.operators.ingest import incident_date

# Incidents made up for the test; one has an hour that no clock shows.
INCIDENTS = [
    ("2023-05-01", 1, "THEFT", "08:00:00"),
    ("2023-05-01", 1, "THEFT", "09:10:00"),
    ("2024-05-01", 1, "theft", "10:00:00"),
    ("2024-05-01", 1, "ARSON", "8:30:00"),
    ("2024-05-01", 2, "ARSON", "25:00:00"),
]


@pytest.fixture(scope="module")
def incidents(spark):
    df = spark.createDataFrame(INCIDENTS, "month STRING, area INT, category STRING, time_of_day STRING")
    return df.withColumn("month", df.month.cast("date"))


def test_only_days_that_exist_are_dates(spark):
    texts = ["02/29/2024 01:00:00 AM,X", "02/29/2023 01:00:00 AM,X", "2/01/2024 1:00:00 AM,X", "01/01/0000 x", "12/31/2023", None]
    df = spark.createDataFrame([(t,) for t in texts], "line STRING")
    got = [r[0] for r in df.select(incident_date(df.line)).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2023, 12, 31), None]


def test_time_bands(spark):
    times = ["0:05:09", "00:05:30", "23:59:00", "24:00:00", "12:60:00", "12:x:00"]
    df = spark.createDataFrame([(1, t) for t in times], "cluster_id INT, time_of_day STRING")
    got = sorted(tuple(r) for r in profile.time_bands(df, [1, 2]).collect())
    assert got == [(1, 3, 2, "00:05", "23:59", [0, 23]), (2, 0, 0, None, None, [])]


def test_cost_within_clusters(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 4.0), (2, 9.0)], "cluster_id INT, x DOUBLE")
    far = kmeans.with_own_distance(df, ["x"], "cluster_id", [(1, (1.0,)), (2, (7.0,)), (3, (0.0,))])
    got = sorted(tuple(r) for r in profile.within_cluster_cost(far, [1, 2, 3], dist="dist").collect())
    assert got == [(1, 2, 10.0, 5.0), (2, 1, 4.0, 4.0), (3, 0, 0.0, None)]


def test_cost_of_several_models(spark):
    points = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "x DOUBLE")
    fits = kmeans.lloyd(points, ["x"], {1: [(1, (0.0,))], 2: [(1, (0.0,)), (2, (9.0,))]})
    # One centre at 4; two centres at 1 and 10.
    assert kmeans.final_costs(points, ["x"], fits) == {1: 56.0, 2: 2.0}


def test_shared_codes(spark):
    df = spark.createDataFrame([(7, "b"), (7, "a"), (7, "a"), (8, "c"), (8, "c")], "code INT, text STRING")
    assert [tuple(r) for r in diagnostics.code_collisions(df, "code", "text").collect()] == [(7, 2, ["a", "b"], 3)]


def test_unusable_features_are_listed(spark):
    rows = [(1, 1.0, None), (1, 1.0, None), (2, float("nan"), float("-inf")), (3, 1e308, 0.0)]
    df = spark.createDataFrame(rows, "id INT, x DOUBLE, y DOUBLE")
    got = sorted(tuple(r) for r in kmeans.unusable_features(df, "id", ["x", "y"]).collect())
    assert got == [(1, "y", "null"), (2, "x", "nan"), (2, "y", "infinite")]
    with pytest.raises(ValueError, match="null, NaN or infinite"):
        kmeans.fit_kmeans(df, "id", ["x", "y"], k=4)


def test_thousands_of_centres(spark):
    points = spark.range(5000).selectExpr("id", "double(id) x")
    fit = kmeans.fit_kmeans(points, "id", ["x"], init=[(i, (float(i),)) for i in range(4200)], max_iter=1)
    assert fit.n[0] == 1 and fit.n[4199] == 801 and dict(fit.centers)[4199] == (4599.0,)
