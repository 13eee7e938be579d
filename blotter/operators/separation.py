"""How clearly clusters stand apart: the silhouette, without comparing pairs of points.

The mean squared distance from a point to all members of a cluster is its squared distance to
their mean plus their own mean squared distance to it. So one pass gives a number per cluster,
and a second one every point's silhouette.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import sq_distance_sql, sql_double
from blotter.operators.kmeans import Center, with_own_distance


def silhouettes(labelled: DataFrame, features: Sequence[str], means: Sequence[Center], label: str = "cluster_id") -> DataFrame:
    """``cluster_id, n, silhouette, overall`` for labelled points, whose clusters have these
    ``means``; squared Euclidean distance.

    A point alone in its cluster, or without another cluster to compare with, counts as 0; so
    does one at distance 0 from both. ``overall`` is the mean over all points."""
    spread = with_own_distance(labelled, features, label, means, "_d").groupBy(label).agg(F.count("*").alias("n"), F.avg("_d").alias("v"))
    inner = {r[label]: (r["n"], r["v"]) for r in spread.collect()}
    used = [(cluster, center) for cluster, center in means if cluster in inner]
    far = [f"{sq_distance_sql(features, center)} + {sql_double(inner[c][1])} AS _far{c}" for c, center in used]
    own = " ".join(f"WHEN {c} THEN _far{c} * {sql_double(inner[c][0] / max(inner[c][0] - 1, 1))}" for c, _ in used)
    others = ", ".join(f"CASE WHEN {label} <> {c} THEN _far{c} END" for c, _ in used)
    alone = ", ".join(str(c) for c, _ in used if inner[c][0] == 1) or "NULL"
    value = f"CASE WHEN {label} IN ({alone}) OR greatest(_a, _b) = 0 THEN 0D ELSE coalesce((_b - _a) / greatest(_a, _b), 0D) END"
    sums = {}
    if used:
        apart = labelled.selectExpr(label, *far).selectExpr(label, f"CASE {label} {own} END AS _a", f"least({others}, NULL) AS _b")
        scored = apart.selectExpr(label, f"CASE WHEN _b IS NULL THEN 0D ELSE {value} END AS s")
        sums = {r[label]: r["s"] for r in scored.groupBy(label).agg(F.sum("s").alias("s")).collect()}
    total = sum(n for n, _ in inner.values())
    overall = sum(sums.values()) / total if total else None
    rows = [(c, inner[c][0], sums[c] / inner[c][0], overall) if c in inner else (c, 0, None, overall) for c, _ in means]
    return labelled.sparkSession.createDataFrame(rows, "cluster_id INT, n BIGINT, silhouette DOUBLE, overall DOUBLE")
