"""Clusters that follow the feed month by month, with older incidents fading.

A stream adds every message that parses to a table of incidents, once and under the month it
arrived in. ``follow_months`` then goes through the months in order: each halves the weight
that the clusters have, labels its incidents with the nearest centre and takes them in.

What the clusters looked like after each month is stored with the month's number of incidents.
Months are worked out again from the first one that has gained incidents since, so late and
repeated messages, restarts and the order of delivery make no difference.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.features import FEATURES, build_features
from blotter.operators.kmeans import Center, pass_aggregate
from blotter.plans.workspace import path_exists
from blotter.streaming.feed import incidents_once

#: What is left of a cluster's weight after a month.
KEPT = 0.5
STATES = (
    "revision INT, month DATE, messages BIGINT, cluster_id INT, n BIGINT, weight DOUBLE, "
    "time_code DOUBLE, category_code DOUBLE, area_code DOUBLE"
)


def start_months(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append ``feed_offset`` and the codes of every parsed message to a table with a folder for
    each month of arrival."""
    coded = build_features(incidents_once(feed)).withColumn("month", F.trunc(F.to_date("arrived_at"), "month"))
    writer = coded.select("feed_offset", *FEATURES, "month").writeStream.partitionBy("month").format("parquet")
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.option("path", path).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def fade_and_move(
    centers: Sequence[Center], weights: Mapping[int, float], found: Mapping[int, tuple[int, tuple, float]], kept: float = KEPT
) -> tuple[list[Center], dict[int, float]]:
    """Centres and weights after a month: ``found`` has the number and the sums of new members.
    A centre is the mean of what is left of it and its new members; without any it stays."""
    moved, new_weights = [], {}
    for cluster, center in centers:
        n, sums, _ = found.get(cluster, (0, (), 0.0))
        old = weights[cluster] * kept
        new_weights[cluster] = old + n
        moved.append((cluster, tuple((c * old + s) / (old + n) for c, s in zip(center, sums)) if n else center))
    return moved, new_weights


def latest_states(spark: SparkSession, states: str) -> DataFrame:
    """The stored state of the clusters after each month, in its newest revision."""
    stored = spark.read.schema(STATES).parquet(states)
    newest = stored.groupBy("month").agg(F.max("revision").alias("revision"))
    return stored.join(F.broadcast(newest), ["month", "revision"]).drop("revision")


def follow_months(
    spark: SparkSession, incidents: str, states: str, centers: Sequence[Center], weights: Mapping[int, float]
) -> DataFrame:
    """Bring the states up to date with the table of incidents and return them: ``month, messages,
    cluster_id, n, weight`` and the codes of the centre. ``centers`` and ``weights`` hold before
    the first month; the table and the states belong to them. Only k rows a month reach the
    driver."""
    points = spark.read.parquet(incidents)
    sizes = {r["month"]: r["n"] for r in points.groupBy("month").agg(F.count("*").alias("n")).collect()}
    known, revision = {}, 0
    if path_exists(spark, states):
        revision = spark.read.schema(STATES).parquet(states).agg(F.max("revision")).first()[0]
        for r in latest_states(spark, states).collect():
            known.setdefault((r["month"], r["messages"]), {})[r["cluster_id"]] = r
    rows = []
    for month in sorted(sizes):
        before = None if rows else known.get((month, sizes[month]))
        if before:
            centers = [(c, tuple(before[c][f] for f in FEATURES)) for c, _ in centers]
            weights = {c: before[c]["weight"] for c, _ in centers}
            continue
        found = pass_aggregate(points.where(F.col("month") == F.lit(month)), FEATURES, {0: centers}, integral=True)[0]
        centers, weights = fade_and_move(centers, weights, found)
        rows += [(revision + 1, month, sizes[month], c, found.get(c, (0,))[0], weights[c], *center) for c, center in centers]
    if rows:
        spark.createDataFrame(rows, STATES).coalesce(1).write.mode("append").parquet(states)
    return latest_states(spark, states)
