"""Named queries over the incident feed.

The streaming queries read the feed table's file as a stream, run until every
available message is processed (``availableNow``), and return the table their sink
wrote. Outputs and checkpoints go to a new folder under the session's checkpoint
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import ingest, kmeans, register
from blotter.operators.features import FEATURES, build_features
from blotter.plans.queries import GIVEN_SET, MAX_ITER, TOL, _center_sets, _fit, _persisted_points
from blotter.plans.workspace import new_run_folder
from blotter.sources.tables import FEED_TABLE, LINES_TABLE, read_table, table_path
from blotter.streaming import feed as stream
from blotter.streaming import follow


def _feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    # The wildcard also lets the stream read a table that is a single file.
    return stream.read_feed(spark, table_path(sf_dir, FEED_TABLE) + "*")


def feed_ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed messages parsed once per offset into an incident table (unparsable ones to
    a quarantine table); the incident table is returned."""
    folder = new_run_folder(spark, "feed-ingest")
    queries = stream.start_ingest(
        _feed_stream(spark, sf_dir), f"{folder}/incidents", f"{folder}/quarantine", f"{folder}/checkpoints"
    )
    stream.await_all(queries)
    return spark.read.parquet(f"{folder}/incidents")


def feed_ingest_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running counts of distinct feed messages read, dropped and kept."""
    folder = new_run_folder(spark, "feed-counts")
    q = stream.start_ingest_counts(_feed_stream(spark, sf_dir), f"{folder}/counts", f"{folder}/checkpoint")
    stream.await_all([q])
    return spark.read.parquet(f"{folder}/counts")


def feed_assignment_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct parsed feed message's nearest centre of the given set."""
    folder = new_run_folder(spark, "feed-labels")
    centers = _center_sets(spark, sf_dir)[GIVEN_SET]
    q = stream.start_assignment(_feed_stream(spark, sf_dir), centers, f"{folder}/labels", f"{folder}/checkpoint")
    stream.await_all([q])
    return spark.read.parquet(f"{folder}/labels")


def feed_cluster_counts_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct parsed feed messages per arrival day and cluster, kept current."""
    folder = new_run_folder(spark, "feed-daily")
    centers = _center_sets(spark, sf_dir)[GIVEN_SET]
    q = stream.start_daily_cluster_counts(_feed_stream(spark, sf_dir), centers, f"{folder}/daily", f"{folder}/checkpoint")
    stream.await_all([q])
    return spark.read.parquet(f"{folder}/daily")


def score_feed_with_fitted_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means on the extract, save the centroids, then label every distinct feed
    message with its nearest saved centroid."""
    folder = new_run_folder(spark, "scored-feed")
    points = _persisted_points(spark, sf_dir)
    try:
        fit = _fit(points)
    finally:
        points.unpersist()
    kmeans.centers_frame(spark, fit, FEATURES).write.mode("errorifexists").parquet(f"{folder}/centroids")
    saved = spark.read.parquet(f"{folder}/centroids")
    centers = kmeans.collect_center_sets(saved.withColumn("set_id", F.lit(0)), FEATURES)[0]
    incidents = ingest.parse_incidents(read_table(spark, sf_dir, FEED_TABLE), id_col="feed_offset")
    labelled = kmeans.with_labels(build_features(incidents), FEATURES, centers)
    return labelled.select("feed_offset", "cluster_id").dropDuplicates(["feed_offset"])


def refresh_clusters_with_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The extract's clusters fitted again with the feed's incidents, starting from the saved
    centroids, and how far each moved."""
    folder = new_run_folder(spark, "refreshed-clusters")
    extract = _persisted_points(spark, sf_dir)
    try:
        kmeans.centers_frame(spark, _fit(extract), FEATURES).write.parquet(f"{folder}/previous")
        saved = spark.read.parquet(f"{folder}/previous").withColumn("set_id", F.lit(0))
        previous = kmeans.collect_center_sets(saved, FEATURES)[0]
        arrived = ingest.parse_incidents(read_table(spark, sf_dir, FEED_TABLE), id_col="feed_offset")
        arrived = build_features(arrived).select("feed_offset", *FEATURES).dropDuplicates(["feed_offset"])
        points = extract.select(*FEATURES, F.lit(0).alias("fed")).unionAll(arrived.select(*FEATURES, F.lit(1).alias("fed"))).persist()
        try:
            fit = kmeans.lloyd(points, FEATURES, {0: previous}, tol=TOL, max_iter=MAX_ITER, integral=True, persist=False)[0]
            labelled = kmeans.with_labels(points, FEATURES, fit.label_centers)
            fed = {r["cluster_id"]: r["n"] for r in labelled.groupBy("cluster_id").agg(F.sum("fed").alias("n")).collect()}
        finally:
            points.unpersist()
    finally:
        extract.unpersist()
    kmeans.centers_frame(spark, fit, FEATURES).write.parquet(f"{folder}/refreshed")
    rows = [
        (old[0], fit.n[old[0]], fed.get(old[0], 0), *new[1], kmeans.center_shift([old], [new]), fit.passes)
        for old, new in zip(previous, fit.centers, strict=True)
    ]
    schema = "cluster_id INT, n BIGINT, n_feed BIGINT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE, moved DOUBLE, passes INT"
    return spark.createDataFrame(rows, schema)


def clusters_follow_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The extract's clusters after each month of the feed, with older incidents fading."""
    folder = new_run_folder(spark, "following-clusters")
    points = _persisted_points(spark, sf_dir)
    try:
        fit = _fit(points)
    finally:
        points.unpersist()
    stream.await_all([follow.start_months(_feed_stream(spark, sf_dir), f"{folder}/incidents", f"{folder}/checkpoint")])
    states = follow.follow_months(spark, f"{folder}/incidents", f"{folder}/states", fit.centers, fit.n)
    return states.select("month", "cluster_id", "n", "weight", *FEATURES)


def incident_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct incidents of the extract and the feed, with how often each has each."""
    folder = new_run_folder(spark, "incident-register")
    register.start_register(read_table(spark, sf_dir, LINES_TABLE), folder)
    register.merge_messages(read_table(spark, sf_dir, FEED_TABLE), folder)
    return register.read_register(spark, folder)


def feed_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival day, distinct feed messages with an incident date, and how many of those
    incidents lie two days or more before the arrival."""
    return ingest.late_arrivals(read_table(spark, sf_dir, FEED_TABLE))
