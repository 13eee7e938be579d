"""Named queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. They are thin compositions
of the operators; the work itself runs on Spark.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import diagnostics, ingest, kmeans, profile, summaries
from blotter.operators.bounded_kmeans import fit_many_centers
from blotter.operators.features import FEATURES, build_features
from blotter.plans.job import run_incident_job
from blotter.operators.separation import silhouettes
from blotter.plans.workspace import new_run_folder, stored
from blotter.sources import sinks, versions
from blotter.sources.events import render_event_lines as render_events
from blotter.sources.tables import (
    CENTROID_SETS_TABLE,
    EMBEDDINGS_TABLE,
    EVENTS_TABLE,
    FEATURE_POINTS_TABLE,
    LINES_TABLE,
    read_table,
)

K = 10
# Clusters where small groups of incidents are to be told apart.
MANY_K = 100
SEED = 1000
TOL = 0.1
MAX_ITER = 20
# Centroid set used to seed the reproducible job and to label the feed.
GIVEN_SET = 1
# Cluster shown by the member-selection query.
SELECTED_CLUSTER = 1
# Range of k tried when choosing the number of clusters.
K_RANGE = range(2, 13)
EMBEDDING_DIM = 64
# Convergence bound for k-means on standardised codes, in squared standard deviations.
SCALED_TOL = 1e-4
# Incidents in one task of Spark ML's k-means, which holds about 200 bytes for each.
ML_POINTS_PER_TASK = 250_000

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- shared inputs


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, LINES_TABLE)


def _incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.parse_incidents(_lines(spark, sf_dir))


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_features(_incidents(spark, sf_dir))


def _persisted_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incidents with codes, cached for a job that unpersists them before returning. These narrow
    rows are dealt out evenly first, as an input file may have been one task's work."""
    return _points(spark, sf_dir).repartition("line_id").persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _center_sets(spark: SparkSession, sf_dir: str) -> dict[int, list[kmeans.Center]]:
    return kmeans.collect_center_sets(read_table(spark, sf_dir, CENTROID_SETS_TABLE), FEATURES)


def _fit(points: DataFrame, max_iter: int = MAX_ITER, k: int = K) -> kmeans.KMeansFit:
    return kmeans.fit_kmeans(points, "line_id", list(FEATURES), k=k, seed=SEED, tol=TOL, max_iter=max_iter, integral=True)


def _fitted_labels(spark: SparkSession, sf_dir: str, max_iter: int = MAX_ITER):
    """Incidents with codes, the fit, and the incidents with their last-pass label.

    The fit persists its own narrow projection and releases it; the labelled result
    is evaluated lazily from the source, so nothing stays cached after the query."""
    points = _points(spark, sf_dir)
    fit = _fit(points, max_iter)
    return points, fit, kmeans.with_labels(points, FEATURES, fit.label_centers)


def _per_cluster(spark: SparkSession, sf_dir: str, build) -> DataFrame:
    """A result of at most one row per cluster, computed while the incidents are
    persisted once for the fit and the result, then collected and released."""
    points = _persisted_points(spark, sf_dir)
    try:
        fit = _fit(points)
        result = build(kmeans.with_labels(points, FEATURES, fit.label_centers), fit)
        rows, schema = result.collect(), result.schema
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- ingest


def drop_incomplete_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines with exactly four fields, split into their field texts."""
    return ingest.drop_incomplete(_lines(spark, sf_dir))


def parse_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed incidents; incomplete and malformed lines dropped."""
    return _incidents(spark, sf_dir)


def parse_incidents_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed incidents written to a new table in abort mode: the first malformed line
    fails the write (nothing is committed) and raises with its line id."""
    out = new_run_folder(spark, "incidents-strict")
    strict = ingest.parse_incidents(_lines(spark, sf_dir), on_malformed="error")
    strict.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dropped lines, quarantined to their own table with the reason, then read back."""
    out = new_run_folder(spark, "quarantine")
    ingest.malformed_lines(_lines(spark, sf_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def ingest_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines read, dropped and kept, in one aggregate."""
    return ingest.ingest_counts(ingest.with_parse(_lines(spark, sf_dir).select("line")))


def ingest_counts_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines read, incomplete, malformed and kept per extract file."""
    return ingest.ingest_counts_by(ingest.with_parse(_lines(spark, sf_dir).select("source_file", "line")))


def store_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the extract into a stored incident table, with the ingest counts taken while it is
    written, next to the number of incidents that the table holds."""
    path = new_run_folder(spark, "incidents")
    counts = sinks.write_incidents(_lines(spark, sf_dir), path)
    held = spark.read.parquet(path).agg(F.count("*").alias("records_stored"))
    return held.select(*(F.lit(n).cast("bigint").alias(c) for c, n in counts.items()), "records_stored")


def normalize_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """12-hour clock text and its 24-hour clock text for every incident."""
    lines = _lines(spark, sf_dir).withColumn("clock_12", ingest.clock_12_text(F.col("line")))
    incidents = ingest.parse_incidents(lines, keep=("clock_12",))
    return incidents.select("line_id", "clock_12", "time_of_day")


def _dated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incidents whose date exists, with that date as ``day``."""
    lines = _lines(spark, sf_dir).withColumn("day", ingest.incident_date(F.col("line")))
    return ingest.parse_incidents(lines, keep=("day",)).where("day is not null")


def frequent_values_from_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frequent values of every month, from stored summaries of its days."""
    return summaries.frequent_values(stored(summaries.summarise_days(_dated(spark, sf_dir)), "day-summaries"))


def render_event_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The events table rendered as incident lines."""
    return render_events(read_table(spark, sf_dir, EVENTS_TABLE))


# ---------------------------------------------------------------- features and codes


def hash_encode_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every incident's clock text with its shift-xor time code."""
    return _points(spark, sf_dir).select("line_id", "time_of_day", "time_code")


def byte_sum_encode_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every incident's category with its signed byte-sum code."""
    return _points(spark, sf_dir).select("line_id", "category", "category_code")


def build_features_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every incident's unscaled point: time code, category code and area."""
    return _points(spark, sf_dir).select("line_id", *FEATURES)


def time_code_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time codes shared by two or more distinct clock texts."""
    return diagnostics.code_collisions(_points(spark, sf_dir), "time_code", "time_of_day")


def category_code_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category codes shared by two or more distinct category texts."""
    return diagnostics.code_collisions(_points(spark, sf_dir), "category_code", "category")


def approx_distinct_clock_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketch estimates of the distinct clock texts and distinct time codes."""
    return diagnostics.approx_distinct_times(_points(spark, sf_dir))


# ---------------------------------------------------------------- given centroid sets


def sample_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The k seed incidents in draw order with their codes."""
    seeds = kmeans.sample_seeds(_points(spark, sf_dir), "line_id", list(FEATURES), K, SEED)
    rows = [(cid, int(lid), *coords) for cid, lid, coords in seeds]
    schema = "cluster_id INT, line_id BIGINT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE"
    return spark.createDataFrame(rows, schema)


def centroid_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Squared distance from every incident to every centre of every given set."""
    return kmeans.distances_to_sets(_points(spark, sf_dir), "line_id", list(FEATURES), _center_sets(spark, sf_dir))


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every incident's nearest centre within each given set."""
    return kmeans.assign_to_sets(_points(spark, sf_dir), "line_id", list(FEATURES), _center_sets(spark, sf_dir))


def _one_pass_over_sets(spark: SparkSession, sf_dir: str):
    sets = _center_sets(spark, sf_dir)
    points = _incidents(spark, sf_dir).repartition("line_id")
    stats = kmeans.pass_aggregate(build_features(points), list(FEATURES), sets, integral=True)
    return sets, stats


def cluster_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact feature sums and member counts per given set and cluster, empty ones as 0."""
    sets, stats = _one_pass_over_sets(spark, sf_dir)
    rows = []
    for sid, centers in sets.items():
        for cid, _ in centers:
            n, sums, _ = stats[sid].get(cid, (0, (0, 0, 0), 0.0))
            rows.append((sid, cid, *[int(s) for s in sums], n))
    schema = "set_id INT, cluster_id INT, sum_time BIGINT, sum_category BIGINT, sum_area BIGINT, n BIGINT"
    return spark.createDataFrame(rows, schema)


def update_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each given centre moved once to the mean of its nearest incidents."""
    sets, stats = _one_pass_over_sets(spark, sf_dir)
    rows = []
    for sid, centers in sets.items():
        for cid, coords in kmeans.updated_centers(centers, stats[sid]):
            rows.append((sid, cid, stats[sid].get(cid, (0,))[0], *coords))
    schema = "set_id INT, cluster_id INT, n BIGINT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE"
    return spark.createDataFrame(rows, schema)


def centroid_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total squared movement of each given set under one update."""
    sets, stats = _one_pass_over_sets(spark, sf_dir)
    rows = [(sid, kmeans.center_shift(c, kmeans.updated_centers(c, stats[sid]))) for sid, c in sets.items()]
    return spark.createDataFrame(rows, "set_id INT, shift DOUBLE")


def fit_kmeans_from_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means to convergence from every given set, all sets sharing each scan."""
    sets = _center_sets(spark, sf_dir)
    fits = kmeans.lloyd(_points(spark, sf_dir), list(FEATURES), sets, tol=TOL, max_iter=MAX_ITER, integral=True)
    frames = [
        kmeans.centers_frame(spark, fits[sid], FEATURES, extra={"set_id": (sid, T.IntegerType())}) for sid in sets
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fewer_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means with 100 clusters from the reproducible seeds, with the number of distances that
    it took and that it would take without bounds."""
    points = _persisted_points(spark, sf_dir)
    try:
        seeds = kmeans.seeds_as_centers(kmeans.sample_seeds(points, "line_id", list(FEATURES), MANY_K, SEED))
        fit, distances = fit_many_centers(points, FEATURES, seeds, tol=TOL, max_iter=MAX_ITER, integral=True)
    finally:
        points.unpersist()
    without = sum(fit.n.values()) * len(seeds) * fit.passes
    counts = {"distances": F.lit(distances).cast("bigint"), "distances_without_bounds": F.lit(without).cast("bigint")}
    return kmeans.centers_frame(spark, fit, FEATURES).withColumns(counts)


# ---------------------------------------------------------------- k-means on the incidents


def fit_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means (k = 10) to convergence from the reproducible seeds."""
    return kmeans.centers_frame(spark, _fit(_points(spark, sf_dir)), FEATURES)


def fit_kmeans_one_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One labelling pass against the seeds and the resulting means."""
    return kmeans.centers_frame(spark, _fit(_points(spark, sf_dir), max_iter=1), FEATURES)


def kmeans_iteration_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift and cost of every pass of the converged fit."""
    return kmeans.trace_frame(spark, _fit(_points(spark, sf_dir)))


def relabel_to_final_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every incident labelled with its nearest final centroid."""
    points = _points(spark, sf_dir)
    fit = _fit(points)
    return kmeans.with_labels(points, FEATURES, fit.centers).select("line_id", "cluster_id")


def cost_by_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converged cost for every k in 2..12; all k share each scan, seeded by the first k
    incidents of the same draw order."""
    points = _persisted_points(spark, sf_dir)
    try:
        seeds = kmeans.sample_seeds(points, "line_id", list(FEATURES), max(K_RANGE), SEED)
        models = {k: kmeans.seeds_as_centers(seeds[:k]) for k in K_RANGE}
        fits = kmeans.lloyd(points, list(FEATURES), models, tol=TOL, max_iter=MAX_ITER, integral=True, persist=False)
        costs = kmeans.final_costs(points, list(FEATURES), fits)
    finally:
        points.unpersist()
    return spark.createDataFrame([(k, fits[k].passes, costs[k]) for k in K_RANGE], "k INT, passes INT, cost DOUBLE")


def label_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every incident with its codes and its label from the fit's last pass."""
    _, _, labelled = _fitted_labels(spark, sf_dir)
    return labelled.select("line_id", "time_of_day", "category", "area", *FEATURES, "cluster_id")


def select_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The member incidents of one cluster."""
    _, _, labelled = _fitted_labels(spark, sf_dir)
    return profile.select_cluster(labelled, SELECTED_CLUSTER).select("line_id", "time_of_day", "category", "area")


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and share of every cluster, empty ones included."""
    return _per_cluster(spark, sf_dir, lambda labelled, fit: profile.cluster_sizes(labelled, [c for c, _ in fit.centers]))


def cluster_time_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clock times behind each cluster, to show how the time hash splits the day."""
    return _per_cluster(spark, sf_dir, lambda labelled, fit: profile.time_bands(labelled, [c for c, _ in fit.centers]))


def within_cluster_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total and mean squared distance of each cluster's members to its centroid."""
    def build(labelled, fit):
        with_dist = kmeans.with_own_distance(labelled, FEATURES, "cluster_id", fit.centers)
        return profile.within_cluster_cost(with_dist, [c for c, _ in fit.centers])

    return _per_cluster(spark, sf_dir, build)


def cluster_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How clearly each cluster stands apart from the others (silhouette)."""
    return _per_cluster(spark, sf_dir, lambda labelled, fit: silhouettes(labelled, FEATURES, fit.centers))


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of members' distance to their centroid."""
    def build(labelled, fit):
        return profile.distance_quantiles(kmeans.with_own_distance(labelled, FEATURES, "cluster_id", fit.centers))

    return _per_cluster(spark, sf_dir, build)


def profile_clusters_min_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cluster's category, clock time and area with the smallest codes."""
    return _per_cluster(spark, sf_dir, lambda labelled, fit: profile.profile_clusters(labelled, "min_code"))


def profile_clusters_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cluster's category, clock time and area whose codes lie closest to its centroid."""
    def build(labelled, fit):
        return profile.profile_clusters(labelled, "nearest", kmeans.centers_frame(spark, fit, FEATURES))

    return _per_cluster(spark, sf_dir, build)


def profile_clusters_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cluster's most frequent category, clock time and area."""
    return _per_cluster(spark, sf_dir, lambda labelled, fit: profile.profile_clusters(labelled, "mode"))


def cluster_category_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cluster's members spread over categories."""
    _, _, labelled = _fitted_labels(spark, sf_dir)
    return profile.category_mix(labelled)


def cluster_hour_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cluster's members spread over the hour of their clock text."""
    _, _, labelled = _fitted_labels(spark, sf_dir)
    return profile.hour_mix(labelled)


def cluster_area_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each cluster's members spread over community areas."""
    _, _, labelled = _fitted_labels(spark, sf_dir)
    return profile.area_mix(labelled)


def label_changes_one_step_vs_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-step label against converged label for every incident: both are
    projections of the same rows, so no join is needed."""
    points = _persisted_points(spark, sf_dir)
    try:
        seeds = kmeans.seeds_as_centers(kmeans.sample_seeds(points, "line_id", list(FEATURES), K, SEED))
        converged = kmeans.fit_kmeans(points, "line_id", list(FEATURES), tol=TOL, max_iter=MAX_ITER, integral=True, init=seeds)
        # The one-step labels are those against the seeds themselves; the cross
        # table is small (at most k x k rows), so it is collected before release.
        both = kmeans.with_labels(points, FEATURES, seeds, "one_step_cluster")
        both = kmeans.with_labels(both, FEATURES, converged.label_centers, "converged_cluster")
        rows = profile.label_crosstab(both, "one_step_cluster", "converged_cluster").collect()
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "one_step_cluster INT, converged_cluster INT, n BIGINT")


def fit_kmeans_scaled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means (k = 10, same seeds and rules) on standardised codes, so the time hash,
    which spans about 4 x 10^9, does not drown out category and area; centroids are
    reported in the codes' own units."""
    points = _persisted_points(spark, sf_dir)
    try:
        scaled, means, stds = kmeans.standardize(points, list(FEATURES))
        names = [f"z_{f}" for f in FEATURES]
        fit = kmeans.fit_kmeans(scaled, "line_id", names, k=K, seed=SEED, tol=SCALED_TOL, max_iter=MAX_ITER, persist=True)
    finally:
        points.unpersist()
    fit.centers = kmeans.unscale_centers(fit.centers, means, stds)
    return kmeans.centers_frame(spark, fit, FEATURES)


def kmeans_parallel_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spark ML's k-means with scalable k-means|| seeding on the same codes, as a
    cross-check of cluster quality: sizes, centres and the training cost.

    More incidents make more tasks, not larger ones. Each task's incidents are sorted, so that
    the draws of the seeding repeat."""
    from pyspark.ml.clustering import KMeans as MLKMeans
    from pyspark.ml.feature import VectorAssembler

    points = _points(spark, sf_dir).select(*FEATURES)
    tasks = math.ceil(_lines(spark, sf_dir).count() / ML_POINTS_PER_TASK)
    if tasks > 1:
        points = points.repartition(tasks).sortWithinPartitions(*FEATURES)
    points = points.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
        model = MLKMeans(k=K, seed=SEED, maxIter=MAX_ITER, initMode="k-means||").fit(vectors)
        cost = float(model.summary.trainingCost)
        rows = [
            (i + 1, int(n), *[float(v) for v in c], cost)
            for i, (n, c) in enumerate(zip(model.summary.clusterSizes, model.clusterCenters()))
        ]
    finally:
        points.unpersist()
    schema = "cluster_id INT, n BIGINT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE, cost DOUBLE"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- other feature tables


def kmeans_feature_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means over caller-supplied points; rows with a null or non-finite coordinate
    are left out and counted (the count is logged)."""
    fit, left_out = kmeans_on_feature_points(read_table(spark, sf_dir, FEATURE_POINTS_TABLE))
    log.info("feature points left out for a null or non-finite coordinate: %d", left_out)
    return kmeans.centers_frame(spark, fit, ("x", "y", "z"))


def reject_unusable_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value of the feature points that k-means can't use. A fit to the points as they
    are is tried, and refused while there is one."""
    points, names = read_table(spark, sf_dir, FEATURE_POINTS_TABLE), ["x", "y", "z"]
    try:
        kmeans.fit_kmeans(points, "point_id", names, k=K, seed=SEED, tol=TOL, max_iter=MAX_ITER)
    except (ValueError, PySparkException) as refusal:
        if "null, NaN or infinite" not in str(refusal):
            raise
        log.info("the fit was refused: a k-means feature is null, NaN or infinite")
    return kmeans.unusable_features(points, "point_id", names)


def finite(col) -> F.Column:
    """True where a numeric column is neither null, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def kmeans_on_feature_points(points: DataFrame, id_col: str = "point_id", names=("x", "y", "z")):
    """Fit k-means to the usable rows; returns the fit and the number of rows left out."""
    usable = finite(F.col(names[0]))
    for n in names[1:]:
        usable = usable & finite(F.col(n))
    flagged = points.select(id_col, *names, usable.alias("_usable")).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        left_out = flagged.where(~F.col("_usable")).count()
        good = flagged.where("_usable")
        fit = kmeans.fit_kmeans(good, id_col, list(names), k=K, seed=SEED, tol=TOL, max_iter=MAX_ITER, persist=False)
    finally:
        flagged.unpersist()
    return fit, left_out


def kmeans_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """K-means over the 64-dimensional embeddings; malformed vectors are left out."""
    emb = read_table(spark, sf_dir, EMBEDDINGS_TABLE)
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == EMBEDDING_DIM)
        & F.forall("embedding", lambda x: finite(x))
    )
    names = [f"e{i}" for i in range(EMBEDDING_DIM)]
    vectors = emb.where(ok).select("vec_id", *[F.col("embedding")[i].cast("double").alias(n) for i, n in enumerate(names)])
    fit = kmeans.fit_kmeans(vectors, "vec_id", names, k=K, seed=SEED, tol=TOL, max_iter=MAX_ITER)
    return kmeans.vector_centers_frame(spark, fit)


# ---------------------------------------------------------------- whole jobs


def _job(lines: DataFrame, name: str, **kw) -> DataFrame:
    folder = new_run_folder(lines.sparkSession, name)
    return run_incident_job(lines, f"{folder}/out", f"{folder}/report", **kw).summary


def incident_cluster_report(spark: SparkSession, sf_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The one-step job: a single k-means pass from the seeds, smallest-code profiles. ``lines``
    can come from elsewhere, here and in the next two; by default the table of lines is read."""
    return _job(lines or _lines(spark, sf_dir), "report", max_iter=1, rule="min_code")


def incident_cluster_report_converged(spark: SparkSession, sf_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The job with k-means run to convergence and most-frequent-value profiles."""
    return _job(lines or _lines(spark, sf_dir), "report-converged", max_iter=MAX_ITER, rule="mode")


def incident_cluster_report_seeded(spark: SparkSession, sf_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The one-step job started from a given centroid set instead of drawn seeds."""
    init = _center_sets(spark, sf_dir)[GIVEN_SET]
    return _job(lines or _lines(spark, sf_dir), "report-seeded", max_iter=1, rule="min_code", init=init)


def publish_cluster_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The one-step and the converged clusters, published one after the other as versions of
    three tables, and what readers then find in each version."""
    root = new_run_folder(spark, "cluster-versions")
    points = _persisted_points(spark, sf_dir)
    try:
        for max_iter, rule in ((1, "min_code"), (MAX_ITER, "mode")):
            fit = _fit(points, max_iter)
            labelled = kmeans.with_labels(points, FEATURES, fit.label_centers)
            tables = {
                "centroids": kmeans.centers_frame(spark, fit, FEATURES),
                "records": labelled.select("line_id", "time_of_day", "category", "area", "cluster_id"),
                "report": profile.profile_clusters(labelled, rule),
            }
            versions.publish(spark, root, tables)
    finally:
        points.unpersist()
    return published_clusters(spark, root)


def published_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One row per published version and cluster, put together from the version's tables."""
    current, rows = versions.current_version(spark, root), []
    for (version,) in versions.versions(spark, root).select("version").orderBy("version").collect():
        centroids, records, report = (versions.read_version(spark, root, t, version) for t in ("centroids", "records", "report"))
        sizes = records.groupBy("cluster_id").agg(F.count("*").alias("n_records"))
        both = centroids.join(sizes, "cluster_id", "left").join(report, "cluster_id", "left")
        tags = F.lit(version).alias("version"), "cluster_id", F.lit(version == current).alias("current")
        size = F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")
        rows.append(both.select(*tags, "n", size, *FEATURES, "category", "time_of_day", "area"))
    return reduce(DataFrame.union, rows)


def write_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-step centroids saved as tuple text to a new folder and read back."""
    out = new_run_folder(spark, "clusters")
    sinks.write_centroids(fit_kmeans_one_step(spark, sf_dir), out)
    return sinks.read_text_lines(spark, out)


def write_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incidents with their one-step cluster saved as tuple text, one sub-folder per
    cluster, and read back."""
    out = new_run_folder(spark, "records")
    points = _persisted_points(spark, sf_dir)
    try:
        fit = _fit(points, max_iter=1)
        sinks.write_records(kmeans.with_labels(points, FEATURES, fit.label_centers), out, by_cluster=True)
    finally:
        points.unpersist()
    return sinks.read_text_lines(spark, out)


def write_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report lines one run of the job appends, read back in order."""
    folder = new_run_folder(spark, "report-lines")
    run = run_incident_job(_lines(spark, sf_dir), f"{folder}/out", f"{folder}/report", max_iter=1, rule="min_code")
    return sinks.read_report(spark, run.report_path, run.run_id)


def event_line_cluster_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events rendered as incident lines, clustered in one step, described by the most
    frequent values. Equal row ids are ordered by line text when drawing seeds."""
    lines = render_events(read_table(spark, sf_dir, EVENTS_TABLE))
    incidents = ingest.parse_incidents(lines, id_col="row_id", keep=("line",))
    points = build_features(incidents).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        fit = kmeans.fit_kmeans(
            points, "row_id", list(FEATURES), k=K, seed=SEED, max_iter=1, integral=True, tiebreak=("line",), persist=False
        )
        labelled = kmeans.with_labels(points, FEATURES, fit.label_centers)
        modes = profile.profile_mode(labelled).collect()
    finally:
        points.unpersist()
    centroids = kmeans.centers_frame(spark, fit, FEATURES).drop("passes")
    modes_df = spark.createDataFrame(modes, "cluster_id INT, category STRING, time_of_day STRING, area INT")
    return centroids.join(modes_df, "cluster_id", "left").orderBy("cluster_id")
