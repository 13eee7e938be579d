"""The whole incident job: lines in; centroids, labelled records and a report out.

One scan parses every line into a narrow, persisted projection (status, incident
columns and codes, without the long line text). The ingest counts, seeds, k-means
passes, saved outputs and profiles all read that projection, so the input is parsed
once per run instead of once per step.

Steps:

1. parse and encode every line; count lines read, dropped and kept;
2. seed (or take given centres) and run k-means, by default a single pass (the
   one-step job), or to convergence;
3. save centroids to ``<out>/clusters`` and labelled incidents to ``<out>/records``
   in tuple text, failing if either folder exists;
4. profile every cluster by the chosen rule;
5. append the counts and profiles to the report table.

A single ``cluster_id`` runs through centroids, records and report.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.features import FEATURES, build_features
from blotter.operators.ingest import OK, ingest_counts, with_parse
from blotter.operators.kmeans import Center, KMeansFit, centers_frame, fit_kmeans, with_labels
from blotter.operators.profile import profile_clusters
from blotter.sources.sinks import append_report, refuse_existing, report_lines, write_centroids, write_records
from blotter.sources.text_lines import read_lines, with_line_ids


@dataclass
class JobRun:
    """What a run produced: the per-cluster summary (k rows), the fit, where the
    outputs went and the run id under which its report lines were appended."""

    summary: DataFrame
    fit: KMeansFit
    out_dir: str
    report_path: str
    run_id: str
    records_read: int
    records_dropped: int
    records_kept: int


def prepare(lines: DataFrame, id_col: str = "line_id", line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Every line's id, parse status, incident columns and codes, persisted. These narrow rows are
    dealt out evenly first, as a file may have been one task's work."""
    parsed = with_parse(lines.select(id_col, line_col, *keep), line_col)
    coded = build_features(parsed)
    cols = [id_col, *keep, "status", "time_of_day", "category", "area", *FEATURES]
    return coded.select(*cols).repartition(id_col).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def run_incident_job(
    lines: DataFrame,
    out_dir: str,
    report_path: str,
    *,
    id_col: str = "line_id",
    line_col: str = "line",
    k: int = 10,
    seed: int = 1000,
    max_iter: int = 1,
    tol: float = 0.1,
    rule: str = "min_code",
    init: Sequence[Center] | None = None,
    by_cluster: bool = False,
    tiebreak: Sequence[str] = (),
    run_id: str | None = None,
) -> JobRun:
    """Run the job over ``lines`` (``id_col, line_col``) and return its summary. Where profiled
    incidents tie, the smallest ``tiebreak`` columns win, then the smallest id."""
    spark = lines.sparkSession
    refuse_existing(spark, f"{out_dir}/clusters", f"{out_dir}/records")
    run_id = run_id or uuid.uuid4().hex
    keep = tuple(c for c in tiebreak if c not in (id_col,))
    prepared = prepare(lines, id_col, line_col, keep)
    try:
        counts = ingest_counts(prepared).first()
        read, dropped, kept = int(counts["records_read"]), int(counts["records_dropped"]), int(counts["records_kept"])
        points = prepared.where(F.col("status") == OK)
        fit = fit_kmeans(
            points,
            id_col,
            list(FEATURES),
            k=k,
            seed=seed,
            tol=tol,
            max_iter=max_iter,
            integral=True,
            init=init,
            tiebreak=tiebreak,
            persist=False,
        )
        centroids = centers_frame(spark, fit, FEATURES)
        labelled = with_labels(points, FEATURES, fit.label_centers)
        write_centroids(centroids, f"{out_dir}/clusters")
        write_records(labelled, f"{out_dir}/records", by_cluster=by_cluster)
        profiles = profile_clusters(labelled, rule, centroids, id_col=id_col, tiebreak=keep)
        summary_rows = (
            centroids.join(profiles, "cluster_id", "left")
            .select(
                "cluster_id",
                "n",
                *FEATURES,
                "category",
                "time_of_day",
                "area",
                F.lit(read).cast("bigint").alias("records_read"),
                F.lit(dropped).cast("bigint").alias("records_dropped"),
                F.lit(kept).cast("bigint").alias("records_kept"),
            )
            .orderBy("cluster_id")
            .collect()
        )
    finally:
        prepared.unpersist()
    summary = spark.createDataFrame(summary_rows, _summary_schema())
    append_report(report_lines(summary, read, dropped, kept), report_path, run_id)
    return JobRun(summary, fit, out_dir, report_path, run_id, read, dropped, kept)


def run_extract_job(
    spark: SparkSession, path: str, out_dir: str, report_path: str, *, by_source_folder: bool = False, **options
) -> JobRun:
    """Run the job over the text files under ``path``; an incident's id is its file and line
    number. ``options`` are those of ``run_incident_job``."""
    lines = with_line_ids(read_lines(spark, path, by_source_folder))
    return run_incident_job(lines, out_dir, report_path, tiebreak=("source_file", "line_no"), **options)


def _summary_schema() -> str:
    return (
        "cluster_id INT, n BIGINT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE, "
        "category STRING, time_of_day STRING, area INT, "
        "records_read BIGINT, records_dropped BIGINT, records_kept BIGINT"
    )
