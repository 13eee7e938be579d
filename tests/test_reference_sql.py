"""Queries against the DuckDB statements that state what they return."""

from __future__ import annotations

import pytest

from blotter.plans import feed_queries as fq
from blotter.plans import queries as q
from blotter.plans.sql import reference_sql
from tests.compare import assert_same_rows

QUERIES = {
    "parse_incidents": q.parse_incidents,
    "drop_incomplete_lines": q.drop_incomplete_lines,
    "malformed_lines": q.malformed_lines,
    "ingest_counts": q.ingest_counts,
    "ingest_counts_by_file": q.ingest_counts_by_file,
    "store_incidents": q.store_incidents,
    "normalize_time": q.normalize_time,
    "hash_encode_time": q.hash_encode_time,
    "byte_sum_encode_category": q.byte_sum_encode_category,
    "build_features": q.build_features_query,
    "time_code_collisions": q.time_code_collisions,
    "category_code_collisions": q.category_code_collisions,
    "render_event_lines": q.render_event_lines,
    "sample_seeds": q.sample_seeds,
    "fit_kmeans_one_step": q.fit_kmeans_one_step,
    "centroid_distances": q.centroid_distances,
    "assign_clusters": q.assign_clusters,
    "cluster_weights": q.cluster_weights,
    "update_centroids": q.update_centroids,
    "centroid_shift": q.centroid_shift,
    "fit_kmeans": q.fit_kmeans,
    "fit_kmeans_from_set": q.fit_kmeans_from_set,
    "relabel_to_final_centroids": q.relabel_to_final_centroids,
    "label_records": q.label_records,
    "select_cluster": q.select_cluster,
    "cluster_sizes": q.cluster_sizes,
    "profile_clusters_min_code": q.profile_clusters_min_code,
    "profile_clusters_nearest": q.profile_clusters_nearest,
    "profile_clusters_mode": q.profile_clusters_mode,
    "cluster_category_mix": q.cluster_category_mix,
    "cluster_area_mix": q.cluster_area_mix,
    "cluster_hour_mix": q.cluster_hour_mix,
    "label_changes_one_step_vs_converged": q.label_changes_one_step_vs_converged,
    "incident_cluster_report": q.incident_cluster_report,
    "incident_cluster_report_seeded": q.incident_cluster_report_seeded,
    "incident_cluster_report_converged": q.incident_cluster_report_converged,
    "event_line_cluster_report": q.event_line_cluster_report,
    "write_records": q.write_records,
    "write_report": q.write_report,
    "incident_register": fq.incident_register,
    "feed_ingest_stream": fq.feed_ingest_stream,
    "feed_ingest_counts_stream": fq.feed_ingest_counts_stream,
    "feed_assignment_stream": fq.feed_assignment_stream,
    "feed_cluster_counts_daily": fq.feed_cluster_counts_daily,
}
# Statements whose query lives with its input-staging steps outside the library.
STAGED_ELSEWHERE = {"read_lines"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    sql = reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference statement")
    assert_same_rows(QUERIES[name](spark, sf001), sql, sf001)
