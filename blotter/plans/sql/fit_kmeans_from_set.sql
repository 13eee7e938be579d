WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
model_seeds AS (SELECT set_id AS model, cluster_id, time_code AS ct, category_code AS cc, area_code AS ca FROM centroid_sets),
/*CONVERGED*/
SELECT CAST(model AS INTEGER) AS set_id, cluster_id, n, time_code, category_code, area_code, passes FROM final_centroids
