WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
SELECT cluster_id, n, time_code, category_code, area_code, passes FROM final_centroids WHERE model = 0
