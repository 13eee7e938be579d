WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*ONE_STEP*/
SELECT cluster_id, n, time_code, category_code, area_code, 1 AS passes FROM one_step
