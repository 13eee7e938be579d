WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/
SELECT cluster_id, id AS line_id, ct AS time_code, cc AS category_code, ca AS area_code FROM seeds
