WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*ASSIGN*/
SELECT set_id, cluster_id, sum_time, sum_category, sum_area, n FROM set_weights
