WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*ASSIGN*/
SELECT set_id, cluster_id, n, time_code, category_code, area_code FROM set_updates
