WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
SELECT id AS line_id, time_code, category_code, area_code FROM points
