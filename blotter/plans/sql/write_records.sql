WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*ONE_STEP*/
SELECT '((' || time_of_day || ',' || category || ',' || CAST(area AS VARCHAR) || '),' || CAST(cluster_id AS VARCHAR) || ')' AS line
FROM labelled
