WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*ASSIGN*/
SELECT set_id, id AS line_id, cluster_id FROM set_labels
