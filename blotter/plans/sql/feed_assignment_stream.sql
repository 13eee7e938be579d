WITH src_lines AS (SELECT DISTINCT feed_offset AS id, arrived_at, line FROM incident_feed),
/*PARSE*/,
/*ASSIGN*/
SELECT id AS feed_offset, cluster_id FROM set_labels WHERE set_id = 1
