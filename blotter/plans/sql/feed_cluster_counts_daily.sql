WITH src_lines AS (SELECT DISTINCT feed_offset AS id, arrived_at, line FROM incident_feed),
/*PARSE*/,
/*ASSIGN*/
SELECT CAST(p.arrived_at AS DATE) AS day, l.cluster_id, CAST(count(*) AS BIGINT) AS n
FROM set_labels l JOIN points p ON p.id = l.id
WHERE l.set_id = 1
GROUP BY ALL
