WITH messages AS (SELECT DISTINCT feed_offset, arrived_at, line FROM incident_feed),
src_lines AS (
    SELECT line_id AS id, line, 1 AS extracted, NULL AS arrived_at FROM incident_lines
    UNION ALL SELECT -1 - feed_offset, line, 0, arrived_at FROM messages
),
/*PARSE*/
SELECT rtrim(l.line, ',') AS incident, min(i.category) AS category, min(i.time_of_day) AS time_of_day, min(i.area) AS area,
    CAST(sum(l.extracted) AS BIGINT) AS n_extract, CAST(sum(1 - l.extracted) AS BIGINT) AS n_feed, min(l.arrived_at) AS first_arrived_at
FROM incidents i JOIN src_lines l USING (id)
GROUP BY 1
