WITH src_lines AS (SELECT DISTINCT feed_offset AS id, arrived_at, line FROM incident_feed),
/*PARSE*/
SELECT id AS feed_offset, arrived_at, time_of_day, category, area FROM incidents
