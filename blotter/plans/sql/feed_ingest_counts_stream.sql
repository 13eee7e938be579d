WITH src_lines AS (SELECT DISTINCT feed_offset AS id, arrived_at, line FROM incident_feed),
/*PARSE*/
SELECT CAST(count(*) AS BIGINT) AS records_read,
    CAST(count(*) FILTER (WHERE status <> 'ok') AS BIGINT) AS records_dropped,
    CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS records_kept
FROM parsed
