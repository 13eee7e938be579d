WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
SELECT CAST(count(*) AS BIGINT) AS records_read,
    CAST(count(*) FILTER (WHERE status <> 'ok') AS BIGINT) AS records_dropped,
    CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS records_kept
FROM parsed
