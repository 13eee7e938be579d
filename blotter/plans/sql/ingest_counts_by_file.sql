WITH src_lines AS (SELECT line_id AS id, line, source_file FROM incident_lines),
/*PARSE*/
SELECT source_file,
    CAST(count(*) AS BIGINT) AS records_read,
    CAST(count(*) FILTER (WHERE status = 'incomplete') AS BIGINT) AS records_incomplete,
    CAST(count(*) FILTER (WHERE status = 'malformed') AS BIGINT) AS records_malformed,
    CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS records_kept
FROM parsed
GROUP BY source_file
