WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*ONE_STEP*/,
counts AS (SELECT count(*) AS r, count(*) FILTER (WHERE status = 'ok') AS k FROM parsed),
prof AS (
    SELECT cluster_id,
        arg_min(category, {'c': category_code, 'i': id}) AS category,
        arg_min(time_of_day, {'c': time_code, 'i': id}) AS time_of_day,
        min(area) AS area
    FROM labelled GROUP BY cluster_id
)
SELECT o.cluster_id, o.n, o.time_code, o.category_code, o.area_code, p.category, p.time_of_day, p.area,
    CAST(c.r AS BIGINT) AS records_read, CAST(c.r - c.k AS BIGINT) AS records_dropped, CAST(c.k AS BIGINT) AS records_kept
FROM one_step o LEFT JOIN prof p USING (cluster_id), counts c
