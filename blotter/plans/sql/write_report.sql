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
),
ranked AS (
    SELECT o.cluster_id, p.category, p.time_of_day, p.area, row_number() OVER (ORDER BY o.cluster_id) AS pos
    FROM one_step o LEFT JOIN prof p USING (cluster_id)
)
SELECT CAST(line_no AS INTEGER) AS line_no, text FROM (
    SELECT 1 AS line_no, 'Records Read: ' || CAST(r AS VARCHAR) AS text FROM counts
    UNION ALL SELECT 2, 'Records Filtered: ' || CAST(r - k AS VARCHAR) FROM counts
    UNION ALL SELECT 3, 'Total Records for K-means: ' || CAST(k AS VARCHAR) FROM counts
    UNION ALL SELECT 3 + (pos - 1) * 4 + 1, 'Printing results for cluster ' || CAST(cluster_id AS VARCHAR) || ': ' FROM ranked
    UNION ALL SELECT 3 + (pos - 1) * 4 + 2, 'Crime Type: ' || coalesce(category, '') FROM ranked
    UNION ALL SELECT 3 + (pos - 1) * 4 + 3, 'Common Time: ' || coalesce(time_of_day, '') FROM ranked
    UNION ALL SELECT 3 + (pos - 1) * 4 + 4, 'Community: ' || CAST(coalesce(area, 0) AS VARCHAR) FROM ranked
)
