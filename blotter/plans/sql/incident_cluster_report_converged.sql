WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/,
counts AS (SELECT count(*) AS r, count(*) FILTER (WHERE status = 'ok') AS k FROM parsed),
mode_input AS (SELECT * FROM final_labels WHERE model = 0),
/*MODES*/
SELECT f.cluster_id, f.n, f.time_code, f.category_code, f.area_code, m.category, m.time_of_day, m.area,
    CAST(c.r AS BIGINT) AS records_read, CAST(c.r - c.k AS BIGINT) AS records_dropped, CAST(c.k AS BIGINT) AS records_kept
FROM final_centroids f LEFT JOIN modes m USING (cluster_id), counts c
WHERE f.model = 0
