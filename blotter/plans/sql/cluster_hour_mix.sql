WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
SELECT cluster_id, TRY_CAST(split_part(time_of_day, ':', 1) AS INTEGER) AS hour, count(*) AS n
FROM final_labels WHERE model = 0 GROUP BY ALL
