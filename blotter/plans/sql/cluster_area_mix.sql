WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
, c AS (SELECT cluster_id, area, count(*) AS n FROM final_labels WHERE model = 0 GROUP BY cluster_id, area)
SELECT cluster_id, area, n, n / sum(n) OVER (PARTITION BY cluster_id) AS share FROM c
