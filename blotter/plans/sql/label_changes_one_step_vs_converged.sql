WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/,
/*ONE_STEP*/
SELECT o.cluster_id AS one_step_cluster, f.cluster_id AS converged_cluster, count(*) AS n
FROM labelled o JOIN final_labels f ON f.id = o.id AND f.model = 0
GROUP BY ALL
