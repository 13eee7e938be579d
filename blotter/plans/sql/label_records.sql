WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
SELECT id AS line_id, time_of_day, category, area, time_code, category_code, area_code, cluster_id
FROM final_labels WHERE model = 0
