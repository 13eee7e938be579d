WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
SELECT l.cluster_id,
    arg_min(l.category, {'d': abs(l.category_code - c.category_code), 'i': l.id}) AS category,
    arg_min(l.time_of_day, {'d': abs(l.time_code - c.time_code), 'i': l.id}) AS time_of_day,
    arg_min(l.area, {'d': abs(l.area_code - c.area_code), 'i': l.id}) AS area
FROM final_labels l JOIN final_centroids c ON c.model = l.model AND c.cluster_id = l.cluster_id
WHERE l.model = 0
GROUP BY l.cluster_id
