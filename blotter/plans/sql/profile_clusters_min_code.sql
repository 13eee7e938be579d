WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
SELECT cluster_id,
    arg_min(category, {'c': category_code, 'i': id}) AS category,
    arg_min(time_of_day, {'c': time_code, 'i': id}) AS time_of_day,
    min(area) AS area
FROM final_labels WHERE model = 0
GROUP BY cluster_id
