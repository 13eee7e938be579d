WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
, mode_input AS (SELECT * FROM final_labels WHERE model = 0),
/*MODES*/
SELECT cluster_id, category, time_of_day, area FROM modes
