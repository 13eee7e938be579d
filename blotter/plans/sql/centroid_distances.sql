WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
SELECT c.set_id, p.id AS line_id, c.cluster_id,
    ((p.time_code - c.time_code) * (p.time_code - c.time_code)
        + (p.category_code - c.category_code) * (p.category_code - c.category_code))
        + (p.area_code - c.area_code) * (p.area_code - c.area_code) AS sq_distance
FROM points p, centroid_sets c
