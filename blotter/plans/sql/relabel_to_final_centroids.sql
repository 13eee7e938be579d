WITH RECURSIVE src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*SEEDS*/,
/*CONVERGED*/
, nearest_final AS (
    SELECT pts.id, lp.cents, list_transform(lp.cents, lambda c:
        ((pts.time_code - c.t) * (pts.time_code - c.t) + (pts.category_code - c.c) * (pts.category_code - c.c))
        + (pts.area_code - c.a) * (pts.area_code - c.a)) AS ds
    FROM points pts, last_pass lp
    WHERE lp.model = 0
)
SELECT id AS line_id, CAST(cents[list_position(ds, list_min(ds))].id AS INTEGER) AS cluster_id FROM nearest_final
