set_dists AS (
    SELECT c.set_id, p.id, p.rk, c.cluster_id, p.time_code, p.category_code, p.area_code,
        ((p.time_code - c.time_code) * (p.time_code - c.time_code)
            + (p.category_code - c.category_code) * (p.category_code - c.category_code))
            + (p.area_code - c.area_code) * (p.area_code - c.area_code) AS d
    FROM points p, centroid_sets c
),
set_labels AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY set_id, rk ORDER BY d, cluster_id) AS rn FROM set_dists
    ) WHERE rn = 1
),
set_weights AS (
    SELECT c.set_id, c.cluster_id,
        CAST(coalesce(sum(CAST(l.time_code AS BIGINT)), 0) AS BIGINT) AS sum_time,
        CAST(coalesce(sum(CAST(l.category_code AS BIGINT)), 0) AS BIGINT) AS sum_category,
        CAST(coalesce(sum(CAST(l.area_code AS BIGINT)), 0) AS BIGINT) AS sum_area,
        CAST(count(l.id) AS BIGINT) AS n,
        any_value(c.time_code) AS ct, any_value(c.category_code) AS cc, any_value(c.area_code) AS ca
    FROM centroid_sets c LEFT JOIN set_labels l ON l.set_id = c.set_id AND l.cluster_id = c.cluster_id
    GROUP BY c.set_id, c.cluster_id
),
set_updates AS (
    SELECT set_id, cluster_id, n, ct, cc, ca,
        CASE WHEN n > 0 THEN CAST(sum_time AS DOUBLE) / n ELSE ct END AS time_code,
        CASE WHEN n > 0 THEN CAST(sum_category AS DOUBLE) / n ELSE cc END AS category_code,
        CASE WHEN n > 0 THEN CAST(sum_area AS DOUBLE) / n ELSE ca END AS area_code
    FROM set_weights
)
