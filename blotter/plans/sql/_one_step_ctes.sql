dists AS (
    SELECT p.*, s.cluster_id,
        ((p.time_code - s.ct) * (p.time_code - s.ct) + (p.category_code - s.cc) * (p.category_code - s.cc))
            + (p.area_code - s.ca) * (p.area_code - s.ca) AS d
    FROM points p, seeds s
),
labelled AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY rk ORDER BY d, cluster_id) AS rn FROM dists
    ) WHERE rn = 1
),
one_step AS (
    SELECT s.cluster_id,
        CAST(count(l.id) AS BIGINT) AS n,
        CASE WHEN count(l.id) > 0 THEN CAST(sum(l.time_code) AS DOUBLE) / count(l.id) ELSE any_value(s.ct) END AS time_code,
        CASE WHEN count(l.id) > 0 THEN CAST(sum(l.category_code) AS DOUBLE) / count(l.id) ELSE any_value(s.cc) END AS category_code,
        CASE WHEN count(l.id) > 0 THEN CAST(sum(l.area_code) AS DOUBLE) / count(l.id) ELSE any_value(s.ca) END AS area_code
    FROM seeds s LEFT JOIN labelled l ON l.cluster_id = s.cluster_id
    GROUP BY s.cluster_id
)
