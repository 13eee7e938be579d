seeds AS (
    SELECT CAST(row_number() OVER (ORDER BY md5('1000:' || CAST(id AS VARCHAR)), id, line) AS INTEGER) AS cluster_id,
        id, time_code AS ct, category_code AS cc, area_code AS ca
    FROM points
    ORDER BY md5('1000:' || CAST(id AS VARCHAR)), id, line
    LIMIT 10
),
model_seeds AS (SELECT 0 AS model, cluster_id, ct, cc, ca FROM seeds)
