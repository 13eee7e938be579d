WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
dated AS (
    SELECT i.id AS line_id, i.area, i.category,
        TRY_CAST(regexp_replace(regexp_extract(l.line, '^[0-9]{2}/[0-9]{2}/[0-9]{4}'), '(..)/(..)/(....)', '\3-\1-\2') AS DATE) AS day
    FROM incidents i JOIN src_lines l USING (id)
    WHERE regexp_matches(l.line, '^[0-9]{2}/[0-9]{2}/[0-9]{4} ') AND substr(l.line, 7, 4) <> '0000'
),
daily AS (SELECT area, category, day, count(*) AS n FROM dated WHERE day IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT d.area, d.category, d.day, CAST(coalesce(sum(e.n) FILTER (e.day >= d.day - 14), 0) AS BIGINT) AS n_before,
        CAST(d.day - max(e.day) AS INTEGER) AS days_since_last
    FROM daily d LEFT JOIN daily e ON e.area = d.area AND e.category = d.category AND e.day < d.day
    GROUP BY d.area, d.category, d.day
)
SELECT line_id, day, area, category, n_before, days_since_last FROM dated JOIN earlier USING (area, category, day)
