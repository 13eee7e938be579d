WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
, pairs AS (SELECT category_code, category, count(*) AS c FROM points GROUP BY category_code, category)
SELECT category_code, CAST(count(*) AS BIGINT) AS n_texts, list_sort(list(category)) AS texts, CAST(sum(c) AS BIGINT) AS n_incidents
FROM pairs GROUP BY category_code HAVING count(*) >= 2
