WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
, pairs AS (SELECT time_code, time_of_day, count(*) AS c FROM points GROUP BY time_code, time_of_day)
SELECT time_code, CAST(count(*) AS BIGINT) AS n_texts, list_sort(list(time_of_day)) AS texts, CAST(sum(c) AS BIGINT) AS n_incidents
FROM pairs GROUP BY time_code HAVING count(*) >= 2
