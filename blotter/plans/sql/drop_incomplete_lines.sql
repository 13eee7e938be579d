WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
SELECT id AS line_id, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3 FROM split_lines WHERE len(f) = 4
