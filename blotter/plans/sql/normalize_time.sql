WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/
SELECT p.id AS line_id, p.pc[2] || ' ' || p.pc[3] AS clock_12, i.time_of_day
FROM parsed p JOIN incidents i ON i.id = p.id
