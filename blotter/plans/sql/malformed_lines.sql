WITH src_lines AS (SELECT line_id AS id, line, source_file, line_no FROM incident_lines),
/*PARSE*/
SELECT id AS line_id, source_file, line_no, line, status AS reason FROM parsed WHERE status <> 'ok'
