WITH src_lines AS (SELECT line_id AS id, line FROM incident_lines),
/*PARSE*/,
/*ASSIGN*/
SELECT set_id,
    list_sum(list(((ct - time_code) * (ct - time_code) + (cc - category_code) * (cc - category_code))
        + (ca - area_code) * (ca - area_code) ORDER BY cluster_id)) AS shift
FROM set_updates
GROUP BY set_id
