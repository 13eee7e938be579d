WITH src_lines AS (
    SELECT event_id AS id,
        coalesce(strftime(ts, '%m/%d/%Y %I:%M:%S %p'), '') || ',' || coalesce(event_type, '') || ',x,'
            || coalesce(CASE WHEN event_id % 50 <> 0 THEN CAST(user_id % 77 + 1 AS VARCHAR) END, '') AS line
    FROM events
),
/*PARSE*/,
/*SEEDS*/,
/*ONE_STEP*/,
mode_input AS (SELECT * FROM labelled),
/*MODES*/
SELECT o.cluster_id, o.n, o.time_code, o.category_code, o.area_code, m.category, m.time_of_day, m.area
FROM one_step o LEFT JOIN modes m USING (cluster_id)
