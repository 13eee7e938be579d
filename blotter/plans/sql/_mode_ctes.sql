mode_category AS (
    SELECT cluster_id, arg_min(category, {'n': -n, 'v': category}) AS category
    FROM (SELECT cluster_id, category, count(*) AS n FROM mode_input GROUP BY cluster_id, category) GROUP BY cluster_id
),
mode_time AS (
    SELECT cluster_id, arg_min(time_of_day, {'n': -n, 'v': time_of_day}) AS time_of_day
    FROM (SELECT cluster_id, time_of_day, count(*) AS n FROM mode_input GROUP BY cluster_id, time_of_day) GROUP BY cluster_id
),
mode_area AS (
    SELECT cluster_id, arg_min(area, {'n': -n, 'v': area}) AS area
    FROM (SELECT cluster_id, area, count(*) AS n FROM mode_input GROUP BY cluster_id, area) GROUP BY cluster_id
),
modes AS (
    SELECT c.cluster_id, c.category, t.time_of_day, a.area
    FROM mode_category c JOIN mode_time t USING (cluster_id) JOIN mode_area a USING (cluster_id)
)
