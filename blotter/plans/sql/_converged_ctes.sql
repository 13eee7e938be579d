iter(model, pass, cents, ns, shift) AS (
    SELECT model, 0, list({'id': cluster_id, 't': ct, 'c': cc, 'a': ca} ORDER BY cluster_id), CAST(NULL AS BIGINT[]), CAST(NULL AS DOUBLE)
    FROM model_seeds
    GROUP BY model
    UNION ALL
    SELECT it.model, it.pass + 1, nx.cents, nx.ns, nx.shift
    FROM iter it, LATERAL (
        SELECT list(CASE WHEN coalesce(agg.n, 0) > 0
                         THEN {'id': g.c.id, 't': agg.st / agg.n, 'c': agg.sc / agg.n, 'a': agg.sa / agg.n}
                         ELSE g.c END ORDER BY g.i) AS cents,
            list(coalesce(agg.n, 0) ORDER BY g.i) AS ns,
            list_sum(list(
                CASE WHEN coalesce(agg.n, 0) > 0 THEN
                    ((g.c.t - agg.st / agg.n) * (g.c.t - agg.st / agg.n) + (g.c.c - agg.sc / agg.n) * (g.c.c - agg.sc / agg.n))
                    + (g.c.a - agg.sa / agg.n) * (g.c.a - agg.sa / agg.n)
                ELSE 0.0 END ORDER BY g.i)) AS shift
        FROM (SELECT unnest(it.cents) AS c, generate_subscripts(it.cents, 1) AS i) g
        LEFT JOIN (
            SELECT pos, count(*) AS n, CAST(sum(time_code) AS DOUBLE) AS st, CAST(sum(category_code) AS DOUBLE) AS sc,
                CAST(sum(area_code) AS DOUBLE) AS sa
            FROM (
                SELECT time_code, category_code, area_code, list_position(ds, list_min(ds)) AS pos
                FROM (
                    SELECT time_code, category_code, area_code,
                        list_transform(it.cents, lambda c:
                            ((time_code - c.t) * (time_code - c.t) + (category_code - c.c) * (category_code - c.c))
                            + (area_code - c.a) * (area_code - c.a)) AS ds
                    FROM points
                )
            )
            GROUP BY pos
        ) agg ON agg.pos = g.i
    ) nx
    WHERE it.pass < 20 AND (it.shift IS NULL OR it.shift > 0.1)
),
passes_run AS (SELECT model, max(pass) AS passes FROM iter GROUP BY model),
last_pass AS (SELECT i.* FROM iter i JOIN passes_run r ON r.model = i.model AND i.pass = r.passes),
label_pass AS (SELECT i.* FROM iter i JOIN passes_run r ON r.model = i.model AND i.pass = r.passes - 1),
final_centroids AS (
    SELECT u.model, CAST(u.c.id AS INTEGER) AS cluster_id, CAST(u.n AS BIGINT) AS n, u.c.t AS time_code,
        u.c.c AS category_code, u.c.a AS area_code, CAST(u.pass AS INTEGER) AS passes
    FROM (SELECT model, unnest(cents) AS c, unnest(ns) AS n, pass FROM last_pass) u
),
final_labels AS (
    SELECT p.* EXCLUDE (ds, cents), CAST(p.cents[list_position(p.ds, list_min(p.ds))].id AS INTEGER) AS cluster_id
    FROM (
        SELECT pts.*, lp.model, lp.cents, list_transform(lp.cents, lambda c:
            ((pts.time_code - c.t) * (pts.time_code - c.t) + (pts.category_code - c.c) * (pts.category_code - c.c))
            + (pts.area_code - c.a) * (pts.area_code - c.a)) AS ds
        FROM points pts, label_pass lp
    ) p
)
