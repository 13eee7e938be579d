split_lines AS (
    SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f, row_number() OVER () AS rk
    FROM src_lines
),
split_stamp AS (
    SELECT *, CASE WHEN len(f) = 4 THEN string_split(regexp_replace(f[1], ' +$', ''), ' ') END AS pc
    FROM split_lines
),
split_clock AS (
    SELECT *, CASE WHEN len(pc) >= 3 THEN string_split(regexp_replace(pc[2], ':+$', ''), ':') END AS pt
    FROM split_stamp
),
typed AS (
    SELECT *,
        CASE WHEN len(pt) >= 3 AND regexp_full_match(pt[1], '[+-]?[0-9]+') THEN TRY_CAST(pt[1] AS INTEGER) END AS hh,
        CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS ar
    FROM split_clock
),
parsed AS (
    SELECT *,
        CASE
            WHEN f IS NULL OR len(f) <> 4 THEN 'incomplete'
            WHEN len(pc) >= 3 AND len(pt) >= 3 AND hh IS NOT NULL AND ar IS NOT NULL AND length(f[2]) > 0 THEN 'ok'
            ELSE 'malformed'
        END AS status
    FROM typed
),
incidents AS (
    SELECT * EXCLUDE (f, pc, pt, hh, ar, status),
        CASE
            WHEN pc[3] = 'PM' AND hh <> 12 THEN CAST(CASE WHEN hh > 2147483635 THEN CAST(hh AS BIGINT) + 12 - 4294967296 ELSE hh + 12 END AS VARCHAR) || ':' || pt[2] || ':' || pt[3]
            WHEN pc[3] <> 'PM' AND hh = 12 THEN '0:' || pt[2] || ':' || pt[3]
            ELSE pt[1] || ':' || pt[2] || ':' || pt[3]
        END AS time_of_day,
        f[2] AS category,
        ar AS area
    FROM parsed
    WHERE status = 'ok'
),
units AS (
    SELECT *,
        flatten(list_transform(regexp_extract_all(time_of_day, '(?s).'), lambda ch:
            CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
                 ELSE [55296 + (unicode(ch) - 65536) // 1024, 56320 + (unicode(ch) - 65536) % 1024]::BIGINT[] END)) AS tu,
        flatten(list_transform(regexp_extract_all(category, '(?s).'), lambda ch:
            CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
                 ELSE [55296 + (unicode(ch) - 65536) // 1024, 56320 + (unicode(ch) - 65536) % 1024]::BIGINT[] END)) AS cu
    FROM incidents
),
hashed AS (
    SELECT *,
        list_reduce(list_concat([0::BIGINT], tu), lambda h, c:
            xor(xor((h * 32) % 4294967296,
                    h // 134217728 + CASE WHEN h >= 2147483648 THEN 4294967264 ELSE 0 END), c)) AS uh
    FROM units
),
points AS (
    SELECT * EXCLUDE (tu, cu, uh),
        CAST((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 2147483647 AS DOUBLE) AS time_code,
        CAST(list_sum(list_transform(cu, lambda u: (u + 128) % 256 - 128)) AS DOUBLE) AS category_code,
        CAST(area AS DOUBLE) AS area_code
    FROM hashed
)
