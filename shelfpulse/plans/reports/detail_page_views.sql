WITH paths AS (SELECT path, count(*) AS views FROM reported_views GROUP BY path),
totals AS (
    SELECT string_split(path, '/')[4] AS lo_cuid, CAST(sum(views) AS BIGINT) AS views
    FROM paths p SEMI JOIN released_index r ON contains(lower(p.path), lower(r.path))
    WHERE NOT contains(path, '/unauthorized')
    GROUP BY lo_cuid
)
SELECT t.*, o.* EXCLUDE (cuid) FROM totals t JOIN named_objects o ON o.cuid = t.lo_cuid
