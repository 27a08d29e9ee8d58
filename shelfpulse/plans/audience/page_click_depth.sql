WITH RECURSIVE links AS (
    SELECT DISTINCT path AS origin,
        lead(path) OVER (PARTITION BY visitor_id, session_no ORDER BY step) AS target
    FROM session_views
),
reached(path, depth) USING KEY (path) AS (
    SELECT unnest(['/', '/home']), 0
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached JOIN links ON origin = path
    WHERE target NOT IN (SELECT path FROM recurring.reached)
)
SELECT path, depth, count(*) AS views
FROM views LEFT JOIN reached USING (path)
WHERE path IS NOT NULL
GROUP BY path, depth
