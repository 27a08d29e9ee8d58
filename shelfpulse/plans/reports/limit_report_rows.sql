WITH counts AS (
    SELECT 'browse' AS report, url AS page, count(*) AS views
    FROM views WHERE url ILIKE '%browse%' AND url NOT ILIKE '%localhost%' GROUP BY url
    UNION ALL
    SELECT 'paths', path, count(*) FROM views WHERE url IS NOT NULL GROUP BY path
)
SELECT *, CAST(row_number() OVER (PARTITION BY report ORDER BY views DESC, page) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= CASE report WHEN 'browse' THEN 200000 ELSE 10000 END
