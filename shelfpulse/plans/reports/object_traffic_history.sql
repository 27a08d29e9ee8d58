WITH days AS (
    SELECT regexp_extract(page, '^/details/[^/]+/([^/]+)', 1) AS cuid, report_date AS day,
        views AS archived, 0 AS logged
    FROM newest_response_counts
    WHERE report = 'detail' AND report_date < DATE '2024-09-02'
        AND NOT contains(page, '/unauthorized')
    UNION ALL
    SELECT cuid, day, 0, 1 FROM views WHERE day >= DATE '2024-09-02'
)
SELECT cuid, CAST(date_trunc('month', day) AS DATE) AS month,
    CAST(sum(archived) AS BIGINT) AS archive_views, CAST(sum(logged) AS BIGINT) AS log_views,
    CAST(sum(archived + logged) AS BIGINT) AS views
FROM days
WHERE cuid <> ''
GROUP BY cuid, month
