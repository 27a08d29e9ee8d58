WITH weekly AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week, cuid, count(*) AS views
    FROM views WHERE cuid IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT w.*, coalesce(p.views, 0) AS previous_views, w.views - previous_views AS gain
    FROM weekly w LEFT JOIN weekly p ON p.cuid = w.cuid AND p.week = w.week - 7
)
SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY gain DESC, cuid) AS INTEGER) AS rank
FROM gains
WHERE gain > 0
QUALIFY rank <= 20
