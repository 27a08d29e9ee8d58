WITH daily AS (SELECT path, day, count(*) AS views FROM views WHERE url IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT d.path, d.day, d.views, coalesce(sum(b.views), 0) AS earlier
    FROM daily d LEFT JOIN daily b ON b.path = d.path AND b.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL
)
SELECT path, day, views, earlier / 28 AS baseline, views / nullif(earlier / 28, 0) AS ratio
FROM compared
WHERE day >= DATE '2024-09-30' AND views >= 5 AND 28 * views > 3 * earlier
