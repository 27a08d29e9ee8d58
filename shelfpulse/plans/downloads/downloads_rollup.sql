WITH placed AS (
    SELECT collection, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
        user_id
    FROM download_facts LEFT JOIN current_objects USING (cuid)
    WHERE day IS NOT NULL
)
SELECT CASE grouping(collection, year, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'collection' ELSE 'total' END AS level,
    collection, year, month, count(*) AS downloads, count(DISTINCT user_id) AS downloaders
FROM placed
GROUP BY ROLLUP (collection, year, month)
HAVING count(*) > 0
