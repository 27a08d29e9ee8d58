WITH active AS (
    SELECT DISTINCT visitor_id, day AS seen, min(day) OVER (PARTITION BY visitor_id) AS first_seen
    FROM views WHERE visitor_id IS NOT NULL
)
SELECT day, count(DISTINCT visitor_id) FILTER (seen = day) AS active_1d,
    count(DISTINCT visitor_id) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT visitor_id) AS active_28d,
    count(DISTINCT visitor_id) FILTER (first_seen = day) AS new_visitors
FROM (
    SELECT CAST(unnest(generate_series(DATE '2024-09-02', DATE '2025-03-02', INTERVAL 1 DAY))
        AS DATE) AS day
)
LEFT JOIN active ON seen BETWEEN day - 27 AND day
GROUP BY day
