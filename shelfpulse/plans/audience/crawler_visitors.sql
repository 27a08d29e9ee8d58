WITH rates AS (
    SELECT visitor_id, ts, path, count(*) OVER (
        PARTITION BY visitor_id ORDER BY epoch_us(ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM views WHERE visitor_id IS NOT NULL
)
SELECT visitor_id, max(rate) AS peak_rate, first(ts ORDER BY rate DESC, ts) AS peak_at,
    count(*) AS views, count(DISTINCT path) AS paths
FROM rates
GROUP BY visitor_id
HAVING max(rate) >= 20
