SELECT day,
    CASE WHEN url IS NULL OR url NOT LIKE '/%' THEN 'bad_url'
        WHEN day < DATE '2015-08-14' THEN 'too_early'
        WHEN ts > received_at + INTERVAL 5 MINUTE THEN 'from_future'
        ELSE 'loaded' END AS outcome,
    count(DISTINCT event_id) AS events, count(*) - count(DISTINCT event_id) AS repeats,
    count(DISTINCT event_id) FILTER (CAST(received_at AT TIME ZONE 'UTC' AS DATE) > day)
        AS late_events
FROM (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM page_views)
GROUP BY day, outcome
