SELECT day, path, count(*) AS views, max(received_at) AS last_received_at
FROM views
WHERE url IS NOT NULL
GROUP BY day, path
