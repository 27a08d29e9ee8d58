SELECT _id AS download_id, event_id, user_id, cuid, ts AS viewed_at, timestamp AS downloaded_at
FROM views JOIN download_facts USING (user_id, cuid)
WHERE timestamp BETWEEN ts AND ts + INTERVAL 30 MINUTE
