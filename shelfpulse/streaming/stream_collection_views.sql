SELECT collection, to_timestamp((floor(epoch(ts) / 900) - back) * 900) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS views
FROM landing_views, range(4) AS quarters(back)
GROUP BY collection, window_start
