SELECT visitor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS views
FROM session_views
GROUP BY visitor_id, session_no
