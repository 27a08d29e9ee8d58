SELECT visitor_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS views,
    first(path ORDER BY step) AS entry_path, last(path ORDER BY step) AS exit_path,
    count(user_id) > 0 AS signed_in
FROM session_views
GROUP BY visitor_id, session_no
