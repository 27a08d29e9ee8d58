WITH ordered AS (
    SELECT v.visitor_id, session_no, step, v.cuid, term
    FROM session_views v LEFT JOIN searches USING (event_id)
)
SELECT s.term, count(*) AS searches, count(n.cuid) AS opened,
    count(*) FILTER (n.term = s.term) AS paged, count(*) FILTER (n.term <> s.term) AS reworded,
    count(n.step) FILTER (n.cuid IS NULL AND n.term IS NULL) AS elsewhere,
    count(*) FILTER (n.step IS NULL) AS abandoned, count(n.cuid) / count(*) AS open_rate
FROM ordered s LEFT JOIN ordered n
    ON n.visitor_id = s.visitor_id AND n.session_no = s.session_no AND n.step = s.step + 1
WHERE s.term IS NOT NULL
GROUP BY s.term
