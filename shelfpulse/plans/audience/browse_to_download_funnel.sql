WITH marked AS (
    SELECT visitor_id, session_no, day, path,
        cuid IS NOT NULL AND step > min(step) FILTER (path = '/browse')
            OVER (PARTITION BY visitor_id, session_no) AS opens,
        EXISTS (
            FROM download_facts d
            WHERE d.user_id = v.user_id AND d.cuid = v.cuid
                AND d.timestamp BETWEEN v.ts AND v.ts + INTERVAL 30 MINUTE) AS taken
    FROM session_views v
),
stages AS (
    SELECT CAST(date_trunc('week', min(day)) AS DATE) AS week, bool_or(path = '/browse') AS browses,
        bool_or(opens) AS opens, bool_or(opens AND taken) AS takes
    FROM marked GROUP BY visitor_id, session_no
)
SELECT week, count(*) AS sessions, count(*) FILTER (browses) AS browsed,
    count(*) FILTER (opens) AS opened, count(*) FILTER (takes) AS downloaded
FROM stages
GROUP BY week
