WITH days AS (
    SELECT report, CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))
        AS DATE) AS report_date
    FROM report_responses GROUP BY report
),
fetches AS (
    SELECT DISTINCT response_id, report, report_date,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM report_responses
)
SELECT report, report_date, count(response_id) AS failed_fetches
FROM days LEFT JOIN fetches USING (report, report_date)
GROUP BY report, report_date
HAVING count(*) FILTER (json_type(doc) = 'OBJECT' AND (doc ->> '$.error') IS NULL) = 0
