WITH totals AS (
    SELECT report, page, sum(views) AS views
    FROM (
        SELECT report, page, views FROM newest_response_counts
        WHERE report_date >= DATE '2023-10-01' AND report_date < DATE '2024-09-02'
        UNION ALL
        SELECT report, CASE report WHEN 'browse' THEN url ELSE path END, 1
        FROM views, (VALUES ('detail'), ('browse'), ('collection')) reports(report)
        WHERE day BETWEEN DATE '2024-09-02' AND DATE '2025-02-28'
    )
    GROUP BY ALL HAVING sum(views) > 0
)
SELECT 'detail' AS report, cuid AS item, count(*) AS n_rows, CAST(views AS BIGINT) AS views
FROM learning_objects JOIN (
    SELECT string_split(page, '/')[4] AS cuid, sum(views) AS views FROM totals
    WHERE report = 'detail' AND NOT contains(page, '/unauthorized')
        AND EXISTS (FROM released_index WHERE contains(lower(page), lower(path)))
    GROUP BY ALL
) USING (cuid)
GROUP BY cuid, views
UNION ALL
SELECT report, page, 1, CAST(views AS BIGINT) FROM totals
WHERE report = 'browse' AND contains(lower(page), 'browse') AND contains(page, '?')
    AND NOT contains(lower(page), 'localhost') AND NOT regexp_matches(page, 'amp;|[?&]_x_')
UNION ALL
SELECT report, string_split(page, '/')[-1], count(*), CAST(sum(views) AS BIGINT)
FROM totals JOIN collection_names ON page IN ('/c/' || collection, '/collections/' || collection)
WHERE report = 'collection' GROUP BY ALL
