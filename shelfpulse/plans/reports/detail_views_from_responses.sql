WITH totals AS (
    SELECT response_id, string_split(page, '/')[4] AS lo_cuid, CAST(sum(views) AS BIGINT) AS views
    FROM response_counts
    WHERE report = 'detail' AND NOT contains(page, '/unauthorized')
    GROUP BY response_id, lo_cuid
)
SELECT t.*, o.* EXCLUDE (cuid) FROM totals t JOIN named_objects o ON o.cuid = t.lo_cuid
