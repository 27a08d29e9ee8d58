SELECT browse_rows.*, visits
FROM browse_rows JOIN (SELECT url, count(*) AS visits FROM reported_views GROUP BY url) USING (url)
WHERE url ILIKE '%browse%' AND url NOT ILIKE '%localhost%'
