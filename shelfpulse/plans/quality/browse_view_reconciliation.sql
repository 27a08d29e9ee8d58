SELECT url,
    CASE WHEN url ILIKE '%localhost%' THEN 'local_development'
        WHEN NOT contains(url, '?') THEN 'no_query'
        WHEN regexp_matches(url, 'amp;|[?&]_x_') THEN 'mangled'
        ELSE 'counted' END AS outcome,
    count(*) AS views
FROM views
WHERE url ILIKE '%browse%'
GROUP BY url
