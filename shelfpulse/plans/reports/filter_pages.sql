SELECT url, count(*) AS views
FROM views
WHERE (url ILIKE '%browse%' AND url NOT ILIKE '%localhost%')
    OR regexp_full_match(url, '/(c|collections)/[a-z0-9]+')
    OR regexp_full_match(url, '(?i)/details/[^/]+/[^/]+/[0-9]+')
GROUP BY url
