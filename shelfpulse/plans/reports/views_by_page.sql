SELECT 'pagePathPlusQueryString' AS dimension, url AS page, count(*) AS views
FROM views WHERE url IS NOT NULL GROUP BY url
UNION ALL
SELECT 'pagePath', path, count(*) FROM views WHERE url IS NOT NULL GROUP BY path
