SELECT url, name, list(value ORDER BY place) AS param_values
FROM params SEMI JOIN page_views USING (url)
GROUP BY url, name
