SELECT string_split(path, '/')[-1] AS collection, count(*) AS views
FROM landing_views SEMI JOIN reported_views USING (event_id)
GROUP BY path
