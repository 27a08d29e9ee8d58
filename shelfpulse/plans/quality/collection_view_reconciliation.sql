WITH paths AS (
    SELECT path, string_split(path, '/')[2] IN ('c', 'collections') AS on_route,
        string_split(path, '/')[3] AS name, count(*) AS views
    FROM views WHERE path ILIKE '/c/%' OR path ILIKE '/collections/%' GROUP BY path
)
SELECT path,
    CASE WHEN path IN (SELECT path FROM landing_views) THEN 'counted'
        WHEN on_route AND name IN (SELECT collection FROM collection_names) THEN 'sub_page'
        WHEN lower(name) IN (SELECT lower(collection) FROM collection_names) THEN 'wrong_case'
        ELSE 'unknown_name' END AS outcome,
    views
FROM paths
