SELECT *, n_rows = 0 AS is_empty
FROM (
    SELECT 'objects_index' AS table_name, count(*) AS n_rows FROM objects_index
    UNION ALL SELECT 'platform_users', count(*) FROM platform_users
    UNION ALL SELECT 'downloads', count(*) FROM downloads
    UNION ALL SELECT 'ratings', count(*) FROM ratings
    UNION ALL SELECT 'submissions', count(*) FROM submissions
    UNION ALL SELECT 'directory_users', count(*) FROM directory_users
    UNION ALL SELECT 'topics', count(*) FROM lookups WHERE kind = 'topic'
    UNION ALL SELECT 'tags', count(*) FROM lookups WHERE kind = 'tag'
    UNION ALL SELECT 'organizations', count(*) FROM lookups WHERE kind = 'organization'
    UNION ALL SELECT 'collections', count(*) FROM lookups WHERE kind = 'collection'
)
