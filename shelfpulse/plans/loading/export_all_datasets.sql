SELECT 'users_dataset' AS dataset, count(*) AS n_rows FROM platform_users
UNION ALL SELECT 'collections_dataset', count(*) FROM lookups WHERE kind = 'collection'
UNION ALL SELECT 'organizations_dataset', count(*) FROM lookups WHERE kind = 'organization'
UNION ALL SELECT 'files_dataset', count(*) FROM files
UNION ALL SELECT 'learning_objects_dataset', count(*) FROM learning_objects
UNION ALL SELECT 'learning_objects_indexed', count(*) FROM objects_index
UNION ALL SELECT 'downloads_dataset', count(*) FROM downloads
UNION ALL SELECT 'submissions_dataset', count(*) FROM submissions
UNION ALL SELECT 'directory_users_dataset', count(*) FROM directory_users
UNION ALL SELECT 'directory_resources_dataset', count(*) FROM directory_resources
UNION ALL SELECT 'ratings_dataset', count(*) FROM ratings
