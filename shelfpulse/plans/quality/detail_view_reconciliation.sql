SELECT path,
    CASE WHEN NOT EXISTS (FROM released_index r WHERE contains(lower(p.path), lower(r.path)))
            THEN 'not_released'
        WHEN contains(path, '/unauthorized') THEN 'error_page'
        WHEN NOT EXISTS (FROM learning_objects o WHERE o.cuid = string_split(p.path, '/')[4])
            THEN 'no_object'
        WHEN EXISTS (FROM released_index r WHERE starts_with(p.path || '/', r.path || '/'))
            THEN 'counted_exact'
        ELSE 'counted_loose' END AS outcome,
    views
FROM (SELECT path, count(*) AS views FROM views WHERE path ILIKE '%/details/%' GROUP BY path) p
