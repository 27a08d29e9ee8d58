SELECT response_id, string_split(page, '/')[-1] AS collection, views
FROM response_counts
WHERE report = 'collection'
