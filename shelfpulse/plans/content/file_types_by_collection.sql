SELECT collection, nullif(regexp_replace(lower(extension), '^\.', ''), '') AS file_type,
    count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY collection) AS share
FROM files LEFT JOIN learning_objects o ON o._id = learningObjectId
GROUP BY collection, file_type
