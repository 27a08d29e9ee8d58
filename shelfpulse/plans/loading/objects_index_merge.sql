WITH unchanged AS (
    SELECT * FROM objects_index
    INTERSECT
    SELECT _id, cuid, version, name, status, author, collection, topics, tags, updatedAt
    FROM current_objects
),
stored AS (SELECT cuid, count(*) AS copies FROM objects_index WHERE cuid IS NOT NULL GROUP BY cuid)
SELECT cuid,
    CASE WHEN copies IS NULL THEN 'insert'
        WHEN _id IS NULL THEN 'delete'
        WHEN copies = 1 AND _id IN (SELECT _id FROM unchanged) THEN 'keep'
        ELSE 'update' END AS action,
    coalesce(copies, 0) AS old_rows, _id, version, status
FROM stored FULL JOIN current_objects USING (cuid)
