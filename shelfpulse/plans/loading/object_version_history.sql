SELECT _id, cuid, version, status, lag(status) OVER life AS previous_status,
    created_at AS valid_from, lead(created_at) OVER life AS valid_to,
    lead(_id) OVER life IS NULL AS is_newest
FROM learning_objects JOIN id_times USING (_id)
WHERE cuid IS NOT NULL
WINDOW life AS (PARTITION BY cuid ORDER BY created_at, _id)
