WITH RECURSIVE fields AS (
    SELECT line_no, CAST(NULL AS VARCHAR) AS field, doc AS value, 'object' AS type
    FROM file_documents
    UNION ALL
    SELECT line_no, concat_ws('.', field, key), member,
        CASE WHEN json_keys(member) = ['$oid'] THEN 'objectId'
            WHEN json_keys(member) = ['$date'] THEN 'date'
            WHEN json_keys(member) = ['$numberLong'] THEN 'long'
            WHEN json_keys(member) = ['$numberInt'] THEN 'int'
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(member)) END
    FROM (
        SELECT line_no, field, unnest(json_keys(value)) AS key,
            unnest(json_extract(value, '$.*')) AS member
        FROM fields WHERE type = 'object'
    )
)
SELECT field, type, count(DISTINCT line_no) AS documents,
    count(DISTINCT line_no) / (SELECT count(*) FROM file_documents) AS share
FROM fields
WHERE field IS NOT NULL
GROUP BY field, type
