WITH ids AS (
    SELECT _id AS id FROM lookups WHERE kind = 'organization'
    UNION SELECT organization FROM directory_users
    UNION SELECT unnest(organizations) FROM directory_resources
)
SELECT id AS organization_id,
    CASE WHEN l._id IS NULL THEN 'Unknown Organization (' || id || ')' ELSE l.name END AS name,
    l.type, (SELECT count(*) FROM directory_users WHERE organization = id) AS users, r.*
FROM ids LEFT JOIN lookups l ON l.kind = 'organization' AND l._id = id,
LATERAL (
    SELECT count(*) AS resources, count(*) FILTER (status = 'active') AS active_resources,
        count(*) FILTER (list_unique(organizations) > 1) AS shared_resources
    FROM directory_resources WHERE list_contains(organizations, id)) r
WHERE id IS NOT NULL
