SELECT u._id, u.name AS "Name", email AS "Email",
    CASE WHEN o._id IS NOT NULL THEN o.name
        ELSE 'Unknown Organization (' || u.organization || ')' END AS "Organization",
    accessGroups AS "Access", created_at AS createdAt
FROM directory_users u
LEFT JOIN lookups o ON o.kind = 'organization' AND o._id = u.organization
LEFT JOIN id_times t ON t._id = u._id
