WITH used(reference, kind, id) AS (
    SELECT 'learning_objects.topics', 'topic', unnest(topics) FROM learning_objects
    UNION ALL SELECT 'learning_objects.tags', 'tag', unnest(tags) FROM learning_objects
    UNION ALL SELECT 'directory_users.organization', 'organization', organization
        FROM directory_users
    UNION ALL SELECT 'directory_resources.organizations', 'organization', unnest(organizations)
        FROM directory_resources
)
SELECT reference, id, count(*) AS uses, l._id AS likely_id, l.kind AS likely_kind,
    l.name AS likely_name
FROM used
ANTI JOIN lookups known ON known.kind = used.kind AND known._id = id
LEFT JOIN lookups l ON l._id = lower(trim(id, ' '))
WHERE id IS NOT NULL
GROUP BY ALL
