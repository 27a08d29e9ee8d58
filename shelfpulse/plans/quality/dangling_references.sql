WITH links(reference, ids, targets) AS (
    VALUES
    ('learning_objects.topics', (SELECT flatten(list(topics)) FROM learning_objects),
        (SELECT list(_id) FROM lookups WHERE kind = 'topic')),
    ('learning_objects.tags', (SELECT flatten(list(tags)) FROM learning_objects),
        (SELECT list(_id) FROM lookups WHERE kind = 'tag')),
    ('directory_users.organization', (SELECT list(organization) FROM directory_users),
        (SELECT list(_id) FROM lookups WHERE kind = 'organization')),
    ('directory_resources.organizations',
        (SELECT flatten(list(organizations)) FROM directory_resources),
        (SELECT list(_id) FROM lookups WHERE kind = 'organization')),
    ('objects_index.cuid', (SELECT list(cuid) FROM objects_index),
        (SELECT list(cuid) FROM learning_objects)),
    ('downloads.learningObject.cuid', (SELECT list(cuid) FROM download_facts),
        (SELECT list(cuid) FROM learning_objects)),
    ('ratings.source', (SELECT list(source) FROM ratings),
        (SELECT list(_id) FROM learning_objects)),
    ('submissions.learningObjectId', (SELECT list(learningObjectId) FROM submissions),
        (SELECT list(_id) FROM learning_objects)),
    ('ratings.user', (SELECT list("user") FROM ratings), (SELECT list(_id) FROM platform_users))
),
checked AS (
    SELECT reference, coalesce(ids, []) AS used, list_filter(used, lambda id:
        id IS NOT NULL AND NOT list_contains(coalesce(targets, []), id)) AS lost
    FROM links
)
SELECT reference, len(used) AS total, len(used) - list_count(used) AS missing,
    len(lost) AS dangling, len(list_distinct(lost)) AS dangling_ids
FROM checked
