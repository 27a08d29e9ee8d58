SELECT _id, cuid, version, name, status, author, objectCollection AS collection, n.topics, n.tags,
    updatedAt
FROM objects_index JOIN facet_names n ON n.origin = 'index' AND n.id = _id
