SELECT kind, _id AS id, name FROM lookups WHERE kind IN ('topic', 'tag', 'organization')
