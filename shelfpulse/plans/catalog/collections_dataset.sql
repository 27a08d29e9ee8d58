SELECT _id, name, abvName FROM lookups WHERE kind = 'collection'
