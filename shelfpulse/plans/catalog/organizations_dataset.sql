SELECT name AS "Name", type AS "Type" FROM lookups WHERE kind = 'organization'
