SELECT source, "user", _id AS rating_id, value, comment, date
FROM ratings
WHERE source IS NOT NULL AND "user" IS NOT NULL AND value BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY source, "user" ORDER BY date DESC NULLS LAST, _id DESC) = 1
