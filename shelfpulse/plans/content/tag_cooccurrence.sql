WITH tagged AS (
    SELECT cuid, tag, name, count(*) OVER (PARTITION BY tag) AS uses
    FROM (SELECT DISTINCT cuid, unnest(tags) AS tag FROM released_index WHERE cuid IS NOT NULL)
    JOIN lookups ON kind = 'tag' AND _id = tag
)
SELECT a.tag AS tag_a, b.tag AS tag_b, a.name AS name_a, b.name AS name_b, count(*) AS objects,
    count(*) * (SELECT count(DISTINCT cuid) FROM released_index) / (a.uses * b.uses) AS lift
FROM tagged a JOIN tagged b ON a.cuid = b.cuid AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.name, b.name, a.uses, b.uses
