WITH searched AS (
    SELECT word, count(DISTINCT event_id) AS searches
    FROM (
        SELECT event_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word
        FROM searches
    )
    GROUP BY word
),
mentions AS (
    SELECT cuid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word
    FROM (
        SELECT cuid, unnest([name, description]) AS text
        FROM learning_objects WHERE status = 'released'
    )
)
SELECT word, searches, count(DISTINCT cuid) AS released_objects, count(cuid) = 0 AS is_gap
FROM searched LEFT JOIN mentions USING (word)
GROUP BY word, searches
