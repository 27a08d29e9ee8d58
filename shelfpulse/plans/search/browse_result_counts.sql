WITH requests AS (
    SELECT
        list_sort(list_distinct(coalesce(flatten(words), []))) AS words,
        list_sort(list_distinct(coalesce(topics, []))) AS topics,
        list_sort(list_distinct(coalesce(tags, []))) AS tags,
        count(*) AS views
    FROM views LEFT JOIN (
        SELECT url,
            list(regexp_extract_all(lower(value), '[\p{L}\p{Nd}]+'))
                FILTER (name = 'text') AS words,
            list(value) FILTER (name = 'topics') AS topics,
            list(value) FILTER (name = 'tags') AS tags
        FROM params GROUP BY url
    ) USING (url)
    WHERE path = '/browse' GROUP BY ALL
),
offers AS MATERIALIZED (
    SELECT cuid, topics, tags,
        regexp_extract_all(lower(coalesce(name, '')), '[\p{L}\p{Nd}]+') AS words
    FROM released_index
)
SELECT r.*, count(DISTINCT cuid) AS results
FROM requests r LEFT JOIN offers o
    ON list_has_all(o.words, r.words)
    AND (len(r.topics) = 0 OR list_has_any(o.topics, r.topics))
    AND (len(r.tags) = 0 OR list_has_any(o.tags, r.tags))
GROUP BY ALL
