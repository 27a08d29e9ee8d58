WITH counts AS (
    SELECT topic_id, l.name AS topic, CAST(year(day) AS INTEGER) AS year, cuid,
        count(*) AS downloads
    FROM (SELECT DISTINCT cuid, unnest(topics) AS topic_id FROM released_index)
    JOIN lookups l ON l.kind = 'topic' AND l._id = topic_id
    JOIN download_facts USING (cuid)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY topic_id, year ORDER BY downloads DESC, cuid) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 10
