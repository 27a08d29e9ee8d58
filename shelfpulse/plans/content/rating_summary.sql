WITH latest AS (
    SELECT cuid, value
    FROM ratings r JOIN learning_objects o ON o._id = r.source
    WHERE value BETWEEN 1 AND 5 AND "user" IS NOT NULL AND cuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cuid, "user" ORDER BY date DESC NULLS LAST, r._id DESC) = 1
)
SELECT cuid, count(*) AS raters, avg(value) AS avg_rating, median(value) AS median_rating,
    [count(*) FILTER (value = 1), count(*) FILTER (value = 2), count(*) FILTER (value = 3),
        count(*) FILTER (value = 4), count(*) FILTER (value = 5)] AS stars
FROM latest
GROUP BY cuid
