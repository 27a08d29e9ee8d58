WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY name, value) AS value_views
    FROM (
        SELECT DISTINCT event_id, name, value FROM views JOIN params USING (url)
        WHERE path = '/browse'
    )
)
SELECT name, count(DISTINCT event_id) AS views, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY value_views DESC, value) AS top_value, max(value_views) AS top_value_views
FROM used
GROUP BY name
