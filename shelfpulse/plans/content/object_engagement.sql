SELECT *, downloads / nullif(views, 0) AS downloads_per_view
FROM (
    SELECT c.cuid, c.name, c.status, v.*, d.*, r.*
    FROM current_objects c,
    LATERAL (
        SELECT count(*) AS views, count(DISTINCT visitor_id) AS visitors
        FROM views WHERE cuid = c.cuid) v,
    LATERAL (
        SELECT count(*) AS downloads, count(DISTINCT user_id) AS downloaders
        FROM download_facts WHERE cuid = c.cuid) d,
    LATERAL (
        SELECT count(*) AS ratings, avg(value) AS avg_rating
        FROM ratings JOIN learning_objects o ON o._id = source
        WHERE o.cuid = c.cuid AND value BETWEEN 1 AND 5) r
)
