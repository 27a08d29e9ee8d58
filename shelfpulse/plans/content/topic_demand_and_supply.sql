SELECT kind, _id AS id, name, released_objects, filter_views, visitors,
    filter_views / nullif(released_objects, 0) AS views_per_object
FROM lookups l,
LATERAL (
    SELECT count(DISTINCT cuid) AS released_objects FROM released_index
    WHERE list_contains(CASE l.kind WHEN 'topic' THEN topics ELSE tags END, l._id)),
LATERAL (
    SELECT count(DISTINCT event_id) AS filter_views, count(DISTINCT visitor_id) AS visitors
    FROM views JOIN params p USING (url)
    WHERE path = '/browse' AND p.name = l.kind || 's' AND p.value = l._id)
WHERE kind IN ('topic', 'tag')
