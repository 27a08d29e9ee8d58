SELECT collection,
    (SELECT count(*) FROM landing_views v WHERE v.collection = c.collection) AS landing_views,
    (SELECT count(DISTINCT visitor_id) FROM landing_views v WHERE v.collection = c.collection)
        AS visitors,
    (SELECT count(DISTINCT cuid) FROM released_index WHERE objectCollection = c.collection)
        AS released_objects,
    (SELECT count(DISTINCT d._id) FROM download_facts d JOIN released_index USING (cuid)
        WHERE objectCollection = c.collection) AS downloads,
    (SELECT count(*) FROM submissions s WHERE s.collection = c.collection) AS submissions
FROM collection_names c
