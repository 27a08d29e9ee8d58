WITH RECURSIVE links AS (
    SELECT * FROM (SELECT cuid AS parent, unnest(children) AS child FROM current_objects)
    WHERE child IN (SELECT cuid FROM current_objects)
),
reached(root, node, hops) USING KEY (root, node) AS (
    SELECT cuid, cuid, 0 FROM current_objects
    UNION ALL
    SELECT DISTINCT root, child, hops + 1
    FROM reached r JOIN links ON parent = node
    WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.root = r.root AND seen.node = child)
),
counts AS (SELECT cuid AS node, count(*) AS downloads FROM download_facts GROUP BY cuid)
SELECT root AS cuid, count(*) - 1 AS descendants, max(hops) AS depth,
    coalesce(max(downloads) FILTER (hops = 0), 0) AS own_downloads,
    CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads
FROM reached LEFT JOIN counts USING (node)
GROUP BY root
