SELECT * FROM (
    SELECT cuid,
        (SELECT max(ts) FROM views v WHERE v.cuid = r.cuid AND day < DATE '2025-03-01')
            AS last_view,
        (SELECT max(timestamp) FROM download_facts d
            WHERE d.cuid = r.cuid AND day < DATE '2025-03-01') AS last_download
    FROM (SELECT DISTINCT cuid FROM released_index WHERE cuid IS NOT NULL) r
)
WHERE (greatest(last_view, last_download) >= TIMESTAMPTZ '2024-12-01 00:00:00+00') IS NOT TRUE
