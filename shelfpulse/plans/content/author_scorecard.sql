WITH taken AS (
    SELECT author.username AS username, cuid, status, d._id AS download_id, user_id,
        count(d._id) OVER (PARTITION BY cuid) AS cuid_downloads
    FROM current_objects LEFT JOIN download_facts d USING (cuid)
    WHERE author.username IS NOT NULL
)
SELECT username, count(DISTINCT cuid) AS objects,
    count(DISTINCT cuid) FILTER (status = 'released') AS released_objects,
    count(download_id) AS downloads, count(DISTINCT user_id) AS downloaders,
    first(cuid ORDER BY cuid_downloads DESC, cuid) FILTER (cuid_downloads > 0) AS top_cuid,
    rank() OVER (ORDER BY count(download_id) DESC) AS rank
FROM taken
GROUP BY username
