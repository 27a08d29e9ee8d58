SELECT organization_id, year,
    CASE WHEN l._id IS NULL THEN 'Unknown Organization (' || organization_id || ')'
        ELSE l.name END AS name,
    l.type, downloads, downloaders, objects
FROM (
    SELECT organization_id, CAST(year(day) AS INTEGER) AS year, count(*) AS downloads,
        count(DISTINCT user_id) AS downloaders, count(DISTINCT cuid) AS objects
    FROM download_facts LEFT JOIN (
        SELECT DISTINCT p._id AS user_id, d.organization AS organization_id
        FROM platform_users p JOIN directory_users d
            ON lower(trim(p.email, ' ')) = lower(trim(d.email, ' '))
        WHERE trim(p.email, ' ') <> '' AND d.organization IS NOT NULL
    ) USING (user_id)
    GROUP BY ALL
)
LEFT JOIN lookups l ON l.kind = 'organization' AND l._id = organization_id
