SELECT u._id, u.organization,
    coalesce(list(DISTINCT p._id ORDER BY p._id) FILTER (p._id IS NOT NULL), []) AS platform_ids,
    count(d._id) AS downloads
FROM directory_users u
LEFT JOIN platform_users p ON lower(trim(p.email, ' ')) = nullif(lower(trim(u.email, ' ')), '')
LEFT JOIN download_facts d ON d.user_id = p._id
GROUP BY u._id, u.organization
