WITH RECURSIVE seen AS (
    SELECT DISTINCT visitor_id, user_id FROM page_views WHERE visitor_id IS NOT NULL
),
linked(visitor_id, other) AS (
    SELECT visitor_id, visitor_id FROM seen
    UNION
    SELECT linked.visitor_id, b.visitor_id
    FROM linked JOIN seen a ON a.visitor_id = other JOIN seen b ON b.user_id = a.user_id
)
SELECT linked.visitor_id, min(other) AS group_id, count(DISTINCT other) AS group_visitors,
    count(DISTINCT user_id) AS group_users
FROM linked JOIN seen ON seen.visitor_id = other
GROUP BY linked.visitor_id
