WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY cuid) AS users
    FROM (
        SELECT DISTINCT user_id, cuid FROM download_facts
        WHERE user_id IS NOT NULL AND cuid IS NOT NULL
    )
),
pairs AS (
    SELECT a.cuid, b.cuid AS other_cuid, count(*) AS shared_users,
        count(*) / (a.users + b.users - count(*)) AS jaccard
    FROM taken a JOIN taken b ON a.user_id = b.user_id AND a.cuid <> b.cuid
    GROUP BY a.cuid, b.cuid, a.users, b.users
    HAVING count(*) >= 2
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY cuid ORDER BY shared_users DESC, other_cuid) AS INTEGER) AS rank
FROM pairs
QUALIFY rank <= 5
