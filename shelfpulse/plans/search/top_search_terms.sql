WITH counts AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, term, count(*) AS searches,
        count(DISTINCT visitor_id) AS visitors
    FROM searches GROUP BY ALL
)
SELECT *, searches / sum(searches) OVER (PARTITION BY month) AS share,
    CAST(row_number() OVER (PARTITION BY month ORDER BY searches DESC, term) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 50
