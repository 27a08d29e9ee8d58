WITH members AS (
    SELECT _id AS user_id, CAST(date_trunc('month', created_on) AS DATE) AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM platform_users JOIN id_times USING (_id)
)
SELECT cohort, CAST(date_diff('month', cohort, day) AS INTEGER) AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size,
    count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN download_facts USING (user_id)
WHERE day >= cohort
GROUP BY cohort, months_since, cohort_size
