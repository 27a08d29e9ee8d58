WITH made AS (
    SELECT table_name, CAST(date_trunc('month', created_on) AS DATE) AS made_in
    FROM (
        SELECT 'platform_users' AS table_name, _id FROM platform_users
        UNION ALL SELECT 'directory_users', _id FROM directory_users
        UNION ALL SELECT 'directory_resources', _id FROM directory_resources
    ) JOIN id_times USING (_id)
),
months AS (
    SELECT table_name,
        CAST(unnest(generate_series(min(made_in), max(made_in), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM made GROUP BY table_name
)
SELECT table_name, month, count(*) FILTER (made_in = month) AS created,
    count(*) FILTER (made_in <= month) AS total
FROM months JOIN made USING (table_name)
GROUP BY table_name, month
