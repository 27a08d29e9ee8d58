WITH ranges(date_range, start_date, end_date) AS (
    VALUES ('2015-08-14..today', DATE '2015-08-14', DATE '2025-03-01'),
        ('30daysAgo..yesterday', DATE '2025-01-30', DATE '2025-02-28'),
        ('7daysAgo..today', DATE '2025-02-22', DATE '2025-03-01'),
        ('yesterday..yesterday', DATE '2025-02-28', DATE '2025-02-28'),
        ('2024-11-03..2024-11-03', DATE '2024-11-03', DATE '2024-11-03')
)
SELECT date_range, start_date, end_date, path, count(*) AS views
FROM views JOIN ranges
    ON CAST(ts AT TIME ZONE 'America/New_York' AS DATE) BETWEEN start_date AND end_date
WHERE url IS NOT NULL
GROUP BY ALL
