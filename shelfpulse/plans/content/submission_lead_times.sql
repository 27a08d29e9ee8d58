WITH leads AS (
    SELECT s.collection, CAST(year(parsed_date) AS INTEGER) AS year,
        parsed_date - created_on AS days
    FROM submission_dates s
    LEFT JOIN learning_objects o ON o._id = s.learningObjectId
    LEFT JOIN id_times t ON t._id = o._id
)
SELECT collection, year, count(*) AS submissions, count(days) AS timed, median(days) AS median_days,
    CAST(max(days) AS INTEGER) AS max_days
FROM leads
GROUP BY collection, year
