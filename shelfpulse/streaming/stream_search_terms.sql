SELECT term, count(*) AS searches, min(ts) AS first_seen, max(ts) AS last_seen
FROM searches
GROUP BY term
