WITH terms AS (
    SELECT term, count(*) AS searches,
        list_transform(range(length(term)), lambda i: left(term, i) || substr(term, i + 2)) AS cuts
    FROM searches GROUP BY term
)
SELECT t.term, t.searches, s.term AS suggestion, s.searches AS suggestion_searches
FROM terms t JOIN terms s
    ON s.searches >= 3 * t.searches AND abs(length(s.term) - length(t.term)) <= 1
WHERE list_contains(t.cuts, s.term) OR list_contains(s.cuts, t.term)
    OR len(list_filter(t.cuts, lambda cut, i: cut = s.cuts[i])) > 0
QUALIFY row_number() OVER (PARTITION BY t.term ORDER BY s.searches DESC, s.term) = 1
