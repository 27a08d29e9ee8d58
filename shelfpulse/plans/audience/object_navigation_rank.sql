WITH RECURSIVE nodes AS (
    SELECT cuid, count(*) OVER () AS n FROM (SELECT DISTINCT cuid FROM views WHERE cuid IS NOT NULL)
),
moves AS (
    SELECT cuid AS origin, lead(cuid) OVER visit AS target
    FROM views WHERE cuid IS NOT NULL AND visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY ts, event_id)
    QUALIFY lead(ts) OVER visit <= ts + INTERVAL 30 MINUTE AND target <> origin
),
edges AS (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM moves GROUP BY origin, target
),
ranks AS (
    SELECT 0 AS iteration, cuid, n, CAST(1 / n AS DOUBLE) AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, cuid, n, 0.15 / n + 0.85 * (coalesce(sent, 0) + coalesce(unsent, 0) / n)
    FROM ranks
    LEFT JOIN (
        SELECT target AS cuid, sum(score * share) AS sent
        FROM ranks JOIN edges ON origin = ranks.cuid GROUP BY target) USING (cuid),
    (SELECT sum(score) AS unsent FROM ranks ANTI JOIN edges ON origin = cuid)
    WHERE iteration < 20
)
SELECT cuid, score FROM ranks WHERE iteration = 20
