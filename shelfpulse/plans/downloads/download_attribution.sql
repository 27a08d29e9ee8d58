WITH campaigns AS (
    SELECT url, arg_min(value, place) AS campaign
    FROM params WHERE name = 'utm_campaign' GROUP BY url
),
touches AS (
    SELECT event_id, user_id, ts,
        coalesce('campaign:' || lower(campaign), 'referrer:' || lower(referrer)) AS channel
    FROM views LEFT JOIN campaigns USING (url)
    WHERE campaign IS NOT NULL OR referrer <> ''
)
SELECT _id, cuid, event_id, coalesce(channel, 'direct') AS channel
FROM download_facts d LEFT JOIN touches t
    ON t.user_id = d.user_id AND ts BETWEEN timestamp - INTERVAL 168 HOUR AND timestamp
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ts DESC, event_id DESC) = 1
