WITH versions AS (
    SELECT _id, cuid, version, created_at FROM learning_objects JOIN id_times USING (_id)
    WHERE cuid IS NOT NULL
),
credited AS (
    SELECT v._id, timestamp
    FROM download_facts d JOIN versions v ON v.cuid = d.cuid AND created_at <= timestamp
    QUALIFY row_number() OVER (PARTITION BY d._id ORDER BY created_at DESC, v._id DESC) = 1
)
SELECT versions.*, count(timestamp) AS downloads, min(timestamp) AS first_download,
    max(timestamp) AS last_download
FROM versions LEFT JOIN credited USING (_id)
GROUP BY ALL
