SELECT timestamp AS "Timestamp", cuid, user_id AS downloadedBy FROM download_facts
