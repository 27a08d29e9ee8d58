SELECT day, cuid, count(*) AS views
FROM views v SEMI JOIN released_index r
    ON r.cuid = v.cuid AND r.username = string_split(v.path, '/')[3]
GROUP BY day, cuid
