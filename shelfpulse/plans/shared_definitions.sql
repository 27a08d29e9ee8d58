WITH
views AS (
    SELECT *,
        CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
        CASE WHEN NOT contains(path, '/unauthorized')
            THEN nullif(regexp_extract(path, '^/details/[^/]+/([^/]+)', 1), '') END AS cuid,
        CASE WHEN path = '/browse' THEN 'browse'
            WHEN path LIKE '/details/%' THEN 'detail'
            WHEN path LIKE '/c/%' OR path LIKE '/collections/%' THEN 'collection'
            ELSE 'other' END AS section
    FROM (SELECT DISTINCT *, string_split(url, '?')[1] AS path FROM page_views)
),
reported_views AS (
    SELECT * FROM views WHERE day BETWEEN DATE '2015-08-14' AND DATE '2025-03-01'
),
session_views AS (
    SELECT *, CAST(sum(opens) OVER (PARTITION BY visitor_id ORDER BY step) AS BIGINT) AS session_no
    FROM (
        SELECT *, row_number() OVER visit AS step,
            CASE WHEN ts <= lag(ts) OVER visit + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
        FROM views
        WHERE visitor_id IS NOT NULL
        WINDOW visit AS (PARTITION BY visitor_id ORDER BY ts, event_id)
    )
),
response_counts AS (
    SELECT response_id, CAST(place - 1 AS INTEGER) AS position, report, report_date, fetched_at,
        page, TRY_CAST(metric AS BIGINT) AS views
    FROM (
        SELECT *, json_extract_string(element, '$.dimensionValues[0].value') AS page,
            json_extract_string(element, '$.metricValues[0].value') AS metric
        FROM (
            SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
            FROM (
                SELECT DISTINCT response_id, report, report_date, fetched_at,
                    json_extract(CASE WHEN json_valid(body) THEN body END, '$.rows[*]') AS elements
                FROM report_responses
            )
        )
    )
    WHERE page IS NOT NULL AND regexp_full_match(metric, '[0-9]{1,12}')
),
newest_response_counts AS (
    SELECT * FROM response_counts
    QUALIFY row_number() OVER (
        PARTITION BY report, report_date, page
        ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
),
raw_params AS (
    SELECT url, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT url, string_split(regexp_extract(
            regexp_replace(url, '[\t\r\n]', '', 'g'), '^[^?#]*\?([^#]*)', 1), '&') AS pieces
        FROM (SELECT url FROM page_views UNION SELECT page FROM response_counts)
    )
),
-- Each side of a parameter is cut into characters and into complete or broken UTF-8 sequences.
params AS (
    SELECT url, place, sides[1] AS name, sides[2] AS value
    FROM (
        SELECT url, place, list_transform(
            [left(piece, strpos(piece, '=') - 1), substr(piece, strpos(piece, '=') + 1)],
            lambda side: coalesce(array_to_string(list_transform(
                regexp_extract_all(replace(side, '+', ' '),
                    '(?is)%(?:c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]'
                    || '|%(?:e0%[ab]|ed%[89]|e[1-9abcef]%[89ab])[0-9a-f](?:%[89ab][0-9a-f])?'
                    || '|%(?:f0%[9ab]|f[1-3]%[89ab]|f4%8)[0-9a-f](?:%[89ab][0-9a-f]){0,2}'
                    || '|%[0-9a-f]{2}|[^%]+|%'),
                lambda unit: CASE WHEN unit LIKE '\%_%' ESCAPE '\'
                    THEN coalesce(try(url_decode(unit)), chr(65533)) ELSE unit END), ''), '')
        ) AS sides
        FROM raw_params
        WHERE regexp_matches(piece, '(?s)=.')
    )
),
search_texts AS (
    SELECT url, arg_min(value, place) AS text FROM params WHERE name = 'text' GROUP BY url
),
searches AS (
    SELECT *, trim(regexp_replace(lower(text), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS term
    FROM views JOIN search_texts USING (url)
    WHERE path = '/browse' AND term <> ''
),
names AS (
    SELECT
        map_from_entries(list((_id, name)) FILTER (kind = 'topic')) AS topic_names,
        map_from_entries(list((_id, name)) FILTER (kind = 'tag')) AS tag_names,
        map_from_entries(list((_id, name)) FILTER (kind = 'organization')) AS organization_names
    FROM lookups
),
facet_lists AS (
    SELECT url,
        list(value ORDER BY place) FILTER (name = 'topics') AS topics,
        list(value ORDER BY place) FILTER (name = 'tags') AS tags,
        list(name || '=' || value ORDER BY place)
            FILTER (name NOT IN ('text', 'currPage', 'topics', 'tags')) AS other_params
    FROM params GROUP BY url
),
facet_names AS (
    SELECT origin, id,
        CASE WHEN len(topics) = 0 THEN ['No Topic'] ELSE list_transform(topics, lambda topic:
            CASE WHEN map_contains(topic_names, topic) THEN topic_names[topic]
                ELSE 'Unknown Topic (' || coalesce(topic, 'None') || ')' END) END AS topics,
        list_transform(tags, lambda tag:
            CASE WHEN map_contains(tag_names, tag) THEN tag_names[tag]
                ELSE 'Unknown Tag (' || coalesce(tag, 'None') || ')' END) AS tags
    FROM names, (
        SELECT 'object' AS origin, _id AS id, topics, tags FROM learning_objects
        UNION ALL SELECT 'index', _id, topics, tags FROM objects_index
        UNION ALL SELECT 'url', url, topics, tags FROM facet_lists
    )
),
named_objects AS (
    SELECT o.* REPLACE (n.topics AS topics, n.tags AS tags)
    FROM learning_objects o JOIN facet_names n ON n.origin = 'object' AND n.id = o._id
),
browse_rows AS (
    SELECT u.url, t.value AS text, p.value AS currPage, n.topics, n.tags,
        coalesce(f.other_params, []) AS other_params
    FROM (SELECT DISTINCT url FROM raw_params) u
    LEFT JOIN params t ON t.url = u.url AND t.name = 'text'
    LEFT JOIN params p ON p.url = u.url AND p.name = 'currPage'
    LEFT JOIN facet_lists f ON f.url = u.url
    LEFT JOIN facet_names n ON n.origin = 'url' AND n.id = u.url
    WHERE contains(u.url, '?') AND NOT regexp_matches(u.url, 'amp;|[?&]_x_')
),
released_index AS (
    SELECT *, author.username AS username,
        '/details/' || coalesce(author.username, 'None') || '/' || coalesce(cuid, 'None') AS path
    FROM objects_index WHERE status = 'released'
),
current_objects AS (
    SELECT * FROM learning_objects WHERE cuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cuid ORDER BY version DESC NULLS LAST, _id DESC) = 1
),
collection_names AS (
    SELECT DISTINCT abvName AS collection FROM lookups
    WHERE kind = 'collection' AND abvName IS NOT NULL
),
landing_views AS (
    SELECT * FROM views JOIN collection_names
        ON path IN ('/c/' || collection, '/collections/' || collection)
),
id_times AS (
    SELECT _id, to_timestamp(TRY_CAST('0x' || left(_id, 8) AS BIGINT)) AS created_at,
        CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_on
    FROM (
        SELECT _id FROM learning_objects UNION SELECT _id FROM platform_users
        UNION SELECT _id FROM directory_users UNION SELECT _id FROM directory_resources
    )
    WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}')
),
download_facts AS (
    SELECT _id, timestamp, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
        learningObject.cuid AS cuid,
        CASE WHEN octet_length(downloadedBy) = 12 THEN lower(hex(downloadedBy)) END AS user_id
    FROM downloads
),
file_documents AS (
    SELECT line_no, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM file_exports
    WHERE json_type(doc) = 'OBJECT'
),
files AS (
    SELECT lower(doc ->> '$._id."$oid"') AS _id,
        CASE json_type(doc, '$.name') WHEN 'VARCHAR' THEN doc ->> '$.name' END AS name,
        CASE json_type(doc, '$.extension')
            WHEN 'VARCHAR' THEN doc ->> '$.extension' END AS extension,
        TRY_CAST(regexp_extract(
            CASE WHEN json_type(doc, '$.size') IN ('BIGINT', 'UBIGINT') THEN doc ->> '$.size'
                ELSE coalesce(doc ->> '$.size."$numberLong"', doc ->> '$.size."$numberInt"') END,
            '^-?[0-9]+$') AS BIGINT) AS size,
        lower(CASE json_type(doc, '$.learningObjectId')
            WHEN 'VARCHAR' THEN doc ->> '$.learningObjectId'
            ELSE doc ->> '$.learningObjectId."$oid"' END) AS learningObjectId,
        coalesce(
            try(epoch_ms(CAST(doc ->> '$.uploaded.at."$date"."$numberLong"' AS BIGINT))
                AT TIME ZONE 'UTC'),
            TRY_CAST(regexp_extract(doc ->> '$.uploaded.at."$date"', '^.*T.*(Z|[+-][0-9:]+)$')
                AS TIMESTAMPTZ)) AS uploaded_at,
        lower(CASE json_type(doc, '$.uploaded.by')
            WHEN 'VARCHAR' THEN doc ->> '$.uploaded.by'
            ELSE doc ->> '$.uploaded.by."$oid"' END) AS uploaded_by
    FROM file_documents
    WHERE regexp_full_match(doc ->> '$._id."$oid"', '[0-9a-fA-F]{24}')
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY line_no DESC) = 1
),
submission_dates AS (
    SELECT * EXCLUDE (text, ordinal), CASE
        WHEN text LIKE '0000%' THEN NULL
        WHEN regexp_full_match(text, '\d{8}') THEN CAST(try_strptime(text, '%Y%m%d') AS DATE)
        WHEN regexp_full_match(text, '\d{4}-\d{3}') AND strftime(ordinal, '%Y-%j') = text
            THEN ordinal
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d'
                || '(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
            THEN TRY_CAST(left(text, 10) AS DATE) END AS parsed_date
    FROM (
        SELECT *, regexp_replace(timestamp, '(\+\d\d:\d\d)Z$', '\1') AS text,
            try(CAST(strptime(timestamp, '%Y-%j') AS DATE)) AS ordinal
        FROM submissions
    )
)
