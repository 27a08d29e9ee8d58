"""Declared schemas of the input tables."""

_AUTHOR = "struct<username:string,name:string>"

SCHEMAS = {
    "page_views": (
        "event_id bigint, ts timestamp, url string, visitor_id bigint, user_id string,"
        " referrer string, device string, received_at timestamp"
    ),
    "report_responses": (
        "response_id bigint, report string, report_date date, fetched_at timestamp, body string"
    ),
    "learning_objects": (
        "_id string, cuid string, version int, name string, description string, status string,"
        f" author {_AUTHOR}, collection string, topics array<string>, tags array<string>,"
        " children array<string>, updatedAt timestamp"
    ),
    "objects_index": (
        f"_id string, cuid string, version int, name string, status string, author {_AUTHOR},"
        " objectCollection string, topics array<string>, tags array<string>, updatedAt timestamp"
    ),
    "lookups": "_id string, kind string, name string, abvName string, type string",
    "platform_users": (
        "_id string, username string, name string, email string, organization string, bio string"
    ),
    "downloads": (
        "_id string, timestamp timestamp, learningObject struct<cuid:string>, downloadedBy binary"
    ),
    "ratings": "_id string, value int, comment string, user string, source string, date timestamp",
    "submissions": "_id string, learningObjectId string, collection string, timestamp string",
    "file_exports": "line_no bigint, line string",
    "directory_users": (
        "_id string, name string, email string, organization string, accessGroups array<string>"
    ),
    "directory_resources": (
        "_id string, name string, status string, url string, notes string,"
        " organizations array<string>, category string"
    ),
}

# Maps each table that makes up ``lookups`` to its ``kind``. They may be stored separately.
LOOKUP_TABLES = {
    "topics": "topic",
    "tags": "tag",
    "organizations": "organization",
    "collections": "collection",
}

# Columns, across all tables, that hold document IDs or arrays of them.
ID_COLUMNS = (
    "_id",
    "topics",
    "tags",
    "organization",
    "organizations",
    "user",
    "user_id",
    "source",
    "learningObjectId",
    "downloadedBy",
)

# Search index fields that identify an object's page and whether it is public.
INDEX_PAGES_SCHEMA = "cuid string, status string, author struct<username:string>"

# Analytics response fields that the jobs read.
RESPONSE_BODY_SCHEMA = (
    "struct<error:string,rows:array<struct<dimensionValues:array<struct<value:string>>,"
    "metricValues:array<struct<value:string>>>>>"
)
