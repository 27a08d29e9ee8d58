"""Small synthetic input tables in which almost every row is an edge case.

Keys have low cardinality to force collisions, and timestamps fall on or near the boundaries that
jobs depend on. The malformed JSON, URLs and email addresses are intentional.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.building import at, oid

TOPICS = [oid(n) for n in range(100, 104)]
TAGS = [oid(n) for n in range(110, 116)]
ORGANIZATIONS = [oid(n) for n in range(120, 124)]
COLLECTIONS = ["net", "net2", "c++", "a.b", "Net", "x/y", "", None]
CUIDS = ["c1", "c12", "c2", "C2", "c3", "c4", "c5", "c6", "é7", "c/8", "None", "", None]
USERNAMES = ["ann", "ann", "Ann", "bob", "details", "a/b", "", None]
USERS = [oid(n, at("2024-06-30T23:59:58") + timedelta(seconds=n)) for n in range(6)]
STATUSES = ["released"] * 5 + ["Released", " released", "review", None]
EMAILS = [
    "a@example.org",
    " A@Example.org ",
    "b@example.org",
    "\tb@example.org",
    "",
    " ",
    None,
]
TEXTS = [
    *(
        "web crypto",
        "WEB-2 naïve",
        "",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "null",
    ),
    *(
        "two\nlines",
        "old\r\nbreak",
        "lone\rreturn",
        '""',
        "#hash",
        "\\N",
        "😀 ゼロ ٣",
        None,
    ),
]
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        *("1970-01-01T00:00:00", "2015-08-14T00:00:00", "2024-09-02T00:00:00"),
        *("2024-10-16T18:00:00", "2024-11-03T04:00:00", "2024-11-04T05:00:00"),
        *("2024-12-01T00:00:00", "2025-01-13T00:00:00", "2025-01-20T00:00:00"),
        *("2025-03-01T00:00:00", "2025-03-02T00:00:00"),
    )
]
PARAMS = [
    *(
        "text=web",
        "text=web",
        "text=web",
        "text=WEB+",
        "text=wab",
        "text=we",
        "text=webs",
    ),
    "text=wbe",
    *(
        "text=w%F0%9F%98%80b",
        "text=web++%0B%09crypto",
        "text=+",
        "text=",
        "text",
        "%74ext=web",
    ),
    *(
        "te\txt=na%C3%AFve",
        "text=100%",
        "text=%E2%82",
        "text=%ED%A0%80",
        "Text=other",
        "=bare",
    ),
    *("currPage=1", "currPage=2", "k=a=b", "a.b=1", "url=x", "amp;x=1", "_x_tr_sl=en"),
    "x=1#text=no",
    *(
        "from=LocalHost",
        "utm_campaign=Fall+24",
        "utm_campaign=",
        "topics=gone",
        "tags=gone",
    ),
    *(f"topics={topic}" for topic in TOPICS),
    *(f"tags={tag}" for tag in [*TAGS[:3], TOPICS[0]]),
]
DATE_TEXTS = [
    *(
        "2021-06-09T01:00:00+05:30Z",
        "2021-06-09T01:00:00-05:00Z",
        "2020-366",
        "2021-366",
    ),
    *(
        "2021-000",
        "20240229",
        "20230229",
        "2024-02-30",
        "2024-10-01 23:59",
        "2024-10-01T24:00",
    ),
    *("2024-W01-1", "2024-10-01T10:00:00.123456789+18:00", "2024-10-01T10:00+18:01"),
    *(
        "2024-10-01\n",
        " 2024-10-01",
        "2024-10-01T10:00:60",
        "2024-10-01Z",
        "1458649801695",
    ),
    *("0000-01-01", "2019-01-01", "", None),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    objects = [_random_version(rng, serial) for serial in range(45)]
    version_ids = [row["_id"] for row in objects[:12]] + ["gone", None]
    stale = [{**row, "status": rng.choice(STATUSES)} for row in objects[:6]]
    latest = {row["cuid"]: row for row in sorted(objects[6:], key=_version_sort_key)}
    index = [
        {**row, "objectCollection": row["collection"]}
        for row in [*stale, *latest.values()]
    ]
    responses = [_random_response(rng, response_id) for response_id in range(60)]
    failed = {
        **responses[0],
        "response_id": 60,
        "report_date": date(2024, 9, 5),
        "body": None,
    }
    return {
        "page_views": _random_page_views(rng),
        "report_responses": _with_duplicates(rng, [*responses, failed, failed]),
        "learning_objects": objects,
        "objects_index": [
            *index[:-1],
            {**index[0], "_id": oid(999), "cuid": "deleted"},
        ],
        "lookups": _random_lookups(rng),
        "platform_users": [
            {"_id": user_id, "email": rng.choice(EMAILS), "bio": rng.choice(TEXTS)}
            for user_id in [
                *USERS,
                oid(9, at("2024-12-15T00:00:00")),
                "f" * 24,
                "short",
            ]
        ],
        "downloads": [_random_download(rng, serial) for serial in range(500)],
        "ratings": [
            {
                "_id": oid(serial),
                "value": rng.choice([1, 2, 3, 4, 5, 5, 0, 6, None]),
                "comment": rng.choice(TEXTS),
                "user": rng.choice([*USERS, "gone", None]),
                "source": rng.choice(version_ids),
                "date": rng.choice([*BOUNDARY_TIMESTAMPS[:3], None]),
            }
            for serial in range(150)
        ],
        "submissions": [
            {
                "_id": oid(serial),
                "learningObjectId": rng.choice(version_ids),
                "collection": rng.choice(COLLECTIONS[-3:]),
                "timestamp": text,
            }
            for serial, text in enumerate(DATE_TEXTS * 4)
        ],
        "file_exports": [
            {"line_no": 3 * n, "line": _random_file_line(rng, version_ids)}
            for n in range(150)
        ],
        "directory_users": [
            {
                "_id": _random_id(rng, serial),
                "email": rng.choice(EMAILS),
                "organization": rng.choice([*ORGANIZATIONS, TAGS[0], "", None]),
                "accessGroups": _sample_ids(rng, ["admin"]),
            }
            for serial in range(25)
        ],
        "directory_resources": [
            {
                "_id": _random_id(rng, serial),
                "status": rng.choice(["active", "Active", None]),
                "notes": rng.choice(TEXTS),
                "organizations": _sample_ids(rng, ORGANIZATIONS),
            }
            for serial in range(25)
        ],
    }


def _sample_ids(rng: Random, ids: list) -> list | None:
    sampled_ids = rng.choices([*ids, "gone", None], k=rng.randrange(5))
    return None if rng.random() < 0.1 else sampled_ids


def _random_timestamp(rng: Random) -> datetime:
    minutes = rng.choice([-90, -60, -30, -10, 0, 0, 1, 30, 60, 180])
    boundary = rng.choice(BOUNDARY_TIMESTAMPS)
    micros = rng.choice([-1, 0, 0, 1])
    return boundary + timedelta(minutes=minutes, microseconds=micros)


def _random_id(rng: Random, serial: int) -> str:
    valid_id = oid(0xABC000 + serial, rng.choice(BOUNDARY_TIMESTAMPS[1:]))
    return rng.choice([valid_id] * 8 + [valid_id.upper(), f"bad-{serial}"])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _version_sort_key(row: dict) -> tuple:
    return -1 if row["version"] is None else row["version"], row["_id"]


def _random_version(rng: Random, serial: int) -> dict:
    author = {"username": rng.choice(USERNAMES), "name": rng.choice(TEXTS)}
    return {
        "_id": _random_id(rng, serial),
        "cuid": rng.choice(CUIDS),
        "version": rng.choice([0, 1, 1, 2, None]),
        "name": rng.choice(TEXTS),
        "description": rng.choice(TEXTS),
        "status": rng.choice(STATUSES),
        "author": rng.choice([author] * 8 + [{"username": None, "name": None}, None]),
        "collection": rng.choice(COLLECTIONS),
        "topics": _sample_ids(rng, TOPICS),
        "tags": _sample_ids(rng, TAGS),
        "children": _sample_ids(rng, CUIDS),
        "updatedAt": rng.choice([_random_timestamp(rng), None]),
    }


def _random_lookups(rng: Random) -> list[dict]:
    ids_by_kind = {"topic": TOPICS, "tag": TAGS, "organization": ORGANIZATIONS}
    lookup_rows = [
        {"_id": id_, "kind": kind, "name": [None, "Twin", "Twin", 'Q"\\é😀'][index % 4]}
        for kind, ids in ids_by_kind.items()
        for index, id_ in enumerate(ids)
    ]
    return lookup_rows + [
        {
            "_id": oid(130 + n),
            "kind": "collection",
            "abvName": name,
            "name": rng.choice(TEXTS),
        }
        for n, name in enumerate([*COLLECTIONS, "net"])
    ]


def _random_url(rng: Random) -> str | None:
    query = "?" + "&".join(rng.choices(PARAMS, k=rng.randrange(4)))
    detail = f"/details/{rng.choice(USERNAMES)}/{rng.choice(CUIDS)}"
    suffix = rng.choice(
        ["", "", "", "/1", "/", "x", "/unauthorized", "/Unauthorized", "\n"]
    )
    landing = f"/{rng.choice(['c', 'collections'])}/{rng.choice([*COLLECTIONS, 'aXb'])}"
    rare_urls = [
        None,
        "",
        "/",
        "/home",
        "home",
        "/browse",
        "/browse#x" + query,
        "/Browse" + query,
    ]
    return rng.choice(
        ["/browse" + query] * 5
        + [detail + suffix] * 5
        + [
            detail.upper(),
            "/en" + detail,
            "/details" + detail,
            detail + "?next=/unauthorized",
        ]
        + [
            "/login?next=" + detail,
            landing + suffix,
            landing + query,
            *rng.sample(rare_urls, 3),
        ]
    )


def _random_page_views(rng: Random) -> list[dict]:
    visits = [
        (_random_timestamp(rng), rng.choice([*range(-1, 14), None]))
        for _ in range(1500)
    ]
    # Add two bursts of 20 views: one spanning exactly 60 seconds, the other a microsecond less.
    for visitor_id, micros in ((20, 60_000_000), (21, 59_999_999)):
        start = BOUNDARY_TIMESTAMPS[6] - timedelta(seconds=31)
        visits += [
            (start + timedelta(microseconds=micros * n // 19), visitor_id)
            for n in range(20)
        ]
    rows = []
    for event_id, (ts, visitor_id) in enumerate(visits):
        user_ids = USERS[abs(visitor_id or 0) // 2 :][: 1 + (visitor_id == 3)]
        delay = timedelta(minutes=rng.choice([0, 0, -5, -6, 4000]))
        rows.append(
            {
                "event_id": event_id,
                "ts": ts,
                "url": _random_url(rng),
                "visitor_id": visitor_id,
                "user_id": rng.choice([*user_ids, *user_ids, None]),
                "referrer": rng.choice(["Search.example ", "", None, None]),
                "device": rng.choice(["desktop", "mobile", None]),
                "received_at": ts + delay,
            }
        )
    return _with_duplicates(rng, rows)


def _random_download(rng: Random, serial: int) -> dict:
    return {
        "_id": oid(serial),
        "timestamp": rng.choice([_random_timestamp(rng)] * 9 + [None]),
        "learningObject": rng.choice(
            [{"cuid": rng.choice([*CUIDS, "gone"])}] * 9 + [None]
        ),
        "downloadedBy": rng.choice(
            [*map(bytes.fromhex, USERS), bytes(12), b"", b"short", None]
        ),
    }


def _random_response(rng: Random, response_id: int) -> dict:
    counts = [
        "1",
        "7",
        "007",
        "999999999999",
        "1000000000000",
        "-1",
        "2.5",
        "",
        "5\n",
        None,
    ]
    report_rows = [
        {
            "dimensionValues": [
                {"value": rng.choice([_random_url(rng), "/details/ann/c1"])}
            ],
            "metricValues": [
                {"value": rng.choice([*counts, *counts[:2] * 5])},
                {"value": "9"},
            ],
        }
        for _ in range(rng.randrange(12))
    ]
    malformed_rows = [
        None,
        3,
        {},
        {"dimensionValues": [], "metricValues": [{"value": "1"}]},
    ]
    report_rows.insert(len(report_rows) // 2, rng.choice(malformed_rows))
    body = json.dumps({"rows": report_rows, "rowCount": len(report_rows)})
    malformed_bodies = [None, "", body[:-1], body + "x", f"[{body}]"]
    invalid_bodies = [*malformed_bodies, '{"error":{"code":429}}', "{}", '{"rows":1}']
    report_date = rng.choice([date(2024, 8, 31), date(2024, 9, 1), date(2024, 9, 2)])
    return {
        "response_id": response_id,
        "report": rng.choice(["browse", "detail", "collection"]),
        "report_date": report_date,
        "fetched_at": at(report_date.isoformat())
        + timedelta(hours=rng.choice([24, 72, 72, 100])),
        "body": rng.choice([body] * 20 + invalid_bodies),
    }


def _random_file_line(rng: Random, version_ids: list) -> str:
    file_id = oid(0xABC00 + rng.randrange(60))
    version_id = rng.choice(version_ids)
    timestamps = [
        "2020-02-03T04:05:06.789Z",
        "2020-02-03T23:00:00-05:00",
        "2020-02-30T00:00:00Z",
    ]
    uploaded_at = rng.choice(
        [*timestamps, "soon", {"$numberLong": "-1"}, {"$numberLong": "x"}, 5]
    )
    field_values = {
        "_id": [{"$oid": file_id}] * 8
        + [{"$oid": file_id.upper()}, {"$oid": "abc"}, file_id],
        "name": [rng.choice(TEXTS), 5, {"a": {"b": {"c": {"d": [1]}}}}],
        "extension": [".pdf", "PDF", "..pdf", ".", "", None, 7, True, ["x"]],
        "size": [
            12,
            -3,
            1.5,
            2.0,
            "12",
            {"$numberLong": str(2**33)},
            {"$numberInt": "7"},
            10**20,
        ],
        "learningObjectId": [version_id, {"$oid": str(version_id).upper()}, 3],
        "uploaded": [{"at": {"$date": uploaded_at}, "by": {"$oid": USERS[0].upper()}}]
        * 4
        + [{"at": timestamps[0], "by": "Someone"}, {}, "never"],
        "uploaded.by": ["dotted", {"$oid": file_id, "note": "no wrapper"}],
    }
    document = {
        key: rng.choice(field_values[key]) for key in field_values if rng.random() < 0.9
    }
    line = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    bad_lines = [
        "",
        "null",
        line[:-1],
        line + "}",
        line + line,
        f"[{line}]",
        line.replace('"', "'"),
    ]
    return rng.choice([line] * 25 + [f" {line} "] + bad_lines)
