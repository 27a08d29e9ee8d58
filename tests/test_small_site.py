"""Test the analytics jobs on a small synthetic site against hand-computed results."""

import json
from datetime import date

import pytest

from shelfpulse.jobs import JOBS
from tests.building import NOON, after, at, download, oid, version, view, write_tables
from tests.comparing import sorted_rows

JANUARY = at("2024-01-10")
MARCH = at("2024-03-10")
MONDAY = date(2024, 9, 30)
A0 = oid(1, JANUARY)
A1 = oid(2, MARCH)
B0 = oid(3, JANUARY)
C0 = oid(4, MARCH)
UMA = oid(5, JANUARY)
VIC = oid(6, JANUARY)
WEN = oid(7, MARCH)
RSA = "/browse?text=RSA&topics=t"
RSA_PAGED = "/browse?text=+rsa&currPage=2"

OBJECTS = [
    version("a", _id=A0, version=0, name="Old", status="review", collection="web"),
    version(
        "a",
        _id=A1,
        version=1,
        name="RSA keys",
        collection="net",
        topics=["t", None, "x"],
    ),
    version(
        "b",
        _id=B0,
        version=0,
        name="Hashes",
        description="Beyond rsa",
        collection="net",
    ),
    version("c", "bob", _id=C0, version=0, name="Draft", status="review"),
]
INDEX = [
    version("a", objectCollection="net", topics=["t", "t"], tags=["g", "h", "x"]),
    version("b", objectCollection="net", topics=["t"], tags=["g"]),
    version("z", "bob"),
]
LOOKUPS = [
    {"_id": "t", "kind": "topic", "name": "Ciphers"},
    {"_id": "g", "kind": "tag", "name": "Lab"},
    {"_id": "h", "kind": "tag", "name": "Quiz"},
    {"_id": "o", "kind": "organization", "name": "North", "type": "school"},
    {"_id": "n", "kind": "collection", "abvName": "net"},
]
# Visitor 1 searches, paginates, views two objects and returns in a new session. Visitor 2 shares
# an account with visitor 1. Visitor 3 only searches, and one view has no visitor ID.
LOG = [
    view(
        "/?utm_campaign=Fall",
        after(0),
        visitor_id=1,
        user_id=UMA,
        event_id=1,
        referrer="x.test",
    ),
    view(RSA, after(1), visitor_id=1, event_id=2),
    view(RSA_PAGED, after(2), visitor_id=1, event_id=3),
    view("/details/ann/a", after(32), visitor_id=1, user_id=UMA, event_id=4),
    view("/details/ann/b/1", after(33), visitor_id=1, event_id=5),
    view("/c/net", after(64), visitor_id=1, event_id=6),
    view("/details/ann/a", after(5), visitor_id=2, user_id=UMA, event_id=7),
    view("/browse?text=rsb", after(0), visitor_id=3, event_id=8),
    view(RSA, after(1), visitor_id=3, event_id=9),
    view("/details/bob/c", after(0), event_id=10),
]
DOWNLOADS = [
    download("a", UMA, after(40)) | {"_id": "d1"},
    download("a", UMA, at("2024-02-01")) | {"_id": "d2"},
    download("a", VIC, after(40)) | {"_id": "d3"},
    download("b", VIC, None) | {"_id": "d4"},
]
RATINGS = [
    {"_id": "r1", "user": UMA, "source": A0, "value": 1, "date": JANUARY},
    {"_id": "r2", "user": UMA, "source": A1, "value": 5, "date": MARCH},
    {"_id": "r3", "user": VIC, "source": A1, "value": 3, "date": None},
    {"_id": "r4", "user": "gone", "source": B0, "value": 6, "date": MARCH},
]
FILES = [
    {
        "_id": {"$oid": oid(11)},
        "extension": ".PDF",
        "size": 5,
        "learningObjectId": {"$oid": A1},
    },
    {
        "_id": {"$oid": oid(12)},
        "extension": "pdf",
        "size": "big",
        "learningObjectId": B0,
    },
    {"_id": {"$oid": oid(13)}, "size": {"$numberLong": "7"}},
]
TABLES = {
    "learning_objects": OBJECTS,
    "objects_index": INDEX,
    "lookups": LOOKUPS,
    "page_views": LOG + LOG[:4],
    "downloads": DOWNLOADS,
    "ratings": RATINGS,
    "file_exports": [
        {"line_no": n, "line": json.dumps(file)} for n, file in enumerate(FILES)
    ],
    "platform_users": [{"_id": UMA, "email": "U@x.test"}, {"_id": VIC}, {"_id": WEN}],
    "directory_users": [
        {"_id": "p", "email": " u@x.test", "organization": "o"},
        {"_id": "q"},
    ],
    "directory_resources": [
        {"_id": "l", "status": "active", "organizations": ["o", "o", "x"]}
    ],
    "submissions": [
        {
            "_id": "s1",
            "collection": "net",
            "learningObjectId": A0,
            "timestamp": "2024-01-13",
        },
        {
            "_id": "s2",
            "collection": "net",
            "learningObjectId": A1,
            "timestamp": "20240308",
        },
        {"_id": "s3", "collection": "net", "timestamp": "soon"},
    ],
}

EXPECTED = {
    "object_engagement": [
        ("a", "RSA keys", "released", 2, 2, 3, 2, 3, 3.0, 1.5),
        ("b", "Hashes", "released", 1, 1, 1, 1, 0, None, 1.0),
        ("c", "Draft", "review", 1, 0, 0, 0, 0, None, 0.0),
    ],
    "topic_demand_and_supply": [
        ("tag", "g", "Lab", 2, 0, 0, 0.0),
        ("tag", "h", "Quiz", 1, 0, 0, 0.0),
        ("topic", "t", "Ciphers", 2, 2, 2, 1.0),
    ],
    "top_objects_per_topic": [("t", "Ciphers", 2024, "a", 3, 1)],
    "tag_cooccurrence": [("g", "h", "Lab", "Quiz", 1, 1.5)],
    "collection_scorecard": [("net", 1, 1, 2, 4, 3)],
    "author_scorecard": [("ann", 2, 2, 4, 2, "a", 1), ("bob", 1, 0, 0, 0, None, 2)],
    "trending_objects": [
        (MONDAY, "a", 2, 0, 2, 1),
        (MONDAY, "b", 1, 0, 1, 2),
        (MONDAY, "c", 1, 0, 1, 3),
    ],
    "rating_summary": [("a", 2, 4.0, 4.0, [0, 0, 1, 0, 1])],
    "submission_lead_times": [
        ("net", 2024, 2, 2, 0.5, 3),
        ("net", None, 1, 0, None, None),
    ],
    "file_types_by_collection": [(None, None, 1, 7, 1.0), ("net", "pdf", 2, 5, 1.0)],
    "downloads_rollup": [
        ("collection", "net", None, None, 3, 2),
        ("month", "net", 2024, 2, 1, 1),
        ("month", "net", 2024, 10, 2, 2),
        ("total", None, None, None, 3, 2),
        ("year", "net", 2024, None, 3, 2),
    ],
    "downloads_by_version": [
        (A0, "a", 0, JANUARY, 1, at("2024-02-01"), at("2024-02-01")),
        (B0, "b", 0, JANUARY, 0, None, None),
        (A1, "a", 1, MARCH, 2, after(40), after(40)),
        (C0, "c", 0, MARCH, 0, None, None),
    ],
    "download_attribution": [
        ("d1", "a", 1, "campaign:fall"),
        ("d2", "a", None, "direct"),
        ("d3", "a", None, "direct"),
        ("d4", "b", None, "direct"),
    ],
    "download_cohort_retention": [
        (date(2024, 1, 1), 1, 1, 2, 0.5),
        (date(2024, 1, 1), 9, 2, 2, 1.0),
    ],
    "top_search_terms": [
        (date(2024, 10, 1), "rsa", 3, 2, 0.75, 1),
        (date(2024, 10, 1), "rsb", 1, 1, 0.25, 2),
    ],
    "search_word_gaps": [("rsa", 3, 2, False), ("rsb", 1, 0, True)],
    "search_outcomes": [
        ("rsa", 3, 1, 1, 0, 0, 1, 1 / 3),
        ("rsb", 1, 0, 0, 1, 0, 0, 0.0),
    ],
    "search_spelling_variants": [("rsb", 1, "rsa", 3)],
    "query_param_usage": [
        ("currPage", 1, 1, "2", 1),
        ("text", 4, 3, "RSA", 2),
        ("topics", 2, 1, "t", 2),
    ],
    "visitor_sessions": [
        (1, 1, NOON, after(33), 5, "/", "/details/ann/b/1", True),
        (1, 2, after(64), after(64), 1, "/c/net", "/c/net", False),
        (2, 1, after(5), after(5), 1, "/details/ann/a", "/details/ann/a", True),
        (3, 1, NOON, after(1), 2, "/browse", "/browse", False),
    ],
    "browse_to_download_funnel": [(MONDAY, 4, 2, 1, 1)],
    "visitor_identity_groups": [(1, 1, 2, 1), (2, 1, 2, 1), (3, 3, 1, 0)],
    "page_click_depth": [
        ("/", 0, 1),
        ("/browse", 1, 4),
        ("/c/net", None, 1),
        ("/details/ann/a", 2, 2),
        ("/details/ann/b/1", 3, 1),
        ("/details/bob/c", None, 1),
    ],
    "organization_activity": [
        ("o", "North", "school", 1, 1, 1, 1),
        ("x", "Unknown Organization (x)", None, 0, 1, 1, 1),
    ],
    "signup_growth": [
        ("platform_users", date(2024, 1, 1), 2, 2),
        ("platform_users", date(2024, 2, 1), 0, 2),
        ("platform_users", date(2024, 3, 1), 1, 3),
    ],
    "account_matching": [("p", "o", [UMA], 2), ("q", None, [], 0)],
    "object_version_history": [
        (A0, "a", 0, "review", None, JANUARY, MARCH, False),
        (B0, "b", 0, "released", None, JANUARY, None, True),
        (A1, "a", 1, "released", "review", MARCH, None, True),
        (C0, "c", 0, "review", None, MARCH, None, True),
    ],
    "objects_index_merge": [
        ("a", "update", 1, A1, 1, "released"),
        ("b", "update", 1, B0, 0, "released"),
        ("c", "insert", 0, C0, 0, "review"),
        ("z", "delete", 1, None, None, None),
    ],
    "detail_view_reconciliation": [
        ("/details/ann/a", "counted_exact", 2),
        ("/details/ann/b/1", "counted_exact", 1),
        ("/details/bob/c", "not_released", 1),
    ],
    "dangling_references": [
        ("directory_resources.organizations", 3, 0, 1, 1),
        ("directory_users.organization", 2, 1, 0, 0),
        ("downloads.learningObject.cuid", 4, 0, 0, 0),
        ("learning_objects.tags", 0, 0, 0, 0),
        ("learning_objects.topics", 3, 1, 1, 1),
        ("objects_index.cuid", 3, 0, 1, 1),
        ("ratings.source", 4, 0, 0, 0),
        ("ratings.user", 4, 0, 1, 1),
        ("submissions.learningObjectId", 3, 1, 0, 0),
    ],
    "stream_detail_views": [(NOON.date(), "a", 2), (NOON.date(), "b", 1)],
    "stream_collection_views": [
        ("net", after(m), after(m + 60), 1) for m in (15, 30, 45, 60)
    ],
    "stream_search_terms": [("rsa", 3, after(1), after(2)), ("rsb", 1, NOON, NOON)],
    "stream_latest_ratings": [
        (A0, UMA, "r1", 1, None, JANUARY),
        (A1, UMA, "r2", 5, None, MARCH),
        (A1, VIC, "r3", 3, None, None),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, site, name):
    assert sorted_rows(JOBS[name](spark, site)) == EXPECTED[name]


def test_objects_become_dormant_after_ninety_days(spark, site):
    job = JOBS["dormant_released_objects"]
    never_used = [("z", None, None)]
    assert sorted_rows(job(spark, site, today=date(2024, 12, 30))) == never_used
    inactive = [("a", after(32), after(40)), ("b", after(33), None)]
    assert (
        sorted_rows(job(spark, site, today=date(2024, 12, 31))) == inactive + never_used
    )


def test_visitors_expire_from_weekly_window_after_seven_days(spark, site):
    daily_df = JOBS["rolling_active_visitors"](spark, site, MONDAY, date(2024, 10, 8))
    counts = [row[1:] for row in sorted_rows(daily_df)]
    assert counts == [(0, 0, 0, 0), (3, 3, 3, 3), *[(0, 3, 3, 0)] * 6, (0, 0, 3, 0)]


def test_view_burst_is_flagged_as_crawler_and_traffic_spike(spark, tables):
    burst = [view("/a", after(micros=3_000_000 * n), visitor_id=1) for n in range(21)]
    data_dir = tables(
        page_views=[*burst, *burst, *(view("/a", after(-24 * 60)) for _ in range(4))]
    )
    assert sorted_rows(JOBS["crawler_visitors"](spark, data_dir)) == [
        (1, 20, after(57 / 60), 21, 1)
    ]
    assert sorted_rows(JOBS["traffic_spikes"](spark, data_dir)) == [
        ("/a", NOON.date(), 21, 1 / 7, 147.0)
    ]
