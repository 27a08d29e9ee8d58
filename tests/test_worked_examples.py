"""Test jobs on small synthetic inputs against hand-computed results."""

import json
from datetime import date

import pytest

from shelfpulse.plans import accounts, content, downloads, quality, reports, search
from tests.building import at, download, oid, version, view
from tests.comparing import sorted_rows

LOOKUPS = [
    {"_id": "t1", "kind": "topic", "name": "Ciphers"},
    {"_id": "g1", "kind": "tag", "name": None},
    {"_id": "o1", "kind": "organization", "name": "North College", "type": "school"},
    {"_id": "c1", "kind": "collection", "name": "Networks", "abvName": "net"},
]


def response(
    response_id, report, payload, report_date="2024-01-01", fetched_at="2024-09-05"
):
    """Build a ``report_responses`` row from (page, count) pairs or a raw body string."""
    if not isinstance(body := payload, str):
        rows = [
            {"dimensionValues": [{"value": p}], "metricValues": [{"value": n}]}
            for p, n in payload
        ]
        body = json.dumps({"rows": rows})
    return {
        "response_id": response_id,
        "report": report,
        "report_date": date.fromisoformat(report_date),
        "fetched_at": at(fetched_at),
        "body": body,
    }


def test_detail_views_from_responses(spark, tables):
    counts = [
        ("/details/ann/a", "2"),
        ("/details/bob/a/1", "03"),
        ("/details/ann/b", "0"),
    ]
    excluded = [
        ("/details/ann/a/unauthorized", "9"),
        ("/details/a", "9"),
        ("/details/ann/A", "9"),
    ]
    malformed = [("/details/ann/a", "1.5"), ("/details/ann/a", "1" * 13), (None, "9")]
    responses = [response(1, "detail", counts + excluded + malformed)] * 2 + [
        response(2, "detail", counts[:1]),
        response(3, "browse", counts),
        response(4, "detail", '{"rows": ['),
    ]
    objects = [
        version("a", version=0, topics=["t1", "t9", None, "t1"], tags=["g1", "t1"]),
        version("a", version=1, topics=[], tags=[], status="review"),
        version("b", version=0),
    ]
    data_dir = tables(
        report_responses=responses, learning_objects=objects, lookups=LOOKUPS
    )
    report_df = reports.detail_views_from_responses(spark, data_dir)
    topics = ["Ciphers", "Unknown Topic (t9)", "Unknown Topic (None)", "Ciphers"]
    assert sorted_rows(
        report_df.select("response_id", "lo_cuid", "version", "views", "topics", "tags")
    ) == [
        (1, "a", 0, 5, topics, [None, "Unknown Tag (t1)"]),
        (1, "a", 1, 5, ["No Topic"], []),
        (1, "b", 0, 0, None, None),
        (2, "a", 0, 2, topics, [None, "Unknown Tag (t1)"]),
        (2, "a", 1, 2, ["No Topic"], []),
    ]


def test_browse_views_from_responses(spark, tables):
    complex_url = "/browse?text=a+b&text=%C3%A9&currPage=2&topics=t1&topics=x&level=&by=100%#text=no"
    excluded = ["/browse", "/browse?a=1&amp;b=2", "/browse?_x_tr=1"]
    responses = [
        response(
            1, "browse", [(url, "4") for url in [complex_url, "/?tags=g1", *excluded]]
        )
    ]
    data_dir = tables(
        report_responses=[*responses, response(2, "browse", "{}")], lookups=LOOKUPS
    )
    assert sorted_rows(reports.browse_views_from_responses(spark, data_dir)) == [
        (1, "/?tags=g1", None, None, None, [None], [], 4),
        (
            1,
            complex_url,
            "a b",
            "2",
            ["Ciphers", "Unknown Topic (x)"],
            None,
            ["by=100%"],
            4,
        ),
        (
            1,
            complex_url,
            "é",
            "2",
            ["Ciphers", "Unknown Topic (x)"],
            None,
            ["by=100%"],
            4,
        ),
    ]


def test_collection_views_from_responses(spark, tables):
    pages = ["/c/net", "/collections/net", "/c/Un%20known", "(other)", "/c/net/"]
    data_dir = tables(
        report_responses=[response(1, "collection", [(page, "3") for page in pages])]
        * 2
    )
    report_df = reports.collection_views_from_responses(spark, data_dir)
    assert sorted_rows(report_df) == [
        (1, name, 3) for name in ("", "(other)", "Un%20known", "net", "net")
    ]


@pytest.mark.parametrize(
    ("start", "end", "views"),
    [
        ("2024-08-01", "yesterday", 11),
        ("2024-09-01", "2024-09-01", 10),
        ("2024-09-02", "today", 2),
    ],
)
def test_published_reports_use_one_source_per_day(
    spark, tables, output_dir, start, end, views
):
    pages = {
        "detail": "/details/ann/a",
        "browse": "/browse?topics=t1&rare=1",
        "collection": "/c/net",
    }
    fetches = [
        ("99", "2024-09-01", "2024-09-02"),
        ("10", "2024-09-01", "2024-09-04"),
        ("99", "2024-09-02", "2024-09-04"),
        ("99", "2024-07-31", "2024-09-04"),
    ]
    excluded = [
        ("/details/ann/draft", "9"),
        ("/browse?x=localhost", "9"),
        ("/browse?zero=1", "0"),
    ]
    responses = [
        response(
            len(report) * 10 + len(page) * 1000 + n,
            report,
            [(page, count), *excluded],
            *dates,
        )
        for report, page in pages.items()
        for n, (count, *dates) in enumerate(fetches)
    ]
    view_times = ["2024-09-01T23:59", "2024-09-02", "2024-09-03"]
    objects = [
        version("a", topics=["t1"]),
        version("a"),
        version("draft", status="review"),
    ]
    data_dir = tables(
        report_responses=responses,
        page_views=[view(page, at(ts)) for page in pages.values() for ts in view_times]
        * 2,
        learning_objects=objects,
        objects_index=objects,
        lookups=LOOKUPS,
    )
    summary_df = reports.publish_traffic_reports(
        spark,
        data_dir,
        output_dir,
        start_date=start,
        end_date=end,
        today=date(2024, 9, 3),
    )
    assert sorted_rows(summary_df) == [
        ("browse", pages["browse"], 1, views),
        ("collection", "net", 1, views),
        ("detail", "a", 2, views),
    ]
    browse_df = spark.read.parquet(f"{output_dir}/browse").drop(
        "url", "text", "currPage", "tags"
    )
    assert sorted_rows(browse_df) == [(["Ciphers"], ["1"], views)]


def test_browse_view_reconciliation(spark, tables):
    outcomes = {
        "/BROWSE?a=1": "counted",
        "/browse": "no_query",
        "/browse?a=1&amp;b=2": "mangled",
        "/browse?from=LocalHost": "local_development",
    }
    data_dir = tables(
        page_views=[view(url) for url in [*outcomes, *outcomes, "/home", None]] * 2
    )
    result_df = quality.browse_view_reconciliation(spark, data_dir)
    assert sorted_rows(result_df) == [
        (url, outcome, 2) for url, outcome in outcomes.items()
    ]


def test_collection_view_reconciliation(spark, tables):
    outcomes = {
        "/C/net": "wrong_case",
        "/c/NET": "wrong_case",
        "/c/gone": "unknown_name",
        "/c/net/about": "sub_page",
        "/collections/net": "counted",
    }
    data_dir = tables(
        page_views=[view(f"{path}?x") for path in [*outcomes, "/net"]], lookups=LOOKUPS
    )
    result_df = quality.collection_view_reconciliation(spark, data_dir)
    assert sorted_rows(result_df) == [
        (path, outcome, 1) for path, outcome in outcomes.items()
    ]


def test_unresolved_ids(spark, tables):
    data_dir = tables(
        learning_objects=[
            version("a", topics=["t1", "T1", "T1", None], tags=["t1", "g1"])
        ],
        directory_users=[
            {"_id": "u", "organization": "o9"},
            {"_id": "v", "organization": "o1"},
        ],
        lookups=LOOKUPS,
    )
    assert sorted_rows(quality.unresolved_ids(spark, data_dir)) == [
        ("directory_users.organization", "o9", 1, None, None, None),
        ("learning_objects.tags", "t1", 1, "t1", "topic", "Ciphers"),
        ("learning_objects.topics", "T1", 2, "t1", "topic", "Ciphers"),
    ]


def test_report_fetch_gaps(spark, tables):
    fetches = [
        ("01", "{}"),
        ("02", "{"),
        ("02", '{"error": {}}'),
        ("04", "{"),
        ("04", "{}"),
    ]
    responses = [
        response(n, "detail", body, f"2024-01-{day}")
        for n, (day, body) in enumerate(fetches)
    ]
    data_dir = tables(
        report_responses=[
            *responses,
            *responses,
            response(9, "browse", "{}", "2024-02-01"),
        ]
    )
    assert sorted_rows(quality.report_fetch_gaps(spark, data_dir)) == [
        ("detail", date(2024, 1, 2), 2),
        ("detail", date(2024, 1, 3), 0),
    ]


def test_browse_result_counts(spark, tables):
    index = [
        version("a", name="Net-Security 101", topics=["t1", None], tags=["g1"]),
        version("a", name="net", topics=["t2"]),
        version("b", name="NET basics", topics=["t2"], tags=["g2"]),
        version("c"),
        version(None, name="net"),
        version("d", name="net security", status="review"),
    ]
    queries = [
        "",
        "?text=%21&topics=",
        "?text=net",
        "?text=Security+net&text=net",
        "?text=security&topics=t2",
        "?text=secur",
        "?topics=t2&topics=t1&tags=g2&tags=g9",
    ]
    page_views = [view(f"/browse{query}") for query in queries] + [
        view("/browse/x?text=net")
    ]
    assert sorted_rows(
        search.browse_result_counts(
            spark, tables(page_views=page_views * 2, objects_index=index)
        )
    ) == [
        (["net", "security"], [], [], 1, 1),
        (["net"], [], [], 1, 2),
        (["secur"], [], [], 1, 0),
        (["security"], ["t2"], [], 1, 0),
        ([], ["t1", "t2"], ["g2", "g9"], 1, 1),
        ([], [], [], 2, 3),
    ]


def test_organization_downloads(spark, tables):
    users = [
        (" Ann@x.test", "o1"),
        ("ann@x.test", "o1"),
        ("ANN@x.test", "o9"),
        (" ", "o1"),
    ]
    object_user_pairs = [
        ("a", oid(1)),
        ("a", oid(1)),
        (None, oid(1)),
        ("a", oid(2)),
        ("b", oid(3)),
        ("b", None),
    ]
    data_dir = tables(
        directory_users=[
            {"_id": str(n), "email": email, "organization": org}
            for n, (email, org) in enumerate(users)
        ],
        platform_users=[
            {"_id": oid(1), "email": "ann@x.test "},
            {"_id": oid(2), "email": ""},
        ],
        downloads=[
            *(download(*pair) for pair in object_user_pairs),
            download("a", oid(2), None),
        ],
        lookups=LOOKUPS,
    )
    assert sorted_rows(accounts.organization_downloads(spark, data_dir)) == [
        (None, 2024, None, None, 3, 2, 2),
        (None, None, None, None, 1, 1, 1),
        ("o1", 2024, "North College", "school", 3, 1, 1),
        ("o9", 2024, "Unknown Organization (o9)", None, 3, 1, 1),
    ]


def test_co_downloaded_objects(spark, tables):
    baskets = ["aab", "abc", "abc", "ad", "c"]
    download_rows = [
        download(cuid, oid(user))
        for user, cuids in enumerate(baskets)
        for cuid in cuids
    ]
    assert sorted_rows(
        downloads.co_downloaded_objects(spark, tables(downloads=download_rows))
    ) == [
        ("a", "b", 3, 3 / 4, 1),
        ("a", "c", 2, 2 / 5, 2),
        ("b", "a", 3, 3 / 4, 1),
        ("b", "c", 2, 2 / 4, 2),
        ("c", "a", 2, 2 / 5, 1),
        ("c", "b", 2, 2 / 4, 2),
    ]


def test_object_hierarchy_rollup(spark, tables):
    children = {
        "a": ["b", "b", None, "gone"],
        "b": ["c", "b"],
        "c": ["a", "d"],
        "d": None,
    }
    objects = [
        version(cuid, version=1, children=child_ids)
        for cuid, child_ids in children.items()
    ]
    data_dir = tables(
        learning_objects=[*objects, version("d", version=0, children=["a"])],
        downloads=[download(cuid, None) for cuid in "addd"],
    )
    assert sorted_rows(content.object_hierarchy_rollup(spark, data_dir)) == [
        ("a", 3, 3, 1, 4),
        ("b", 3, 2, 0, 4),
        ("c", 3, 2, 0, 4),
        ("d", 0, 0, 3, 3),
    ]
