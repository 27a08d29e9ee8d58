"""Test traffic report options and edge cases."""

from datetime import UTC, date, datetime, timedelta
from random import Random
from urllib.parse import parse_qs, urlsplit

import pytest

from shelfpulse.functions.text import contains, regex_full_match
from shelfpulse.operators.path_matching import flag_matching_paths
from shelfpulse.operators.reports import join_objects
from shelfpulse.plans import reports
from tests.building import at, make_df, oid, version, view
from tests.comparing import query_rows, sorted_rows

DATED_REPORTS = [
    reports.detail_page_views,
    reports.browse_page_views,
    reports.browse_page_views_wide,
    reports.collection_page_views,
]
NET_COLLECTION = {"_id": oid(1), "kind": "collection", "abvName": "net"}


@pytest.mark.parametrize("report", DATED_REPORTS)
def test_invalid_date_raises(spark, awkward_dir, report):
    with pytest.raises(ValueError, match="last week"):
        report(spark, awkward_dir, "last week", "today")


@pytest.mark.parametrize("report", DATED_REPORTS)
def test_date_range_without_views_preserves_schema(
    spark, awkward_dir, empty_dir, report
):
    result_df = report(spark, awkward_dir, "2020-01-01", "2020-01-31")
    assert result_df.isEmpty()
    assert result_df.dtypes == report(spark, empty_dir).dtypes
    assert set(result_df.columns) <= set(report(spark, awkward_dir).columns)


@pytest.mark.parametrize("label", ["today..yesterday", "soon..today", "today"])
def test_invalid_date_range_raises(spark, awkward_dir, label):
    with pytest.raises(ValueError):
        reports.views_in_date_ranges(spark, awkward_dir, [label])


def test_relative_dates_resolve_against_today_and_time_zone(spark, tables):
    times = [
        "2024-10-01T02:00",
        "2024-10-01T23:59",
        "2024-10-02T00:00",
        "2024-10-02T03:00",
    ]
    data_dir = tables(
        page_views=[view("/c/net", at(time)) for time in times],
        lookups=[NET_COLLECTION],
    )
    for time_zone, expected_views in (("UTC", 2), ("America/New_York", 3)):
        report_df = reports.collection_page_views(
            spark,
            data_dir,
            "yesterday",
            "1daysAgo",
            today=date(2024, 10, 2),
            time_zone=time_zone,
        )
        assert sorted_rows(report_df) == [("net", expected_views)]


def test_today_defaults_to_current_date(spark, tables):
    now = datetime.now(UTC)
    page_views = [view("/c/net", now), view("/c/net", now + timedelta(days=2))]
    assert sorted_rows(
        reports.collection_page_views(
            spark, tables(page_views=page_views, lookups=[NET_COLLECTION])
        )
    ) == [("net", 1)]


def test_collection_routes_can_be_merged(spark, tables):
    urls = ["/c/net", "/c/net?x=1", "/collections/net", "/c/NET", "/c/net/about"]
    data_dir = tables(page_views=[view(url) for url in urls], lookups=[NET_COLLECTION])
    assert sorted_rows(reports.collection_page_views(spark, data_dir)) == [
        ("net", 1),
        ("net", 2),
    ]
    assert sorted_rows(
        reports.collection_page_views(spark, data_dir, merge_routes=True)
    ) == [("net", 3)]


def test_exact_match_excludes_drafts_prefixed_by_released_cuid(spark, tables):
    objects = [version("c1"), version("c1"), version("c16", status="unreleased")]
    suffixes = ["c1", "c1/2", "c1/unauthorized", "c16", "C1"]
    page_views = [view(f"/details/ann/{suffix}") for suffix in suffixes]
    data_dir = tables(
        page_views=page_views, learning_objects=objects, objects_index=objects[1:]
    )
    default_df = reports.detail_page_views(spark, data_dir).select("lo_cuid", "views")
    exact_df = reports.detail_page_views(spark, data_dir, match="exact").select(
        "lo_cuid", "views"
    )
    assert sorted_rows(default_df) == [("c1", 2), ("c1", 2), ("c16", 1)]
    assert sorted_rows(exact_df) == [("c1", 2), ("c1", 2)]


@pytest.mark.parametrize(
    ("match", "rule"),
    [
        ("contains", lambda path, target: target.lower() in path.lower()),
        ("exact", lambda path, target: f"{path}/".startswith(f"{target}/")),
    ],
)
def test_path_matching_agrees_with_brute_force(spark, match, rule):
    rng = Random(1)

    def random_text(token_limit):
        tokens = ["/details/", "/", "a", "A", "b", "😀"]
        return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))

    targets = [f"/details/{random_text(3)}/{random_text(4)}b" for _ in range(30)] + [
        "/details/b/"
    ]
    paths = {random_text(2) + "/details/" + random_text(9) for _ in range(3000)}
    flagged_df = flag_matching_paths(
        make_df(spark, "path string", [(path,) for path in paths]),
        make_df(spark, "path string", [(target,) for target in targets]),
        "hit",
        match,
    )
    expected = {path: any(rule(path, target) for target in targets) for path in paths}
    assert dict(sorted_rows(flagged_df)) == expected
    assert 10 < sum(expected.values()) < len(paths)


def test_join_objects_suffixes_conflicting_catalog_column(spark):
    totals_df = make_df(spark, "lo_cuid string, views bigint", [("c1", 5), (None, 1)])
    joined_df = join_objects(
        totals_df, make_df(spark, "cuid string, views int", [("c1", 9), (None, 9)])
    )
    assert joined_df.columns == ["lo_cuid", "views", "views_right"]
    assert sorted_rows(joined_df) == [("c1", 5, 9)]


def test_wide_report_includes_all_query_params(spark, sample_dir):
    wide_df = reports.browse_page_views_wide(spark, sample_dir)
    narrow_df = reports.browse_page_views(spark, sample_dir)
    common_cols = ["url", "topics", "tags", "visits"]
    assert sorted_rows(wide_df.select(*common_cols)) == sorted_rows(
        narrow_df.select(*common_cols).distinct()
    )
    for url, *param_values, _ in sorted_rows(wide_df.drop("topics", "tags")):
        params = parse_qs(urlsplit(url).query)
        expected = [
            values for name, values in params.items() if name not in ("topics", "tags")
        ]
        assert sorted(filter(None, param_values)) == sorted(expected), url


def test_wide_report_sanitizes_and_disambiguates_column_names(spark, tables):
    data_dir = tables(
        page_views=[view("/browse?Text=a&text=b&url=c&a.b=d&=e&visits=f&Tags=g&`=h")]
    )
    wide_df = reports.browse_page_views_wide(spark, data_dir)
    assert wide_df.schema["a_b"].metadata == {"parameter": "a.b"}
    (row,) = wide_df.drop("url").collect()
    assert {name: value for name, value in row.asDict().items() if value} == {
        "Text_2": ["a"],
        "text": ["b"],
        "url_2": ["c"],
        "a_b": ["d"],
        "_2": ["e"],
        "visits_2": ["f"],
        "Tags_2": ["g"],
        "_": ["h"],
        "visits": 1,
    }


def test_wide_report_has_one_column_per_param_at_high_cardinality(spark, tables):
    data_dir = tables(page_views=[view(f"/browse?p{n}={n}") for n in range(1500)])
    wide_df = reports.browse_page_views_wide(spark, data_dir)
    assert len(wide_df.columns) == 1506
    (row,) = wide_df.filter("url = '/browse?p999=999'").drop("url").collect()
    assert {name: value for name, value in row.asDict().items() if value} == {
        "p999": ["999"],
        "visits": 1,
    }


def test_unlisted_params_are_collected_in_other_params(spark, tables):
    urls = ["/browse?text=a&text=b&level=1&rare=x", "/browse?level=2"]
    data_dir = tables(page_views=[view(url) for url in urls])
    wide_df = reports.browse_page_views_wide(
        spark, data_dir, params=["level"], explode_searches=True
    )
    assert sorted_rows(wide_df.select("level", "text", "other_params")) == [
        (["1"], "a", ["rare=x"]),
        (["1"], "b", ["rare=x"]),
        (["2"], None, []),
    ]


def test_filter_pages_applies_custom_condition(spark, tables):
    data_dir = tables(
        page_views=[view(url) for url in ["/a/1", "/A/2", "/a/x", "/b", "/b", None]]
    )
    condition = ~(
        contains("url", "/a") & ~regex_full_match("url", r"/a/\d", case_sensitive=True)
    )
    assert sorted_rows(reports.filter_pages(spark, data_dir, condition)) == [
        ("/a/1", 1),
        ("/b", 2),
    ]


def test_row_limits_break_ties_by_page(spark, awkward_dir):
    limited_df = reports.limit_report_rows(
        spark, awkward_dir, browse_limit=1, path_limit=150
    )
    expected_sql = """
        SELECT path, count(*), row_number() OVER (ORDER BY count(*) DESC, path) AS rank
        FROM views WHERE url IS NOT NULL GROUP BY path QUALIFY rank <= 150"""
    assert sorted_rows(
        limited_df.filter("report = 'paths'").drop("report")
    ) == query_rows(expected_sql, awkward_dir)
    assert limited_df.filter("report = 'browse'").count() == 1
