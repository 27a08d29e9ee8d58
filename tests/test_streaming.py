"""Test that streaming jobs return exact results with out-of-order data and across restarts."""

import os
import time
from random import Random

import pytest

from shelfpulse import streaming
from shelfpulse.plans.statements import get_job_sql
from shelfpulse.sources import store
from shelfpulse.sources.store import Store
from shelfpulse.streaming.ratings import QUARANTINE
from shelfpulse.streaming.runner import file_stream
from shelfpulse.streaming.sessions import live_sessions
from tests.awkward import generate_edge_case_tables
from tests.building import after, at, download, oid, view, write_table
from tests.comparing import query_rows, assert_results_equal, sorted_rows, run_sql
from tests.stopping import stopped_at

STREAMED_TABLES = ("page_views", "downloads", "ratings")


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Write each edge-case table as three files, with rows shuffled out of event-time order."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for name, rows in generate_edge_case_tables().items():
        Random(3).shuffle(rows)
        for part in range(3):
            write_table(
                data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(data_dir)


@pytest.mark.parametrize("name", streaming.__all__)
def test_processing_is_exactly_once_across_restarts(
    spark, shuffled_dir, output_dir, monkeypatch, name
):
    monkeypatch.setattr(store, "FOLD", 2)
    job = getattr(streaming, name)
    with stopped_at(Store, "commit", call=1, afterwards=True):
        job(spark, shuffled_dir, output_dir)
    with stopped_at(Store, "commit", call=2):
        job(spark, shuffled_dir, output_dir)
    assert_results_equal(
        job(spark, shuffled_dir, output_dir), run_sql(get_job_sql(job), shuffled_dir)
    )


@pytest.mark.parametrize("name", streaming.__all__)
def test_late_file_with_month_old_mtime_is_processed(spark, tmp_path, output_dir, name):
    job = getattr(streaming, name)
    table_rows = generate_edge_case_tables()
    month_ago = time.time() - 30 * 86_400
    for table, rows in table_rows.items():
        initial_rows = rows[::2] if table in STREAMED_TABLES else rows
        write_table(
            tmp_path / f"{table}.parquet" / "first.parquet", table, initial_rows
        )
    initial_result = sorted_rows(job(spark, str(tmp_path), output_dir))
    for table in STREAMED_TABLES:
        write_table(
            late_file := tmp_path / f"{table}.parquet" / "late.parquet",
            table,
            table_rows[table][1::2],
        )
        os.utime(late_file, (month_ago, month_ago))
    result_df = job(spark, str(tmp_path), output_dir)
    assert_results_equal(result_df, run_sql(get_job_sql(job), tmp_path))
    assert sorted_rows(result_df) != initial_result


@pytest.mark.parametrize("in_catalog", [False, True])
def test_rerun_ingests_new_rows_from_single_file_or_table(
    spark, tables, output_dir, in_catalog
):
    views = [view("/browse?text=a"), view("/browse?text=a"), view("/browse?text=b")]
    for page_views, expected in (
        ([], []),
        (views[:1], [("a", 1)]),
        (views, [("a", 2), ("b", 1)]),
    ):
        data_dir = tables(page_views=page_views)
        spark.read.parquet(f"{data_dir}/page_views.parquet").createOrReplaceTempView(
            "page_views"
        )
        terms_df = streaming.stream_search_terms(
            spark, "catalog:" if in_catalog else data_dir, output_dir
        )
        spark.catalog.dropTempView("page_views")
        assert sorted_rows(terms_df.select("term", "searches")) == expected
        assert spark.read.parquet(f"{output_dir}/inbox/page_views").count() == len(
            page_views
        )


def test_invalid_ratings_are_quarantined_once(spark, shuffled_dir, output_dir):
    with stopped_at(Store, "commit", call=2, afterwards=True):
        streaming.stream_latest_ratings(spark, shuffled_dir, output_dir)
    streaming.stream_latest_ratings(spark, shuffled_dir, output_dir)
    invalid_ratings_sql = """
        SELECT _id FROM ratings
        WHERE ("user" IS NOT NULL AND source IS NOT NULL AND value BETWEEN 1 AND 5) IS NOT TRUE"""
    quarantined_df = Store(spark, f"{output_dir}/tables").read(QUARANTINE).select("_id")
    assert sorted_rows(quarantined_df) == query_rows(invalid_ratings_sql, shuffled_dir)


def test_late_view_merges_sessions_that_started_weeks_apart(
    spark, tmp_path, output_dir
):
    half_hours = 3 * 7 * 48
    views = [
        view("/", after(30 * step), visitor_id=1) for step in range(half_hours + 1)
    ]
    late_view = views.pop(-3)
    write_table(tmp_path / "inbox" / "first.parquet", "page_views", views)
    session_stream = live_sessions(
        file_stream(spark, str(tmp_path / "inbox"), "page_views", 1)
    )
    session_stream.start(output_dir).awaitTermination()
    assert session_stream.read(output_dir).count() == 2
    write_table(
        tmp_path / "inbox" / "late.parquet", "page_views", [late_view, views[-1]]
    )
    session_stream.start(output_dir).awaitTermination()
    assert sorted_rows(session_stream.read(output_dir)) == [
        (1, after(), after(30 * half_hours), half_hours + 1)
    ]


def test_download_joins_late_view_across_midnight(spark, tmp_path, output_dir):
    user_id, data_dir = oid(1), tmp_path / "tables"
    download_row = download("c1", user_id, at("2024-09-09T00:20"))
    write_table(
        data_dir / "downloads.parquet" / "0.parquet", "downloads", [download_row]
    )
    write_table(data_dir / "page_views.parquet" / "0.parquet", "page_views", [])
    assert streaming.stream_download_views(spark, str(data_dir), output_dir).isEmpty()
    view_row = view("/details/ann/c1", at("2024-09-08T23:50"), user_id=user_id)
    write_table(data_dir / "page_views.parquet" / "1.parquet", "page_views", [view_row])
    pairs_df = streaming.stream_download_views(spark, str(data_dir), output_dir)
    assert sorted_rows(pairs_df.select("download_id", "event_id")) == [
        (download_row["_id"], view_row["event_id"])
    ]
