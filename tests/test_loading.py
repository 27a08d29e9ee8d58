"""Tests for loading job output, idempotency and recovery from interrupted runs."""

from collections import Counter
from pathlib import Path

import pytest

from shelfpulse.plans import half_year, loading, reports
from shelfpulse.plans.loading import documents, exporting, page_log, saved_reports
from shelfpulse.plans.quality.audit import EmptySourcesError
from shelfpulse.plans.statements import get_job_sql
from shelfpulse.sources.folders import Location
from shelfpulse.sources.schemas import SCHEMAS
from shelfpulse.sources.store import Store
from tests.building import NOON, after, at, make_df, oid, view
from tests.comparing import query_rows, assert_results_equal, sorted_rows, run_sql
from tests.stopping import stopped_at


def assert_matches_sql(job, spark, data_dir, output_dir):
    assert_results_equal(
        job(spark, data_dir, output_dir), run_sql(get_job_sql(job), data_dir)
    )


def test_landing_writes_each_event_exactly_once(spark, awkward_dir, output_dir):
    with stopped_at(page_log, "append_new", call=2):
        loading.land_page_views(spark, awkward_dir, output_dir)
    # Simulate a partial write by deleting one of the output files.
    next(Path(output_dir).glob("page_views.parquet/day=*/*.parquet")).unlink()
    for _ in range(2):
        assert_matches_sql(loading.land_page_views, spark, awkward_dir, output_dir)
    loaded_df = spark.read.parquet(f"{output_dir}/page_views.parquet")
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    stored_df = loaded_df.select("event_id").union(quarantine_df.select("event_id"))
    assert sorted_rows(stored_df) == query_rows(
        "SELECT event_id FROM views", awkward_dir
    )
    outcomes = sorted_rows(quarantine_df.select("outcome").distinct())
    assert outcomes == [("bad_url",), ("from_future",), ("too_early",)]


def test_reports_prune_partitions_outside_date_range(spark, tables, output_dir):
    data_dir = tables(
        page_views=[view("/a", after(minutes=day * 24 * 60)) for day in range(5)]
    )
    loading.land_page_views(spark, data_dir, output_dir)
    for out_of_range_file in Path(output_dir).glob(
        "page_views.parquet/day=2024-10-05/*.parquet"
    ):
        out_of_range_file.write_text("unreadable on purpose")
    counts_df = reports.views_in_date_ranges(
        spark, output_dir, ["2024-10-01..2024-10-02"]
    )
    assert sorted_rows(counts_df.select("path", "views")) == [("/a", 2)]


def test_daily_views_upsert_resumes_at_first_uncommitted_batch(
    spark, awkward_dir, output_dir
):
    with stopped_at(Store, "commit", call=2):
        half_year.daily_views_upsert(spark, awkward_dir, output_dir)
    assert Store(spark, output_dir).progress == "2024-10-16T18:00:00+00:00"
    for _ in range(2):
        assert_matches_sql(half_year.daily_views_upsert, spark, awkward_dir, output_dir)


def test_late_event_writes_only_affected_row(spark, tables, output_dir):
    event_time = at("2024-09-03T10:00")
    arrival_time = after(120)
    views = [
        view("/a", event_time),
        view("/a"),
        view("/a?late", event_time, received_at=arrival_time),
    ]
    initial_files = loading.daily_views_upsert(
        spark, tables(page_views=views[:2]), output_dir
    ).inputFiles()
    daily_df = loading.daily_views_upsert(spark, tables(page_views=views), output_dir)
    assert sorted_rows(daily_df) == [
        (event_time.date(), "/a", 2, arrival_time),
        (NOON.date(), "/a", 1, NOON),
    ]
    assert set(initial_files) < set(daily_df.inputFiles())
    assert (
        spark.read.parquet(
            *set(daily_df.inputFiles()).difference(initial_files)
        ).count()
        == 1
    )


def test_overlapping_batches_count_each_view_once(spark, output_dir):
    views = [view("/a", after(minutes)) for minutes in (0, 90, 180)]
    store = Store(spark, output_dir)
    for batch in (views[1:], views[:2], views[:2]):
        page_log.merge_views(store, make_df(spark, SCHEMAS["page_views"], batch))
    assert sorted_rows(store.read(page_log.DAILY_VIEWS)) == [
        (NOON.date(), "/a", 3, after(180))
    ]


def test_interrupted_merge_leaves_committed_archive_readable(
    spark, awkward_dir, output_dir
):
    with stopped_at(Store, "commit", call=2):
        loading.report_archive_merge(spark, awkward_dir, output_dir)
    archive_df = Store(spark, output_dir).read(saved_reports.ARCHIVE)
    committed_keys_df = archive_df.select("report", "report_date", "page")
    first_fetches_sql = """
        SELECT DISTINCT report, report_date, page FROM response_counts
        WHERE fetched_at < report_date + INTERVAL 72 HOUR"""
    assert sorted_rows(committed_keys_df) == query_rows(first_fetches_sql, awkward_dir)
    for _ in range(2):
        assert_matches_sql(loading.report_archive_merge, spark, awkward_dir, output_dir)


def test_index_merge_matches_current_objects_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    first_run_df = loading.objects_index_merge(spark, awkward_dir, output_dir)
    assert {row["action"] for row in first_run_df.collect()} == {
        "insert",
        "update",
        "delete",
        "keep",
    }
    merged_df = documents.read_merged_index(Store(spark, output_dir))
    current_objects_sql = (
        "SELECT * EXCLUDE (description, children) FROM current_objects"
    )
    assert sorted_rows(merged_df) == query_rows(current_objects_sql, awkward_dir)
    rerun_df = loading.objects_index_merge(spark, awkward_dir, output_dir)
    assert sorted_rows(rerun_df.select("action", "old_rows").distinct()) == [
        ("keep", 1)
    ]
    files = Store(spark, output_dir).read(documents.INDEX).inputFiles()
    assert set(files) == set(merged_df.inputFiles())


def test_invalid_responses_are_quarantined_with_reason(spark, tables, output_dir):
    # The response bodies are synthetic and intentionally malformed.
    row_template = (
        '{"dimensionValues":[{"value":"/c/x"}],"metricValues":[{"value":"%s"}]}'
    )
    mixed_body = '{"rows":[%s,{},%s]}' % (row_template % "n/a", row_template % "7")
    bodies = [None, '{"rows":[', '{"error":{"code":429}}', '{"rowCount":0}', mixed_body]
    responses = [{"response_id": n, "body": body} for n, body in enumerate(bodies)]
    flat_df = loading.report_rows_flatten(
        spark, tables(report_responses=responses * 2), output_dir
    )
    assert sorted_rows(flat_df.select("response_id", "position", "views")) == [
        (4, 2, 7)
    ]
    assert sorted_rows(spark.read.parquet(f"{output_dir}/quarantine").drop("page")) == [
        (0, None, "unreadable_body"),
        (1, None, "unreadable_body"),
        (2, None, "error_body"),
        (4, 0, "bad_count"),
        (4, 1, "missing_page"),
    ]


def test_every_export_line_is_loaded_superseded_or_quarantined(
    spark, tables, output_dir
):
    # The export lines are synthetic and intentionally malformed.
    template = '{"_id":{"$oid":"%s"},"name":"%s"}'
    lines = [
        template % fields
        for fields in [(oid(10), "old"), (oid(10).upper(), "new"), ("1", "x")]
    ]
    export_rows = [
        {"line_no": n, "line": line} for n, line in enumerate([*lines, "{}", "{", ""])
    ]
    data_dir = tables(file_exports=export_rows)
    for _ in range(2):
        files_df = loading.import_file_documents(spark, data_dir, output_dir)
        assert sorted_rows(files_df.select("_id", "name")) == [(oid(10), "new")]
        quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
        reasons = Counter(row["reason"] for row in quarantine_df.collect())
        assert reasons == {"malformed_id": 1, "missing_id": 1, "not_a_json_object": 2}


def test_export_rejects_empty_sources(spark, empty_dir, output_dir):
    with pytest.raises(EmptySourcesError):
        loading.export_all_datasets(spark, empty_dir, output_dir)
    assert not Path(output_dir).exists()


def test_restarted_export_preserves_completed_datasets(spark, awkward_dir, output_dir):
    with stopped_at(Location, "create_text", call=4):
        loading.export_all_datasets(spark, awkward_dir, output_dir)
    exported = Path(output_dir).glob("*/*.parquet")
    completed_files = {file for file in exported if file.with_name("_SUCCESS").exists()}
    assert len({file.parent for file in completed_files}) == 3
    assert_matches_sql(loading.export_all_datasets, spark, awkward_dir, output_dir)
    assert all(file.exists() for file in completed_files)
    for dataset in exporting.DATASETS:
        exported = spark.read.parquet(f"{output_dir}/{dataset.__name__}")
        assert_results_equal(exported, dataset(spark, awkward_dir))
