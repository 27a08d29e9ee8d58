"""Test physical plan properties that affect cluster performance but not results."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct

from shelfpulse.jobs import JOBS
from shelfpulse.operators.joins import filter_by_key, join_dimension
from shelfpulse.plans import catalog, half_year, reports
from shelfpulse.plans.statements import get_job_sql
from shelfpulse.sources.tables import DEDUPLICATED_MARKER
from tests.awkward import generate_edge_case_tables
from tests.building import write_table, write_tables
from tests.comparing import assert_results_equal, sorted_rows, run_sql

LOG_REPORTS = [
    reports.detail_page_views,
    reports.browse_page_views,
    reports.collection_page_views,
]


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture(scope="module")
def landed_dir(tmp_path_factory):
    """Write the edge-case tables with a deduplicated page view log and its marker file."""
    table_rows = generate_edge_case_tables()
    data_dir = Path(write_tables(tmp_path_factory.mktemp("landed"), **table_rows))
    log_path = data_dir / "page_views.parquet"
    log_path.unlink()
    events_by_id = {row["event_id"]: row for row in table_rows["page_views"]}
    write_table(log_path / "0.parquet", "page_views", list(events_by_id.values()))
    (log_path / DEDUPLICATED_MARKER).touch()
    return str(data_dir)


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_table_scans(df, table):
    return [
        line for line in explain_plan(df).splitlines() if f"/{table}.parquet]" in line
    ]


@pytest.mark.parametrize("report", LOG_REPORTS)
def test_reports_scan_log_once_with_column_pruning_and_filter_pushdown(
    spark, awkward_dir, report
):
    (scan,) = find_table_scans(report(spark, awkward_dir), "page_views")
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp,url:string>" in scan
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan


def test_index_scan_pushes_down_released_filter_and_prunes_columns(spark, awkward_dir):
    (scan,) = find_table_scans(
        catalog.released_object_paths(spark, awkward_dir), "objects_index"
    )
    assert "EqualTo(status,released)" in scan
    assert (
        "ReadSchema: struct<cuid:string,status:string,author:struct<username:string>>"
        in scan
    )


@pytest.mark.parametrize("name", [*reports.__all__, *catalog.__all__])
def test_reports_and_datasets_avoid_python_udfs_and_nested_loop_joins(
    spark, awkward_dir, name
):
    assert not re.search(
        "Python|NestedLoop|Cartesian", explain_plan(JOBS[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", [catalog.learning_objects_indexed, catalog.directory_users_dataset]
)
def test_names_are_resolved_without_a_shuffle(spark, awkward_dir, job):
    assert "Exchange" not in explain_plan(job(spark, awkward_dir))


@pytest.mark.parametrize(
    "name", ["trending_objects", "top_search_terms", "top_objects_per_topic"]
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .*, Partial", explain_plan(JOBS[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name", ["search_outcomes", "approx_time_on_page", "crawler_visitors"]
)
def test_windows_are_not_partitioned_by_visitor_alone(spark, awkward_dir, name):
    plan = explain_plan(JOBS[name](spark, awkward_dir))
    keys = re.findall(r"windowspecdefinition\((\w+)#\w+, (\w+)", plan)
    assert keys and set(keys) <= {("visitor_id", "_slice"), ("visitor_id", "_slot")}


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and tune AQE to detect the skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_join_to_aggregated_dimension_uses_skew_join(skewed):
    joined_df = join_dimension(skewed, skewed.groupBy("key").agg(count("*")), "key")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in explain_plan(joined_df)


def test_filter_by_key_before_aggregation_uses_skew_join(skewed):
    filtered_df = filter_by_key(
        skewed, skewed.filter("key < 3").select("key").distinct(), "key"
    )
    counts_df = filtered_df.groupBy("key").agg(count_distinct("id"))
    assert sorted_rows(counts_df) == [(0, 30_000), (1, 1), (2, 1)]
    assert "skew=true" in explain_plan(counts_df)


def test_deduplicated_log_is_aggregated_with_one_shuffle(
    spark, awkward_dir, landed_dir
):
    assert (
        explain_plan(reports.browse_page_views(spark, awkward_dir)).count("Exchange")
        == 2
    )
    assert (
        explain_plan(reports.browse_page_views(spark, landed_dir)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["detail_page_views", "topic_demand_and_supply", "visitor_sessions"]
)
def test_deduplicated_log_gives_same_results_as_raw_log(
    spark, awkward_dir, landed_dir, name
):
    job = getattr(half_year, name, JOBS[name])
    assert_results_equal(job(spark, landed_dir), run_sql(get_job_sql(job), awkward_dir))
