"""Test entity dataset options and source validation."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfpulse.plans import catalog, quality, reports
from shelfpulse.plans.quality.audit import EmptySourcesError, require_sources
from tests.awkward import generate_edge_case_tables
from tests.building import make_df, oid, write_table
from tests.comparing import assert_results_equal, sorted_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (catalog.collections_dataset, "lookups"),
        (catalog.users_dataset, "platform_users"),
        (catalog.learning_objects_dataset, "learning_objects"),
        (catalog.learning_objects_indexed, "objects_index"),
    ],
)
def test_preserves_extra_source_columns(spark, tables, job, table):
    data_dir = tables(**generate_edge_case_tables())
    path = Path(data_dir, f"{table}.parquet")
    source = pq.read_table(path)
    pq.write_table(
        source.append_column("new.field", pa.array([[1, None]] * len(source))), path
    )
    assert job(spark, data_dir).first()["new.field"] == [1, None]


def test_supports_binary_lookup_ids(spark, tmp_path):
    lookups = pa.table(
        {"_id": [bytes.fromhex(oid(0xAB))], "kind": ["tag"], "name": ["Lab"]}
    )
    pq.write_table(lookups, tmp_path / "lookups.parquet")
    assert sorted_rows(catalog.name_dimensions(spark, str(tmp_path))) == [
        ("tag", oid(0xAB), "Lab")
    ]


def test_users_can_be_loaded_without_pii_columns(spark, awkward_dir):
    assert catalog.users_dataset(spark, awkward_dir, columns=["_id"]).columns == ["_id"]


@pytest.mark.parametrize("job", [catalog.downloads_dataset, quality.clean_iso_dates])
def test_strict_mode_fails_on_bad_values(spark, awkward_dir, job):
    with pytest.raises(PySparkException, match="not an (id|ISO)"):
        job(spark, awkward_dir, strict=True).collect()


def test_require_sources_reports_all_empty_or_missing_sources(spark, tmp_path):
    rows_by_table = generate_edge_case_tables()
    rows_by_table["ratings"] = []
    rows_by_table["lookups"] = [
        row for row in rows_by_table["lookups"] if row["kind"] != "tag"
    ]
    del rows_by_table["downloads"]
    for name, rows in rows_by_table.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    with pytest.raises(EmptySourcesError, match="downloads, ratings, tags$"):
        require_sources(spark, str(tmp_path))


def test_jobs_read_temp_views_from_catalog(spark, awkward_dir):
    session = spark.newSession()
    for name in ("page_views", "learning_objects", "objects_index", "lookups"):
        session.read.parquet(f"{awkward_dir}/{name}.parquet").createTempView(name)
    report = reports.detail_page_views(session, "catalog:")
    assert_results_equal(report, reports.detail_page_views(spark, awkward_dir))
    rating = (bytes.fromhex(oid(1)), 5, 0)
    make_df(session, "user binary, value tinyint, extra int", [rating]).createTempView(
        "ratings"
    )
    assert sorted_rows(catalog.ratings_dataset(session, "catalog:")) == [
        (5, None, oid(1), None, None)
    ]
