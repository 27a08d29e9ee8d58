"""Tests for native database formats: 12-byte IDs, separate lookup tables and string dates."""

import json
import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfpulse.jobs import JOBS
from shelfpulse.plans import catalog, loading
from shelfpulse.sources.schemas import ID_COLUMNS, LOOKUP_TABLES, SCHEMAS
from tests.building import NOON, at, oid, version
from tests.comparing import assert_results_equal, sorted_rows

JOBS_WITH_IDS = [
    *(
        name
        for name in catalog.__all__
        if name not in ("files_dataset", "scan_documents")
    ),
    "dangling_references",
    "detail_page_views",
    "organization_downloads",
    "rating_summary",
    "signup_growth",
    "source_audit",
    "stream_latest_ratings",
]


def copy_with_converted_ids(data_dir, target_dir, convert, id_type, split=False):
    """Copy the tables with every string ID converted and return the target directory."""

    def convert_ids(value):
        return (
            [*map(convert_ids, value)]
            if isinstance(value, list)
            else value and convert(value) or None
        )

    Path(target_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for index, field in enumerate(table.schema):
            is_free_text = (name, field.name) == ("platform_users", "organization")
            if (
                field.name in ID_COLUMNS
                and field.type != pa.binary()
                and not is_free_text
            ):
                target_type = (
                    pa.list_(id_type) if pa.types.is_list(field.type) else id_type
                )
                table = table.set_column(
                    index,
                    field.name,
                    pa.array(convert_ids(table[index].to_pylist()), target_type),
                )
        if split and name == "lookups":
            for lookup_name, kind in LOOKUP_TABLES.items():
                lookup_table = table.filter(pc.field("kind") == kind).drop_columns(
                    "kind"
                )
                pq.write_table(lookup_table, f"{target_dir}/{lookup_name}.parquet")
        else:
            pq.write_table(table, f"{target_dir}/{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def both_forms(sample_dir, tmp_path_factory):
    """Return paths to hex and native copies of the sample tables, with malformed IDs nulled."""

    def valid_id_or_none(text):
        return text if re.fullmatch("[0-9a-f]{24}", text) else None

    hex_dir = copy_with_converted_ids(
        sample_dir, tmp_path_factory.mktemp("hex"), valid_id_or_none, pa.string()
    )
    return hex_dir, copy_with_converted_ids(
        hex_dir, tmp_path_factory.mktemp("bytes"), bytes.fromhex, pa.binary(), True
    )


@pytest.mark.parametrize("name", JOBS_WITH_IDS)
def test_job_results_match_for_hex_and_native_formats(spark, both_forms, name):
    assert_results_equal(*(JOBS[name](spark, data_dir) for data_dir in both_forms))


def test_import_converts_binary_ids_to_hex_and_resolves_names(
    spark, tables, tmp_path, output_dir
):
    topic, tag, short_id = oid(1), oid(2), "abcd"
    data_dir = tables(
        lookups=[{"_id": topic, "kind": "topic", "name": "Ciphers"}],
        learning_objects=[
            version("a", _id=oid(3), topics=[topic, short_id, None, topic], tags=[tag])
        ],
        objects_index=[version("a", _id=oid(3), topics=[])],
        ratings=[{"_id": oid(4), "user": short_id, "source": oid(3)}],
    )
    native_dir = copy_with_converted_ids(
        data_dir, tmp_path / "native", bytes.fromhex, pa.binary(), split=True
    )
    expected_names = ["Ciphers", "Ciphers", f"Unknown Tag ({tag})"]
    assert sorted_rows(
        loading.import_binary_id_tables(spark, native_dir, output_dir)
    ) == [
        ("learning_objects", oid(3), NOON, [topic, topic, tag], expected_names),
        ("objects_index", oid(3), NOON, [], []),
        ("ratings", oid(4), NOON, [oid(3)], []),
        ("topics", topic, NOON, [], []),
    ]
    stored_df = catalog.learning_objects_dataset(spark, output_dir)
    assert sorted_rows(stored_df.select("topics")) == [([topic, None, None, topic],)]
    with pytest.raises(Exception, match="not an id of 12 bytes: ABCD"):
        loading.import_binary_id_tables(
            spark, native_dir, tables=["ratings"], strict=True
        )


def test_import_parses_submission_timestamps_and_joins_versions(spark, tmp_path):
    timestamp_cases = {
        "2021-06-09T01:00:00+05:30Z": (date(2021, 6, 9), at("2021-06-08T19:30")),
        "2021-06-09 23:59:59.123456789-01:00": (
            date(2021, 6, 9),
            at("2021-06-10T00:59:59.123456"),
        ),
        "2021-06-09T08:15": (date(2021, 6, 9), at("2021-06-09T08:15")),
        "2021-06-09T08:15-02:00": (date(2021, 6, 9), at("2021-06-09T10:15")),
        "2020-366": (date(2020, 12, 31), at("2020-12-31")),
        "19691231": (date(1969, 12, 31), at("1969-12-31")),
        "2021-06-09T01:00:00-05:30Z": (None, None),
        "2021-02-30": (None, None),
    }
    cases = [
        *timestamp_cases.items(),
        ({"$date": 1500}, (date(1970, 1, 1), at("1970-01-01T00:00:01.5"))),
    ]
    submissions = [
        {
            "_id": {"$oid": oid(n)},
            "learningObjectId": {"$oid": oid(100 + n)},
            "timestamp": raw_ts,
        }
        for n, (raw_ts, _) in enumerate(cases)
    ]
    learning_object = {
        "_id": {"$oid": oid(100)},
        "version": {"$numberInt": "2"},
        "topics": [None, "X"],
    }
    (tmp_path / "submissions.json").write_text("\n".join(map(json.dumps, submissions)))
    (tmp_path / "learning_objects.json").write_text(json.dumps(learning_object))
    loaded_df = loading.import_catalog_exports(spark, str(tmp_path))
    expected = [(oid(n), *dates) for n, (_, dates) in enumerate(cases)]
    assert (
        sorted_rows(loaded_df.select("_id", "submitted_on", "submitted_at")) == expected
    )
    assert sorted_rows(loaded_df.select("_id", "version", "topics").dropna()) == [
        (oid(0), 2, [None, "X"])
    ]
    with pytest.raises(Exception, match="not an ISO-8601 date"):
        loading.import_catalog_exports(spark, str(tmp_path), strict=True)
