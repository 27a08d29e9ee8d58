"""Test Extended JSON parsing. The malformed input lines are intentional."""

import json

import pyarrow.parquet as pq
import pytest

from shelfpulse import streaming
from shelfpulse.plans import catalog, quality, reports
from shelfpulse.sources.documents import decode_documents, parse_objects, read_documents
from shelfpulse.sources.schemas import SCHEMAS
from shelfpulse.sources.tables import Tables
from tests.building import at, make_df, oid
from tests.comparing import query_rows, assert_results_equal, sorted_rows

ID = oid(0xAB)


def make_lines_df(spark, *documents):
    lines = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    return make_df(spark, "line string", [(line,) for line in lines])


def wrapped(value):
    """Serialize bytes and datetimes as Extended JSON `$oid` and `$date` wrappers."""
    if isinstance(value, bytes):
        return {"$oid": value.hex()}
    return {"$date": value.isoformat()}


def test_schema_inference_unwraps_nested_extended_json(spark):
    first_doc = {
        "_id": {"$oid": ID.upper()},
        "size": 5,
        "ratio": 1,
        "log": [{"at": {"$date": "2020-01-01T00:00+01:00"}, "by": [{"$oid": ID}]}],
        "mixed": 1,
        "odd `OBJECT<a.b": True,
    }
    second_doc = {
        "size": {"$numberLong": "8589934592"},
        "ratio": {"$numberDouble": "0.5"},
        "log": [{"at": {"$date": {"$numberLong": "1500"}}}, None],
        "mixed": "one",
    }
    decoded_df = decode_documents(
        make_lines_df(spark, first_doc, second_doc, '{"cut": ')
    )
    assert decoded_df.dtypes == [
        ("_id", "string"),
        ("log", "array<struct<at:timestamp,by:array<string>>>"),
        ("mixed", "string"),
        ("odd `OBJECT<a.b", "boolean"),
        ("ratio", "double"),
        ("size", "bigint"),
    ]
    assert sorted_rows(decoded_df) == [
        (ID, [{"at": at("2019-12-31T23:00"), "by": [ID]}], "1", True, 1.0, 5),
        (
            None,
            [{"at": at("1970-01-01T00:00:01.5"), "by": None}, None],
            "one",
            None,
            0.5,
            2**33,
        ),
    ]


def test_mixed_type_field_is_unwrapped_to_strings(spark):
    cases = {
        "12 KB": "12 KB",
        '{"$oid":"quoted"}': '{"$oid":"quoted"}',
        "723259": {"$numberLong": "723259"},
        "0.5": {"$numberDouble": "0.5"},
        "NaN": {"$numberDouble": "NaN"},
        ID: {"$oid": ID.upper()},
        "2020-01-01T00:00:00Z": {"$date": "2020-01-01T00:00:00Z"},
        "1970-01-01T00:00:01.500Z": {"$date": {"$numberLong": "1500"}},
        f'[7,{{"by":"{ID}"}}]': [{"$numberInt": "7"}, {"by": {"$oid": ID}}],
        '{"at":["1970-01-01T00:00:00.000Z"]}': {"at": [{"$date": 0}]},
        "true": True,
        None: None,
    }
    decoded_df = decode_documents(
        make_lines_df(spark, *({"n": n, "v": v} for n, v in enumerate(cases.values())))
    )
    assert sorted_rows(decoded_df) == list(enumerate(cases))


def test_parses_timestamps_from_wrapped_epoch_millis_and_strings(spark):
    timestamps = [
        {"$date": 1_600_000_000_000},
        "2020-09-13T12:26:40+00:00Z",
        "2020-09-13 07:26:40-05:00",
    ]
    lines_df = make_lines_df(
        spark, *({"at": value} for value in [*timestamps, "soon", None])
    )
    expected = [(at("2020-09-13T12:26:40"),)] * 3 + [(None,)] * 2
    assert sorted_rows(decode_documents(lines_df, "at timestamp")) == expected
    with pytest.raises(Exception, match="not a date: soon"):
        decode_documents(lines_df, "at timestamp", strict=True).collect()


def test_keys_differing_in_case_map_to_separate_columns(spark):
    decoded_df = decode_documents(
        make_lines_df(
            spark, {"name": "a", "in": {"x": 1}}, {"Name": "b", "in": {"X": 2}}
        )
    )
    assert decoded_df.dtypes == [
        ("Name_2", "string"),
        ("in", "struct<X_2:bigint,x:bigint>"),
        ("name", "string"),
    ]
    assert sorted_rows(decoded_df.select("name", "Name_2", "in.*")) == [
        (None, "b", 2, None),
        ("a", None, None, 1),
    ]


def test_deduplicates_keys_without_changing_session_config(spark):
    lines = [
        r'{"a": 1, "b": "}{\"a\":", "\u0061" : [{"c": 1, "c": {"c": 2}}, {"c": 3}], "ab": {}}',
        '{"b": {"a": [1, {"b": 2}]}, "b": "x:", "b": "y"}',
    ]
    parsed_df = parse_objects(make_lines_df(spark, *lines), "line").selectExpr(
        "to_json(document)"
    )
    assert [json.loads(text) for (text,) in parsed_df.collect()] == [
        json.loads(line) for line in lines
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_explicit_schema_drops_extra_fields_and_fills_missing_with_null(
    spark, tmp_path
):
    (tmp_path / "index.json").write_text(
        '{"cuid": "c1", "author": {"username": "ann", "age": 3}}'
    )
    schema = "author struct<username:string>, status string"
    assert sorted_rows(read_documents(spark, str(tmp_path), schema)) == [
        ({"username": "ann"}, None)
    ]


def test_skips_lines_that_are_not_valid_json_objects(spark):
    invalid_lines = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 5]',
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "",
    ]
    assert sorted_rows(
        decode_documents(make_lines_df(spark, ' {"a": 3} ', *invalid_lines), "a int")
    ) == [(3,)]


def test_field_inference_uses_last_value_of_duplicate_key(spark, tables):
    line = '{"a": 1, "a": {"b": "x", "b": null}, "c": {"$oid": "x", "$oid": "y"}}'
    fields_df = quality.infer_export_fields(
        spark, tables(file_exports=[{"line_no": 1, "line": line}])
    )
    types = dict(sorted_rows(fields_df.select("field", "type")))
    assert (
        types == {"a": "object", "a.b": "null", "c": "objectId"}
        and fields_df.count() == 3
    )


def test_equivalent_field_paths_are_counted_once_per_document(spark, tables):
    lines = [
        r'{"a.b": 1, "a": {"b": 2}}',
        r'{"a\u002eb": 1, "a": {"b": 2}}',
        '{"a": {"b": 3}}',
    ]
    export_rows = [{"line_no": n, "line": line} for n, line in enumerate(lines * 2)]
    fields_df = quality.infer_export_fields(spark, tables(file_exports=export_rows))
    assert sorted_rows(fields_df) == [
        ("a", "object", 6, 1.0),
        ("a.b", "number", 6, 1.0),
    ]


def test_infers_deeply_nested_fields(spark, tables):
    line = '{"a":' * 40 + "1" + "}" * 40
    fields_df = quality.infer_export_fields(
        spark, tables(file_exports=[{"line_no": 1, "line": line}])
    )
    assert sorted_rows(fields_df)[-1] == (".".join("a" * 40), "number", 1, 1.0)


def test_scan_documents_reads_file_export_with_inferred_schema(spark, sample_dir):
    documents = catalog.scan_documents(spark, sample_dir)
    assert (
        documents.count()
        == query_rows("SELECT count(*) FROM file_documents", sample_dir)[0][0]
    )
    actual = set(
        sorted_rows(documents.select("_id", "name", "uploaded.at", "uploaded.by"))
    )
    assert actual >= set(
        query_rows("SELECT _id, name, uploaded_at, uploaded_by FROM files", sample_dir)
    )


def test_scan_documents_removes_all_extended_json_wrappers(spark, large_sample_dir):
    documents = catalog.scan_documents(spark, large_sample_dir)
    assert documents.filter("to_json(struct(*)) RLIKE '[$](oid|date|number)'").isEmpty()
    sizes = query_rows(
        "SELECT _id, size::VARCHAR FROM files WHERE size IS NOT NULL", large_sample_dir
    )
    assert set(sorted_rows(documents.select("_id", "size"))) >= set(sizes)


@pytest.mark.parametrize(
    "job",
    [
        reports.detail_page_views,
        reports.object_traffic_history,
        catalog.downloads_dataset,
        catalog.learning_objects_indexed,
        streaming.stream_latest_ratings,
    ],
)
def test_jobs_return_same_results_for_json_and_parquet(
    spark, awkward_dir, tmp_path, job
):
    for name in SCHEMAS:
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        json_lines = "\n".join(json.dumps(row, default=wrapped) for row in rows)
        (tmp_path / f"{name}.json").write_text(json_lines)
    assert_results_equal(job(spark, str(tmp_path)), job(spark, awkward_dir))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table ratings"):
        Tables(spark, str(tmp_path)).read("ratings")
