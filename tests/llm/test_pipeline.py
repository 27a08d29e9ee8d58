"""Test the corpus pipeline end to end, along with behavior shared by all jobs."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfpulse.llm import jobs
from shelfpulse.llm.corpus import read_table
from shelfpulse.sources.workspace import materialize
from tests.comparing import sorted_rows
from tests.llm.samples import make_corpus, edge_case_rows, read_table_rows

COLUMNS = {
    jobs.source_mix: "doc_id size source_size target taken copies source",
    jobs.near_duplicates: "doc_id n_shingles component_id kept",
    jobs.toxicity_scores: "doc_id held_out score predicted",
    jobs.secret_findings: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.training_shards: "slot sequence shard byte_offset n_tokens crc32",
    jobs.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    jobs.language_model_scores: (
        "doc_id held_out n_tokens n_known train_tokens base_score score bits_per_byte"
    ),
    jobs.similar_documents: "query_id rank doc_id score",
    jobs.packed_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    jobs.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    corpus_pipeline.run: "doc_id piece start length ids_crc32 sequence_id offset",
}


def stage_results(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def ids_of(rows):
    return Counter(doc_id for (doc_id,) in rows.select("doc_id").collect())


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    *stage_dfs, packed_df = stage_results(spark, docs, sample_dir)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic, exact_deduped, near_deduped, mixed = map(ids_of, stage_dfs)

    labels = read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    counts = Counter((toxic, doc_id in non_toxic) for doc_id, toxic in labels)
    assert (
        counts[0, True] > 50 * counts[0, False]
        and counts[1, False] > 9 * counts[1, True]
    )
    min_id_by_text = {
        text: n
        for n, text in sorted(read_table_rows(sample_dir), reverse=True)
        if n in non_toxic
    }
    assert exact_deduped == Counter(min_id_by_text.values())
    assert (
        near_deduped < exact_deduped
        and near_deduped.total() > 0.9 * exact_deduped.total()
    )
    assert mixed.keys() < near_deduped.keys() and 1 < max(mixed.values()) <= 3
    assert ids_of(packed_df.where("piece = 0")) == mixed
    assert sorted_rows(corpus_pipeline.run(spark, sample_dir)) == sorted_rows(packed_df)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, sample_dir):
    rows = [(*row, None) for row in edge_case_rows()] * 2
    docs = make_corpus(spark, rows, "doc_id long, text string, source string")
    *stage_dfs, packed_df = stage_results(spark, docs, sample_dir)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    expected_ids = [-5, 1002, 1003, 1005, 1006, 1007, 1008, 1009, 1010, 1010, None]
    assert (
        ids_of(stage_dfs[-1])
        == ids_of(packed_df.where("piece = 0"))
        == Counter(expected_ids)
    )


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path, job):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), tmp_path / table
        )
    result = job(spark, str(tmp_path))
    assert (result.columns, result.collect()) == (COLUMNS[job].split(), [])


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.exact_duplicates])
def test_mixing_and_exact_dedup_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, job
):
    with redirect_stdout(StringIO()) as plan:
        job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", plan.getvalue()
    )
