"""Test the toxicity classifier on held-out documents. The insults are synthetic test data."""

import shutil
import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.llm import jobs
from shelfpulse.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.llm.samples import make_corpus, edge_case_rows, random_text, read_table_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "dunderpate", "nincompoop"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    toxic_texts = [
        f"{random_text(rng, 30)} {rng.choice(INSULTS)}, {random_text(rng, 9)}"
        for _ in range(60)
    ]
    rows = [
        *enumerate(toxic_texts + [random_text(rng, 40) for _ in range(240)]),
        *edge_case_rows(),
    ]
    labels = [(n, int(n < 60)) for n in range(300)]
    labels += [
        (0, 0),
        (None, 1),
        (1001, 0),
        (-5, 0),
        (1007, 0),
        (1010, 0),
        (1003, None),
        (777, 1),
    ]
    return make_corpus(spark, rows), make_df(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, examples_per_class=200)


def score_texts(spark, model, texts):
    scored_df = make_corpus(spark, list(enumerate(texts))).select(
        "doc_id", toxicity_score(model)
    )
    return [score for _, score in sorted_rows(scored_df)]


def test_unseen_misspelled_insults_score_as_toxic(spark, model):
    clean_text = random_text(Random(2), 20)
    texts = [
        f"{clean_text} {word}"
        for word in ("BLOCKHEADD!", "dundrpate", "n1ncompoop", "window")
    ]
    *misspelled_scores, clean_score = score_texts(spark, model, texts)
    assert min(misspelled_scores) > 0.7 > 0.3 > clean_score


def test_subwords_share_embeddings_when_vector_count_is_limited(spark, labelled, model):
    small_model = train_toxicity(*labelled, examples_per_class=200, vectors=2)
    assert (
        len(small_model.embeddings) == 2
        and small_model.subwords.tolist() == model.subwords.tolist()
    )
    clean_text = random_text(Random(2), 20)
    *toxic_scores, clean_score = score_texts(
        spark, small_model, [f"{clean_text} {word}" for word in (*INSULTS, "window")]
    )
    assert min(toxic_scores) > 0.7 > 0.3 > clean_score


def test_long_text_is_scored_without_truncation(spark, model):
    clean_text = random_text(Random(3), 100_000)
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, clean_text + " blockhead" * 4000]
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_edge_case_rows_and_keeps_non_toxic_rows(spark, model):
    null_score, empty_score, blank_score = score_texts(spark, model, [None, "", " \n"])
    assert 0 < null_score == empty_score == blank_score < 0.7
    docs = make_corpus(
        spark,
        [
            *edge_case_rows(),
            (1, "You blockhead, you nincompoop."),
            (None, "dunderpate"),
        ],
    )
    assert sorted_rows(drop_toxic(docs, model)) == sorted_rows(
        make_corpus(spark, edge_case_rows())
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (9, 1)], [(1, 0), (2, 1)]])
def test_insufficient_labels_produce_neutral_scores(spark, labels):
    fitted_model = train_toxicity(
        make_corpus(spark, [(1, "a"), (2, "b")]), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert score_texts(spark, fitted_model, ["a", "b", None]) == pytest.approx(
        [0.5] * 3
    )


@pytest.mark.parametrize(
    ("folder", "least"), [("sample_dir", 0.8), ("large_sample_dir", 0.9)]
)
def test_held_out_precision_and_recall_meet_minimum(spark, request, folder, least):
    data_dir = request.getfixturevalue(folder)
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_pos >= least * (true_pos + max(false_neg, false_pos))


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1)}
        for doc_id, toxic in reversed(
            read_table_rows(sample_dir, "labels", "doc_id", "toxic")
        )
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert sorted_rows(jobs.toxicity_scores(spark, tmp_path)) == sorted_rows(
        jobs.toxicity_scores(spark, sample_dir)
    )
