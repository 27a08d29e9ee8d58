"""Tests for exports, the table store and the shared checkpoint directory."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from shelfpulse.sources import store as store_module
from shelfpulse.sources.exports import FORMATS, is_export_complete, write_export
from shelfpulse.sources.folders import Location
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.workspace import materialize, get_checkpoint_dir
from tests.building import after, make_df
from tests.comparing import assert_results_equal, sorted_rows
from tests.stopping import stopped_at

SPECIAL_CHARS = [*"a ,'\\\n\r\t#\0\ufeff\u2028é😀", '"', ""]
COUNTS = Table(
    "counts",
    "item string, n bigint",
    lambda df: df.groupBy("item").agg(F.sum("n").alias("n")),
)
EVENTS = Table("events", "id int, ts timestamp", time="ts")


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_is_lossless(spark, output_dir, file_format):
    texts = [
        None,
        *{"".join(characters) for characters in product(SPECIAL_CHARS, repeat=3)},
    ]
    rows = [
        (None, None, None),
        ("", [], ""),
        *((text, [text, None], text) for text in texts),
    ]
    df = make_df(spark, "first string, `a.list` array<string>, last string", rows)
    assert_results_equal(write_export(df, output_dir, file_format), df)


def test_overwrite_backs_up_previous_export(spark, tmp_path):
    write_export(spark.range(5), str(tmp_path / "numbers"))
    assert write_export(spark.range(2), str(tmp_path / "numbers")).count() == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 5


def test_failed_export_preserves_previous_export(spark, tmp_path):
    failing_df = spark.range(1).select(
        raise_error(lit("stopped")).cast("int").alias("id")
    )
    write_export(spark.range(5), str(tmp_path / "old"))
    for name in ("old", "new"):
        with pytest.raises(PySparkException, match="stopped"):
            write_export(failing_df, str(tmp_path / name))
    assert spark.read.parquet(str(tmp_path / "old")).count() == 5
    assert not is_export_complete(spark, str(tmp_path / "new"))


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_export(spark.range(1), str(tmp_path))


def test_export_is_not_marked_complete_during_move(spark, tmp_path, monkeypatch):
    def checked_move(source, target, original_move=Location.move_to):
        assert not Path(source.path.removeprefix("file:"), "_SUCCESS").exists()
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", checked_move)
    path = str(tmp_path / "numbers")
    write_export(spark.range(5), path)
    with stopped_at(Location, "create_text", call=1):
        write_export(spark.range(2), path)
    assert not is_export_complete(spark, path)
    assert write_export(spark.range(3), path).count() == 3 and is_export_complete(
        spark, path
    )


def test_upsert_writes_only_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_df = store.add(COUNTS, make_df(spark, COUNTS.schema, [("a", 1), ("b", 1)]))
    second_df = store.add(
        COUNTS, make_df(spark, COUNTS.schema, [("b", 2), ("b", 3), ("c", 1)])
    )
    assert sorted_rows(second_df) == [("b", 5), ("c", 1)]
    assert sorted_rows(store.read(COUNTS)) == [("a", 1), ("b", 6), ("c", 1)]
    assert set(store.read(COUNTS).inputFiles()) == {
        *first_df.inputFiles(),
        *second_df.inputFiles(),
    }


def test_changes_are_invisible_until_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.add(COUNTS, make_df(spark, COUNTS.schema, [("a", 1)]))
    store.commit("first")
    store.add(COUNTS, make_df(spark, COUNTS.schema, [("a", 1)]))
    assert sorted_rows(Store(spark, str(tmp_path)).read(COUNTS)) == [("a", 1)]
    store.commit()
    reopened = Store(spark, str(tmp_path))
    assert (sorted_rows(reopened.read(COUNTS)), reopened.progress) == (
        [("a", 2)],
        "first",
    )


def test_compaction_preserves_data_and_marks_old_directories_unused(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLD", 3)
    store = Store(spark, str(tmp_path))
    for _ in range(3):
        assert store.unused_folders() == []
        store.add(COUNTS, make_df(spark, COUNTS.schema, [("a", 1)]))
    assert len(store.unused_folders()) == 3
    assert sorted_rows(spark.read.parquet(*store.read(COUNTS).inputFiles())) == [
        ("a", 3)
    ]


def test_batch_io_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD", 3)
    store = Store(spark, str(tmp_path))
    num_batches = 26
    for day in range(num_batches):
        # Each batch contains one new event and a duplicate of the first event.
        batch_df = make_df(
            spark, EVENTS.schema, [(day, after(day * 24 * 60)), (0, after())]
        )
        assert len(store.read_near(EVENTS, batch_df).inputFiles()) <= 3
        assert sorted_rows(store.add_new(EVENTS, batch_df, "id").select("id")) == [
            (day,)
        ]
        store.commit()
    assert sorted_rows(store.read(EVENTS).select("id")) == [
        (day,) for day in range(num_batches)
    ]
    assert (
        max(commit.stat().st_size for commit in (tmp_path / "commits").iterdir()) < 350
    )
    all_written_df = spark.read.parquet(
        str(tmp_path / "events"), recursiveFileLookup=True
    )
    assert all_written_df.count() < 3 * num_batches


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
