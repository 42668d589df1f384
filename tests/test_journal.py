from pathlib import Path
from shutil import copytree, ignore_patterns
from types import SimpleNamespace

import pytest

from shardtide import scratch
from shardtide.sources.journal import Journal, UpsertTable
from tests.helpers import create_df, rows, settings

SCHEMA = "name string, size int"


def test_batch_is_published_atomically(spark, folder):
    journal = Journal(spark, folder)
    df = create_df(spark, SCHEMA, [("a", 1)])
    with pytest.raises(RuntimeError), journal.publish() as staged_batch:
        staged_batch.write("first", df)
        assert journal.read("first", SCHEMA).isEmpty()
        raise RuntimeError
    assert list(Path(folder).iterdir()) == []

    with journal.publish() as staged_batch:
        staged_batch.write("first", df)
        staged_batch.write("second", df)
    assert rows(journal.read("first", SCHEMA)) == [("a", 1, 1)]
    assert rows(journal.read("second", SCHEMA)) == [("a", 1, 1)]


def test_published_batch_cannot_be_overwritten(spark, folder):
    journal = Journal(spark, f"{folder}/batch=5/with space, and comma")
    for batch_id in (-1, 10, 9):
        with journal.publish(batch_id) as staged_batch:
            staged_batch.write("rows", create_df(spark, SCHEMA, [("a", batch_id)]))
    with pytest.raises(FileExistsError):
        journal.mark(9)
    assert journal.batches() == [-1, 9, 10]
    assert rows(journal.read("rows", SCHEMA, [9])) == [("a", 9, 9)]


def test_upserts_and_deletes_survive_snapshots_and_archiving(spark, folder):
    table = UpsertTable(spark, f"{folder}/whole", SCHEMA, ["name"], snapshot_every=2)
    steps = [
        ([("a", 1, False), ("b", 1, False)], [("a", 1), ("b", 1)]),
        ([("a", None, False)], [("a", None), ("b", 1)]),
        ([("b", None, True), ("c", 3, False)], [("a", None), ("c", 3)]),
        ([], [("a", None), ("c", 3)]),
        ([("a", None, True)], [("c", 3)]),
        ([("b", 5, False)], [("b", 5), ("c", 3)]),
    ]
    for changes, expected in steps:
        table.upsert(create_df(spark, f"{SCHEMA}, is_deleted boolean", changes))
        assert rows(table.current()) == expected
    scanned_batches = {
        Path(file).parents[1].name for file in table.current().inputFiles()
    }
    assert scanned_batches == {"batch=4", "batch=5"}

    copytree(
        f"{folder}/whole", f"{folder}/recent", ignore=ignore_patterns("batch=[123]")
    )
    assert (
        rows(UpsertTable(spark, f"{folder}/recent", SCHEMA, ["name"]).current())
        == expected
    )


def test_table_does_not_relist_directory_after_first_use(spark, folder, monkeypatch):
    table = UpsertTable(spark, folder, SCHEMA, ["name"], snapshot_every=2)
    table.upsert(create_df(spark, SCHEMA, [("a", 1), ("b", 1)]))
    assert table.last_number() == 1
    monkeypatch.delattr("shardtide.sources.journal.matching_paths")
    for size in (2, 3):
        table.upsert(create_df(spark, SCHEMA, [("a", size)]))
    assert rows(table.current(among=create_df(spark, "name string", [("a",)]))) == [
        ("a", 3)
    ]


def test_update_is_recomputed_on_write_conflict(spark, folder):
    table, concurrent_writer = (
        UpsertTable(spark, folder, SCHEMA, ["name"]) for _ in range(2)
    )

    def count_rows(current_df, batch_id):
        if batch_id == 1:
            concurrent_writer.upsert(create_df(spark, SCHEMA, [("rival", 0)]))
        return create_df(spark, SCHEMA, [("rows seen", current_df.count())])

    assert table.update(count_rows) == 2
    assert rows(table.current()) == [("rival", 0), ("rows seen", 1)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    (tmp_path / "foreign").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.SHARED_DIR_SETTING: tmp_path}):
            unscoped_df = scratch.materialize(spark.range(3))
            with scratch.scratch_scope(spark):
                assert (
                    str(tmp_path) in scratch.materialize(spark.range(3)).inputFiles()[0]
                )
    assert sorted(path.name[:5] for path in tmp_path.iterdir()) == ["appli", "forei"]
    assert unscoped_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
