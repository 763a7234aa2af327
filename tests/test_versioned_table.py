"""Tests for atomic commits to versioned tables."""

import random

import pytest
from pyspark.sql import functions as F

from cabcart import filesystem
from cabcart.errors import BatchRejected, ConcurrentWrite
from cabcart.sinks import keyed
from cabcart.sinks.keyed import KeyedTable
from cabcart.sinks.versioned import Batch, VersionedTable, publish
from tests.comparison import assert_same_rows
from tests.inspection import work_done

SCHEMA = "part string, n long"
ROWS = [("a", 1), ("b", 2)]


@pytest.fixture
def table(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), partition_by="part")
    table.append(frame(SCHEMA, ROWS), marks={"first": 1})
    return table


def reopen_table(table):
    return VersionedTable(table.spark, table.path)


def test_reopened_table_restores_rows_marks_and_partitioning(table):
    assert_same_rows(reopen_table(table).read(), ROWS)
    assert_same_rows(reopen_table(table).read(["b", "absent"]), ROWS[1:])
    assert reopen_table(table).marks == {"first": 1}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_staged_rows_are_not_visible_before_commit(table, frame):
    batch = table.stage(frame(SCHEMA, [("c", 3)]))
    assert_same_rows(reopen_table(table).read(), ROWS)
    assert [path.endswith(batch.folders[0]) for path in table.unused_folders()] == [
        True
    ]


def test_failed_overwrite_preserves_existing_rows(table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(table.read().withColumn("n", F.expr("1 div (n - 2)")))
    assert_same_rows(reopen_table(table).read(), ROWS)


def test_reader_keeps_snapshot_after_overwrite(table, frame):
    snapshot_df = table.read()
    table.overwrite(frame(SCHEMA, [("c", 3)]))
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.read(), [("c", 3)])


def test_merge_rewrites_only_affected_partitions(table, frame):
    unaffected_files = table.read(["b"]).inputFiles()
    table.merge(
        frame(SCHEMA, [("a", 10), ("c", 3)]),
        lambda df: df.groupBy("part").agg(F.sum("n").alias("n")),
    )
    assert_same_rows(table.read(), [("a", 11), ("b", 2), ("c", 3)])
    assert table.read(["b"]).inputFiles() == unaffected_files


def test_stale_writer_raises_concurrent_write(table, frame):
    reopen_table(table).append(frame(SCHEMA, [("c", 3)]))
    with pytest.raises(ConcurrentWrite):
        table.append(frame(SCHEMA, [("d", 4)]))
    assert_same_rows(reopen_table(table).read(), [*ROWS, ("c", 3)])


def test_publish_allows_schema_changes(frame, tmp_path):
    publish(frame(SCHEMA, ROWS), str(tmp_path))
    published_df = publish(
        frame("batch string, n double", [("own value", 0.5)]), str(tmp_path)
    )
    assert [row.asDict() for row in published_df.collect()] == [
        {"batch": "own value", "n": 0.5}
    ]


def test_append_rejects_column_type_change(table, frame):
    with pytest.raises(BatchRejected, match="bigint"):
        table.append(frame("part string, n string", [("a", "one")]))


def test_long_commit_history_keeps_metadata_io_bounded(table, tmp_path, monkeypatch):
    active_folders = list(table.content.folders)
    for i in range(300):
        batch = Batch(table.content.schema, (f"_batch=n{i}/part=p{i % 100}",))
        replaced = [f"p{i // 7}"] if i % 7 == 0 else []
        table.commit(batch, replaced, marks={f"mark {i % 9}": [i]})
        active_folders = [
            name for name in active_folders if name.split("=")[-1] not in replaced
        ]
        active_folders += batch.folders
    entry_count = sum(
        f.read_text().count("_batch=") for f in tmp_path.glob("*/_versions/*.json")
    )
    assert entry_count < 10 * 300

    calls, resolve = [], filesystem.resolve
    monkeypatch.setattr(
        filesystem, "resolve", lambda *args: calls.append(args) or resolve(*args)
    )
    reopened = reopen_table(table)
    assert (reopened.version, reopened.content, reopened.marks) == (
        301,
        table.content,
        table.marks,
    )
    assert list(reopened.content.folders) == active_folders and reopened.marks[
        "mark 2"
    ] == [299]
    assert len(calls) < 30


def test_sparse_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=["id"])
    table.upsert(spark.range(200_000).withColumn("n", F.lit(0)))
    with work_done(spark) as metrics:
        table.upsert(spark.range(0, 200_000, 20_000).withColumn("n", F.lit(1)))
        totals = (
            KeyedTable(spark, str(tmp_path))
            .current()
            .agg(F.count("*"), F.sum("n"))
            .first()
        )
    assert (
        totals == (200_000, 10) and metrics["wrote"] == 10 and metrics["shuffled"] < 100
    )


@pytest.mark.parametrize("precedence", [[], ["line"]])
def test_compaction_preserves_upserts_and_deletes(
    spark, frame, tmp_path, monkeypatch, precedence
):
    monkeypatch.setattr(keyed, "_MOST_CHANGE_FOLDERS", 1)
    rng = random.Random(0)
    schema = "id long, line long"
    table = KeyedTable(spark, str(tmp_path), ["id"], precedence)
    expected = dict.fromkeys(range(60), 5)
    table.upsert(frame(schema, expected.items()))
    for _ in range(6):
        upserts = {rng.randrange(70): rng.randrange(10) for _ in range(4)}
        deletes = [] if precedence else rng.sample(sorted(expected.items()), 1)
        table.upsert(frame(schema, upserts.items()), frame(schema, deletes))
        expected = dict(expected.items() - set(deletes))
        for key, line in upserts.items():
            expected[key] = max(line, expected.get(key, 0)) if precedence else line
        assert_same_rows(table.current(), expected.items())
    assert len(table.content.folders) <= 2 and table.read(["changed"]).count() < 15
