"""Tests for atomic multi-table transactions."""

import pytest

from cineledger.errors import ConcurrentWriteError
from cineledger.sources import table_set
from cineledger.sources.table_set import Table, TableSet
from tests import builders
from tests.support import rows, get_shuffled_columns

FIELDS = {"key": "bigint", "value": "bigint"}
TABLES = (Table("keyed", FIELDS, key=("key",)), Table("plain", FIELDS))


@pytest.fixture
def tables(spark, tmp_path):
    new_tables = TableSet(spark, tmp_path / "tables", TABLES)
    new_tables.create()
    return new_tables


def add(tables, *records):
    with tables.transaction() as txn:
        txn.add_all(
            dict.fromkeys(
                ("keyed", "plain"), builders.pairs(tables.spark, "key value", records)
            )
        )


def test_add_upserts_into_keyed_tables_and_appends_to_unkeyed_tables(spark, tables):
    assert rows(tables.read("keyed")) == []
    add(tables, (1, 10), (2, 20))
    first_snapshot = tables.snapshot()
    add(tables, (2, 21), (3, 30))
    add(tables, (3, None))
    reopened = TableSet(spark, tables.folder.root, TABLES)
    reopened.create()
    assert rows(reopened.read("keyed")) == [(1, 10), (2, 21), (3, None)]
    assert reopened.read("plain").count() == 5
    assert rows(reopened.read("keyed", first_snapshot)) == [(1, 10), (2, 20)]
    assert rows(reopened.read_added("keyed", since=first_snapshot)) == [
        (2, 21),
        (3, None),
    ]


def test_large_merge_does_not_shuffle_value_columns(
    spark, tables, monkeypatch, many_partitions
):
    existing_df = spark.range(0, 900, numPartitions=3).selectExpr(
        "nullif(id DIV 2, 7) AS key", "id AS value"
    )
    incoming_df = spark.range(1, 500, 3).selectExpr(
        "nullif(id, 7) AS key", "-id AS value"
    )
    with tables.transaction() as txn:
        txn.add("keyed", existing_df)
    write_folder = tables.write_folder
    shuffled_columns = []

    def spy_write_folder(name, df, buckets):
        shuffled_columns.extend(get_shuffled_columns(df))
        return write_folder(name, df, buckets)

    monkeypatch.setattr(tables, "write_folder", spy_write_folder)
    monkeypatch.setattr(table_set, "PLAIN_MERGE_BYTES", 0, raising=False)
    with tables.transaction() as txn:
        txn.add("keyed", incoming_df)
    assert rows(tables.read("keyed")) == rows(
        incoming_df.union(existing_df.join(incoming_df, "key", "left_anti"))
    )
    assert not any("value" in columns for columns in shuffled_columns)


def test_uncommitted_writes_are_not_visible_outside_transaction(spark, tables):
    with pytest.raises(KeyboardInterrupt), tables.transaction() as txn:
        txn.add("keyed", builders.pairs(spark, "key value", [(1, 1)]))
        assert (txn.read("keyed").count(), tables.read("keyed").count()) == (1, 0)
        raise KeyboardInterrupt
    add(tables, (2, 2))
    assert rows(tables.read("keyed")) == [(2, 2)]


def test_second_concurrent_commit_is_rejected(spark, tables):
    with pytest.raises(ConcurrentWriteError), tables.transaction() as txn:
        txn.add("keyed", builders.pairs(spark, "key value", [(1, 1)]))
        add(TableSet(spark, tables.folder.root, TABLES), (2, 2))
    assert rows(tables.read("keyed")) == [(2, 2)]


def test_bucket_count_grows_with_table_and_updates_rewrite_only_affected_buckets(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(table_set, "BUCKET_BYTES", 4000)
    add(tables, *((key, 0) for key in range(5000)))
    snapshot_before = tables.snapshot()
    add(tables, (7, 1))
    old_folders = snapshot_before.folders["keyed"]
    new_folders = tables.snapshot().folders["keyed"]
    assert (
        len(old_folders) == len(new_folders) > 4
        and len(set(new_folders) - set(old_folders)) == 1
    )
    assert rows(tables.read("keyed")) == [(key, int(key == 7)) for key in range(5000)]
    assert tables.read("plain").count() == 5001
    assert rows(tables.read_added("keyed", since=snapshot_before)) == [(7, 1)]
    with tables.transaction() as txn:
        key_df = builders.pairs(spark, "key", [(7,)])
        bucket_df = txn.read("keyed", near=key_df)
        txn.replace("keyed", bucket_df.limit(0), near=key_df)
    assert 0 < bucket_df.count() == 5000 - tables.read("keyed").count() < 1500


def test_rewritten_folders_are_reported_as_unused(tables):
    for i in range(3):
        add(tables, (0, i), (i + 1, i))
    assert rows(tables.read("keyed")) == [(0, 2), (1, 0), (2, 1), (3, 2)]
    active_files = [
        *tables.read("keyed").inputFiles(),
        *tables.read("plain").inputFiles(),
    ]
    assert len(tables.unused_folders()) == 4
    assert not any(
        folder in file for folder in tables.unused_folders() for file in active_files
    )


def test_writing_to_clone_leaves_source_files_unchanged(spark, tmp_path):
    source_dir = tmp_path / "original"
    builders.pairs(spark, "key value", [(1, 1)]).write.parquet(str(source_dir))
    contents_before = {file: file.read_bytes() for file in source_dir.iterdir()}
    clone = TableSet(spark, tmp_path / "copy", TABLES)
    clone.create({"keyed": str(source_dir)})
    add(clone, (1, 2))
    assert rows(clone.read("keyed")) == [(1, 2)]
    assert {file: file.read_bytes() for file in source_dir.iterdir()} == contents_before
