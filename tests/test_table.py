"""Test atomic table commits and scratch directory cleanup."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import values
from tillhouse.sources import files
from tillhouse.sources.publication import publish, open_publication
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import TableStore, Table, WriteConflict

COLUMNS = {"item_id": "bigint", "done": "boolean"}


def items(spark, *ids, done="id % 2 = 0"):
    range_df = spark.range(max(ids) + 1)
    return range_df.filter(range_df.id.isin(*ids)).selectExpr(
        "id AS item_id", f"{done} AS done"
    )


def reopen_table(table, name=None):
    return Table(
        TableStore(table.spark, table.store.uri), name or table.name, COLUMNS, "done"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        TableStore(spark, tmp_path / "odd [name] 5%"), "items", COLUMNS, "done"
    )


def test_new_table_is_empty_with_schema_and_creation_is_idempotent(spark, table):
    table.store.commit(table.prepare_nothing())
    assert table.exists()
    assert (table.read().dtypes, table.read().count()) == (list(COLUMNS.items()), 0)
    table.append(items(spark, 1))
    state_before = table.state()
    table.store.commit(table.prepare_nothing())
    assert table.state() == state_before


def test_failed_or_uncommitted_writes_are_not_visible(spark, table):
    table.append(items(spark, 1, 2))
    table.prepare(items(spark, 3))
    with pytest.raises(PySparkException, match="broken on purpose"):
        table.replace(
            items(
                spark, 4, 9, done="if(id = 9, raise_error('broken on purpose'), true)"
            )
        )
    assert values(table.read(), "item_id") == [1, 2]
    assert table.highest_id("item_id") == 2


def test_overwriting_table_from_itself_does_not_affect_existing_readers(spark, table):
    table.append(items(spark, 1, 2))
    original_df = table.read()
    table.replace(original_df.filter("item_id = 1"))
    assert (values(table.read(), "item_id"), values(original_df, "item_id")) == (
        [1],
        [1, 2],
    )
    [unused_dir] = table.unused_folders()
    assert not any(location.startswith(unused_dir) for location in table.locations())
    assert table.highest_id("item_id") == 2


@pytest.mark.parametrize("prepare", [Table.prepare, Table.prepare_replacement])
def test_second_concurrent_commit_raises_write_conflict(spark, table, prepare):
    table.append(items(spark, 1))
    stale_write = prepare(table, items(spark, 2))
    reopen_table(table).append(items(spark, 3))
    with pytest.raises(WriteConflict, match="another job"):
        table.store.commit(stale_write)
    assert values(table.read(), "item_id") == [1, 3]


def test_pinned_store_cannot_read_or_overwrite_later_commits(spark, table):
    with table.store.pinned():
        reopen_table(table).append(items(spark, 1))
        assert table.highest_id("item_id") == 0
        with pytest.raises(WriteConflict):
            table.append(items(spark, 1))


def test_concurrent_commits_to_different_tables_all_succeed(table):
    def commit_rows(name):
        target_table = reopen_table(table, name)
        for item_id in range(15):
            target_table.store.commit(target_table.prepare_row(item_id=item_id))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(commit_rows, "abcd"))
    assert [len(reopen_table(table, name).locations()) for name in "abcd"] == [15] * 4


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    table.append(items(spark, 1, 2, 3))
    done_files = {name for name in table.read().inputFiles() if "done=true" in name}
    table.store.commit(
        table.prepare_replacement(items(spark, 1, done="true"), ["false"])
    )
    assert values(table.read()) == [(1, True), (2, True)]
    assert done_files < set(table.read().inputFiles())


def test_compaction_preserves_partitions_and_skips_large_writes(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.table._SMALL_BYTES", 10_000)
    table.append(spark.range(10, 20_010).selectExpr("id AS item_id", "NULL AS done"))
    [large_write_dir] = table.locations()
    for item_id in (1, 2, 3):
        table.append(items(spark, item_id))

    assert table.compact(most_small_writes=2)
    assert not table.compact(most_small_writes=2)
    assert large_write_dir in table.locations()
    assert values(table.read().filter("done IS NOT NULL")) == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_compaction_does_not_conflict_with_pending_append(spark, table):
    for item_id in (1, 2):
        table.append(items(spark, item_id))
    pending_write = table.prepare(items(spark, 3))
    assert reopen_table(table).compact(most_small_writes=1)
    table.store.commit(pending_write)
    assert values(table.read(), "item_id") == [1, 2, 3]


def test_external_files_are_read_in_place_and_never_modified_or_copied(
    spark, table, tmp_path
):
    external_dir = str(tmp_path / "outside")
    items(spark, 1, 2).union(items(spark, 7, done="NULL")).write.parquet(external_dir)
    table.store.commit(
        table.prepare_borrowing(spark.read.parquet(external_dir), {"item_id": 7})
    )
    table.store.commit(write := table.prepare_replacement(items(spark, 5), ["false"]))
    assert (table.highest_id("item_id"), write.measured["size"]) == (7, 1)
    assert values(table.read()) == [(2, True), (5, False), (7, None)]
    assert values(spark.read.parquet(external_dir), "item_id") == [1, 2, 7]


def test_republishing_replaces_rows_for_all_readers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_publication(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("stays")
    publish(items(spark, 1, 2), tmp_path, partition_by="done")
    publish(items(spark, 3), tmp_path, partition_by="done")
    assert values(open_publication(spark, tmp_path).read()) == [(3, False)]
    assert values(spark.read.parquet(f"{tmp_path}/current"), "item_id") == [3]
    assert (tmp_path / "notes.txt").read_text() == "stays"


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        publish(items(spark, 1), tmp_path)


def test_scratch_removes_only_its_own_directory(spark, scratch):
    staged_df = scratch.stage(spark.range(3))
    with Scratch(spark) as other_scratch:
        temp_file = Path(
            files.resolve_filesystem(
                other_scratch.stage(spark.range(3)).inputFiles()[0]
            )[1]
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert staged_df.count() == 3
