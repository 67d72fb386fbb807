from __future__ import annotations

from pathlib import Path

import pytest

from tests.building import table
from tests.comparing import rows
from wedgework.sources import store as store_module
from wedgework.sources.store import Store, Table
from wedgework.validation import SettingsMismatch

SCHEMA = "k long, x long"
APPEND_TABLE = Table("appended", SCHEMA)
KEYED_TABLE = Table("keyed", SCHEMA, key=("k",))
SNAPSHOT_TABLE = Table("snapshot", SCHEMA, snapshot=True)
TABLES = (APPEND_TABLE, KEYED_TABLE, SNAPSHOT_TABLE)


def write(store, values):
    with store.commit() as commit:
        commit.write_all(dict.fromkeys(TABLES, table(store.spark, values, SCHEMA)))


@pytest.mark.parametrize("max_parts", [32, 3])
def test_append_upsert_and_snapshot_semantics_across_commits(
    spark, path, monkeypatch, max_parts
):
    monkeypatch.setattr(store_module, "MAX_PARTS", max_parts)
    store = Store(spark, path, {})
    assert [rows(store.read(table_def)) for table_def in TABLES] == [[], [], []]
    for values in ([(1, 1), (2, 2)], [(2, 3), (3, 4)], [], [(2, None)], [(4, 5)]):
        write(store, values)

    reopened = Store(spark, path)
    assert rows(reopened.read(APPEND_TABLE)) == [
        (1, 1),
        (2, None),
        (2, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
    assert rows(reopened.read(KEYED_TABLE)) == [(1, 1), (2, None), (3, 4), (4, 5)]
    assert rows(reopened.read(SNAPSHOT_TABLE)) == [(4, 5)]


def test_compaction_does_not_rewrite_large_existing_part(spark, path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, path, {})
    write(store, [(k, 0) for k in range(9)])
    initial_files = set(store.read(KEYED_TABLE).inputFiles())
    write(store, [(1, 1)])
    write(store, [(1, 2)])

    assert initial_files < set(store.read(KEYED_TABLE).inputFiles())
    assert rows(store.read(KEYED_TABLE)) == [(k, 2 if k == 1 else 0) for k in range(9)]


def test_expiry_limits_file_count_and_retains_files_from_previous_runs(
    spark, path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    write(Store(spark, path, {}), [(0, 0)])
    previous_run_paths = set(Path(path).rglob("*"))
    store = Store(spark, path, {})
    store.expire_after(2)

    for n in range(1, 10):
        previous_snapshot_df = store.read(SNAPSHOT_TABLE)
        write(store, [(0, n)])
        assert rows(previous_snapshot_df) == [(0, n - 1)]
        assert len(list(Path(path).glob("commits/*.json"))) <= 3
        # Up to three parts for each of the two retained commits, plus one from the previous run.
        assert all(
            len(list(table_dir.iterdir())) <= 7
            for table_dir in Path(path, "tables").iterdir()
        )

    assert previous_run_paths < set(Path(path).rglob("*"))
    assert rows(Store(spark, path).read(APPEND_TABLE)) == [(0, n) for n in range(10)]


def test_failed_commit_is_not_visible_to_readers(spark, path):
    store = Store(spark, path, {})
    write(store, [(1, 1)])
    with pytest.raises(ConnectionError), store.commit() as commit:
        commit.write(APPEND_TABLE, table(spark, [(2, 2)], SCHEMA))
        commit.values["n"] = 2
        raise ConnectionError

    for reader in (store, Store(spark, path)):
        assert (rows(reader.read(APPEND_TABLE)), reader.values) == ([(1, 1)], {})


def test_stale_writer_cannot_commit(spark, path):
    first_writer = Store(spark, path, {})
    stale_writer = Store(spark, path, {})
    write(first_writer, [(1, 1)])
    with pytest.raises(FileExistsError):
        write(stale_writer, [(2, 2)])


def test_rejects_mismatched_settings_and_missing_state(spark, path):
    with pytest.raises(FileNotFoundError):
        Store(spark, path)
    write(Store(spark, path, {"width": (1, 2)}), [])

    assert Store(spark, path, {"width": (1, 2)}).n_commits == 1
    with pytest.raises(SettingsMismatch):
        Store(spark, path, {"width": (1, 3)})
