"""Tests for incrementally syncing the register with a download folder, using synthetic files."""

import os

import pytest

from maisonry.cli import main
from maisonry.plans.register import REGISTER_FILES, build_register
from maisonry.plans.register_sync import SyncResult, sync_register
from maisonry.schemas import REGISTER
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    timestamp_at,
    write_landing_file,
    collect_tuples,
    last_written_partitions,
)

FIRST = "2024/communes/01/01001.csv"
SECOND = "2024/communes/01/01002.csv"
CORSICAN = "2024/communes/2A/2A001.csv"


def publish(folder, hour, names_by_path):
    """Write a one-row CSV per path (an empty file if its commune name is empty) and set its mtime to `hour`."""
    for path, name in names_by_path.items():
        write_landing_file(
            folder, path, name and f"code_commune,nom_commune\n{path[-9:-4]},{name}\n"
        )
        os.utime(folder / path, 2 * (timestamp_at(hour).timestamp(),))
    return str(folder)


def read_commune_names(store):
    return dict(collect_tuples(store.read(REGISTER), "path", "nom_commune"))


def test_sync_loads_only_changed_files_and_rewrites_only_their_partitions(
    store, tmp_path, settings
):
    root = tmp_path / "down loads"
    empty_file = "2023/communes/01/01001.csv"
    folder = publish(
        root, 0, {FIRST: "old", SECOND: "old", CORSICAN: "old", empty_file: ""}
    )
    assert sync_register(store, folder) == SyncResult(
        loaded=(empty_file, FIRST, SECOND, CORSICAN)
    )
    original_ids = dict(collect_tuples(store.read(REGISTER), "path", "line_id"))

    publish(root, 1, {FIRST: "new", CORSICAN: "old"})
    assert sync_register(store, folder) == SyncResult(
        loaded=(FIRST,), identical=(CORSICAN,)
    )
    assert last_written_partitions(store, REGISTER) == ["2024_01"]
    rows = collect_tuples(store.read(REGISTER), "path", "line_id", "nom_commune")
    assert [(name, line_id == original_ids[path]) for path, line_id, name in rows] == [
        ("new", False),
        *2 * [("old", True)],
    ]
    assert dict(collect_tuples(store.read(REGISTER_FILES), "path", "revision")) == {
        empty_file: 1,
        FIRST: 2,
        SECOND: 1,
        CORSICAN: 1,
    }

    # With this limit, opening any file would fail.
    settings({"spark.sql.sources.binaryFile.maxLength": "1"})
    versions = store.version(REGISTER), store.version(REGISTER_FILES)
    assert sync_register(store, folder) == SyncResult()
    assert (store.version(REGISTER), store.version(REGISTER_FILES)) == versions


def test_withdrawn_files_are_dropped_only_on_request_and_missing_folders_are_kept(
    store, tmp_path, caplog
):
    build_register(
        store, publish(tmp_path / "spring", 0, {FIRST: "a", SECOND: "b", CORSICAN: "c"})
    )
    new_folder = publish(tmp_path / "autumn", 0, {FIRST: "a"})
    assert sync_register(store, new_folder) == SyncResult(
        loaded=(FIRST,), withdrawn=(SECOND,)
    )
    assert (
        f"1 loaded files are gone, such as {SECOND}" in caplog.text
        and len(read_commune_names(store)) == 3
    )

    main(
        [
            "sync-register",
            "--store",
            store.root,
            "--folder",
            new_folder,
            "--drop-withdrawn",
        ]
    )
    assert read_commune_names(store) == {FIRST: "a", CORSICAN: "c"}
    assert collect_tuples(store.read(REGISTER_FILES), "path") == [(FIRST,), (CORSICAN,)]


def test_file_reverted_after_crash_is_reloaded(store, tmp_path):
    root = tmp_path / "downloads"
    sync_register(store, publish(root, 0, {FIRST: "old"}))
    with pytest.raises(SimulatedCrash):
        sync_register(CrashingStore(store, writes=3), publish(root, 1, {FIRST: "new"}))
    assert read_commune_names(store) == {FIRST: "new"}

    assert sync_register(store, publish(root, 0, {FIRST: "old"})) == SyncResult(
        loaded=(FIRST,)
    )
    assert read_commune_names(store) == {FIRST: "old"}


def test_missing_folder_loads_nothing(store, tmp_path):
    assert sync_register(
        store, str(tmp_path / "absent")
    ) == SyncResult() and not store.exists(REGISTER)
