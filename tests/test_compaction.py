"""Tests for small-file compaction, which preserves rows and idempotency labels while bounding the files read."""

from pathlib import Path

import pytest

from maisonry import folders
from maisonry.cli import main
from maisonry.plans import run_log
from maisonry.plans.compaction import compact_store
from maisonry.plans.upserts import merge_prices
from maisonry.schemas import PRICES, RUN_LOG, Table
from maisonry.sources.tables import read_table
from maisonry.store import Store
from tests.support import (
    SimulatedCrash,
    make_df,
    collect_tuples,
    last_written_partitions,
)

ENTRIES = Table(
    "entries", {"n": "int", "remark": "string"}, defaults={"remark": "'none'"}
)


def append_batches(store, *batch_ids):
    return [
        store.append(
            ENTRIES, make_df(store.spark, ENTRIES, [(n, None)]), label=f"batch/{n}"
        )
        for n in batch_ids
    ]


def get_input_folders(df):
    return {Path(file).parent for file in df.inputFiles()}


def make_prices_df(spark, *years):
    return make_df(
        spark,
        PRICES,
        [{"code_insee": "a", "annee": year, "type_bien": "maison"} for year in years],
    )


def test_rows_and_labels_survive_compaction_and_reopening(spark, store):
    append_batches(store, 0, 1, 2)
    snapshot_df = store.read(ENTRIES)
    main(["compact-store", "--store", store.root])
    assert (
        len(get_input_folders(snapshot_df)),
        len(get_input_folders(store.read(ENTRIES))),
    ) == (3, 1)

    reopened_store = Store(spark, store.root)
    assert append_batches(reopened_store, 0, 2, 3, 3) == [False, False, True, False]
    assert [compact_store(reopened_store), compact_store(reopened_store)] == [
        ["entries"],
        [],
    ]
    for df in (store.read(ENTRIES), read_table(spark, store.root, ENTRIES)):
        assert collect_tuples(df) == [(n, None) for n in range(4)]
    assert snapshot_df.count() == 3


def test_run_log_auto_compacts_and_still_skips_replayed_run(spark, store, monkeypatch):
    monkeypatch.setattr(run_log, "_MAX_UNFOLDED_WRITES", 2)
    for run_id in (1, 2, 3, 4, 1):
        counts_df = make_df(spark, "source string, records long", [("any", run_id)])
        run_log.append_run_log(
            store, "job", "oat", counts_df, started=0, label=f"run {run_id}"
        )
        assert len(get_input_folders(store.read(RUN_LOG))) <= 2
    assert collect_tuples(store.read(RUN_LOG), "records") == [(1,), (2,), (3,), (4,)]


def test_rewrites_only_partitions_spanning_multiple_writes(spark, store):
    store.append(PRICES, make_prices_df(spark, 2020, 2021))
    store.append(PRICES, make_prices_df(spark, 2021, 2022))
    rows_before = collect_tuples(store.read(PRICES))
    compact_store(store, [PRICES.name])
    assert (
        last_written_partitions(store, PRICES) == [2021]
        and len(get_input_folders(store.read(PRICES))) == 3
    )
    assert collect_tuples(store.read(PRICES)) == rows_before
    with pytest.raises(ValueError, match="absent"):
        compact_store(store, ["absent"])


def test_full_compaction_produces_one_write_and_next_merge_stays_incremental(
    spark, store
):
    for year in (2020, 2021):
        merge_prices(store, make_prices_df(spark, year))
    compact_store(store, whole=True)
    assert len({folder.parent for folder in get_input_folders(store.read(PRICES))}) == 1
    merge_prices(store, make_prices_df(spark, 2021))
    assert (
        last_written_partitions(store, PRICES) == [2021]
        and store.read(PRICES).count() == 2
    )


def test_crash_before_manifest_commit_leaves_table_intact(store, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    append_batches(store, 0, 1)
    crashing_store = Store(store.spark, store.root)
    monkeypatch.setattr(crashing_store._log(ENTRIES), "add", crash)
    with pytest.raises(SimulatedCrash):
        compact_store(crashing_store)
    assert collect_tuples(store.read(ENTRIES), "n") == [(0,), (1,)] and append_batches(
        store, 0, 1
    ) == [False, False]


def test_concurrent_append_is_preserved_and_does_not_conflict_with_compaction(
    spark, store
):
    class ConcurrentAppendStore(Store):
        def _write_files(self, *args):
            append_batches(store, 2)
            return super()._write_files(*args)

    append_batches(store, 0, 1)
    assert ConcurrentAppendStore(spark, store.root, attempts=1).compact(ENTRIES)
    assert (
        collect_tuples(store.read(ENTRIES), "n") == [(0,), (1,), (2,)]
        and len(get_input_folders(store.read(ENTRIES))) == 2
    )
