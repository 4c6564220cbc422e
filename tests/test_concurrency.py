"""Tests for concurrent writers on one store: no updates are lost, and a writer that cannot commit raises an error."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from maisonry.folders import atomic_create_if_absent
from maisonry.plans import prices
from maisonry.schemas import COMMUNES, MUTATIONS, PRICES, RUN_LOG, Table
from maisonry.sources.tables import table_path
from maisonry.store import Store, WriteConflict
from tests.support import make_df, make_register_df, collect_tuples

NOTES = Table("notes", {"year": "int", "writer": "string"}, part=("year",))


def make_note_df(store, year, writer):
    return make_df(store.spark, NOTES, [(year, writer)])


def add_note(store, year, writer):
    store.merge(
        NOTES,
        make_note_df(store, year, writer),
        lambda existing_df, batch_df: existing_df.union(batch_df),
    )


def list_write_folders(store, table):
    return list(Path(table_path(store.root, table)).glob("write=*"))


@pytest.mark.parametrize(
    ("rival_year", "attempts"), [(2024, 2), (2023, 1)], ids=["same part", "other part"]
)
def test_merge_retries_only_when_its_partition_changed(
    spark, store, rival_year, attempts
):
    merge_calls = []

    def merge_with_concurrent_write(existing_df, batch_df):
        if not merge_calls:
            add_note(Store(spark, store.root), rival_year, "rival")
        merge_calls.append(existing_df)
        return existing_df.union(batch_df)

    store.merge(NOTES, make_note_df(store, 2024, "slow"), merge_with_concurrent_write)
    assert collect_tuples(store.read(NOTES)) == [(rival_year, "rival"), (2024, "slow")]
    assert len(merge_calls) == attempts and len(list_write_folders(store, NOTES)) == 2


def test_writer_raises_and_commits_nothing_when_retries_are_exhausted(spark, store):
    def rewrite_with_concurrent_write(existing_df):
        add_note(store, 2024, "rival")
        return existing_df.union(make_note_df(store, 2024, "slow"))

    with pytest.raises(WriteConflict, match="notes"):
        Store(spark, store.root, attempts=2).rewrite(
            NOTES, rewrite_with_concurrent_write
        )
    assert collect_tuples(store.read(NOTES), "writer") == [("rival",)] * 2


def test_load_does_not_log_success_after_write_conflict(spark, store):
    class ConflictingStore(Store):
        def _write_files(self, table, *args):
            if table is PRICES:
                store.append(
                    PRICES,
                    make_df(
                        spark,
                        PRICES,
                        [{"code_insee": "x", "annee": 2025, "type_bien": "maison"}],
                    ),
                )
            return super()._write_files(table, *args)

    with pytest.raises(WriteConflict):
        prices.backfill_prices(
            ConflictingStore(spark, store.root, attempts=1),
            make_register_df(spark, 3 * [{}]),
            ["01"],
        )
    assert collect_tuples(store.read(PRICES), "code_insee") == [
        ("x",)
    ] and not store.exists(RUN_LOG)


def test_concurrent_appends_with_same_label_are_applied_once(spark, store):
    barrier = Barrier(2)

    class SynchronizedStore(Store):
        def _write_files(self, *args):
            barrier.wait(timeout=120)
            return super()._write_files(*args)

    with ThreadPoolExecutor(2) as pool:
        applied = pool.map(
            lambda writer: SynchronizedStore(spark, store.root).append(
                NOTES, make_note_df(store, 1, writer), "once"
            ),
            "ab",
        )
    assert (
        sorted(applied) == [False, True]
        and store.read(NOTES).count() == len(list_write_folders(store, NOTES)) == 1
    )


def test_atomic_create_succeeds_for_exactly_one_writer_per_path(spark, tmp_path):
    barrier = Barrier(8)

    def try_create(writer_id):
        barrier.wait(timeout=60)
        return atomic_create_if_absent(
            spark,
            f"{tmp_path}/{writer_id // 8}",
            str(writer_id),
            f"{tmp_path}/draft-{writer_id}",
        )

    with ThreadPoolExecutor(8) as pool:
        winners = [
            writer_id
            for writer_id, created in enumerate(pool.map(try_create, range(80)))
            if created
        ]
    assert winners == [int((tmp_path / str(name)).read_text()) for name in range(10)]


def test_concurrent_processes_lose_no_updates_and_sql_sees_all_commits(spark, store):
    script = """
import sys
from maisonry.schemas import Table
from maisonry.session import build_session
from maisonry.store import Store
store, tally = Store(build_session("local[1]"), sys.argv[1], attempts=100), Table("tally", {"n": "int"})
store.read(tally).count()
print("ready", flush=True)
for _ in range(4):
    store.rewrite(tally, lambda rows: rows.selectExpr("n + 100 AS n"))
"""
    counter_table = Table("tally", {"n": "int"})
    store.replace(counter_table, make_df(spark, counter_table, [(0,)]))
    store.publish(counter_table)
    command = [sys.executable, "-c", script, store.root]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, text=True
    ) as process:
        assert "ready\n" in process.stdout
        for _ in range(8):
            store.rewrite(counter_table, lambda df: df.withColumn("n", F.col("n") + 1))
        assert process.wait(timeout=300) == 0
    assert collect_tuples(spark.sql("SELECT n FROM tally")) == [(408,)]


def test_concurrent_backfills_keep_all_communes_prices_quarantined_rows_and_log_entries(
    spark, store, tmp_path
):
    sales = [
        ("01001", 2024),
        ("01001", 2025),
        (" 2A004", 2025),
        ("97101", 2025),
        ("57001", 2025),
        ("97601", 2025),
    ]
    sales += [("01 far too long", 2025), ("2A far too long", 2025)]
    register_df = make_register_df(
        spark, 3 * [{"code_commune": code, "annee": year} for code, year in sales]
    )
    pq.write_table(register_df.toArrow(), table_path(tmp_path, MUTATIONS))

    prices.backfill_concurrently(
        store, str(tmp_path), [["1", "57"], ["2A"], ["971"], ["02"]]
    )
    expected_price_keys = [
        ("01001", 2024),
        ("01001", 2025),
        ("2A004", 2025),
        ("97101", 2025),
    ]
    assert (
        collect_tuples(store.read(PRICES), "code_insee", "annee") == expected_price_keys
    )
    assert collect_tuples(store.read(COMMUNES), "code_insee") == [
        ("01001",),
        ("2A004",),
        ("97101",),
    ]
    assert collect_tuples(store.read(prices.ORPHAN_PRICES), "code_insee") == [
        ("01 far too long",),
        ("2A far too long",),
    ]
    expected_log = [
        ("DVF", 0),
        ("DVF 2024", 1),
        ("DVF 2025", 1),
        ("DVF 2025", 2),
        ("DVF 2025", 2),
    ]
    assert collect_tuples(store.read(RUN_LOG), "source", "records") == expected_log


def test_every_failed_load_is_reported(store, tmp_path):
    with pytest.raises(ExceptionGroup, match="2 of 2 loads failed"):
        prices.backfill_concurrently(store, str(tmp_path / "absent"), [["01"], ["02"]])
