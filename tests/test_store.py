"""Tests for the table store, scratch storage and published views."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from maisonry import views
from maisonry.catalog import QUERIES
from maisonry.schemas import PRICES, RATES, STORED_TABLES, YIELDS
from maisonry.session import materialize, scratch_path, scratch_scope
from maisonry.sources.tables import read_table, table_path
from maisonry.store import Store
from tests.support import (
    SimulatedCrash,
    make_df,
    parametrize_sample_queries,
    run_statement,
    read_stored_records,
    collect_tuples,
)

VIEW_QUERIES = {
    "v_prix_recents": "latest_prices",
    "v_prix_departement": "department_prices",
    "v_taux_avec_oat": "rate_spread",
    "v_taux_et_predictions": "rate_timeline",
    "v_data_freshness": "data_freshness",
}


def make_yields_df(spark, *values):
    return make_df(
        spark,
        "date_obs date, valeur int",
        [(date(2025, value, 1), value) for value in values],
    )


def test_replace_and_append_preserve_snapshot_isolation(spark, store):
    assert not store.exists(YIELDS)
    assert dict(store.read(YIELDS).dtypes) == YIELDS.columns
    store.append(YIELDS, make_yields_df(spark, 1))
    store.append(YIELDS, make_yields_df(spark, 2), label="second-try")
    snapshot_df = store.read(YIELDS)
    store.replace(YIELDS, snapshot_df.filter("valeur = 2"))
    store.append(YIELDS, make_yields_df(spark, 3))

    assert collect_tuples(snapshot_df, "valeur") == [(1,), (2,)]
    assert collect_tuples(store.read(YIELDS), "valeur", "source") == [
        (2, "Banque de France"),
        (3, "Banque de France"),
    ]
    assert store.has_commit(YIELDS, "second-try") and not store.has_commit(
        YIELDS, "second"
    )


def test_uncommitted_writes_are_not_visible(spark, store):
    class CrashBeforeCommitStore(Store):
        def _write_files(self, *args):
            super()._write_files(*args)
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        CrashBeforeCommitStore(spark, store.root).replace(
            YIELDS, make_yields_df(spark, 9)
        )
    assert (
        read_table(spark, store.root, YIELDS).isEmpty()
        and not store.exists(YIELDS)
        and not store.tables()
    )
    store.replace(YIELDS, make_yields_df(spark, 1))
    with pytest.raises(Exception, match="lost"):
        store.replace(
            YIELDS, make_yields_df(spark, 2).withColumn("source", F.raise_error("lost"))
        )
    make_yields_df(spark, 3).write.parquet(
        f"{table_path(store.root, YIELDS)}/write=unlisted"
    )
    assert (
        collect_tuples(store.read(YIELDS), "valeur")
        == collect_tuples(read_table(spark, store.root, YIELDS), "valeur")
        == [(1,)]
    )


def test_store_inherits_base_data_without_modifying_it(spark, sample, tmp_path):
    store = Store(spark, str(tmp_path), base=sample)
    base_rows = read_stored_records(sample, YIELDS)
    store.append(YIELDS, make_yields_df(spark, 12))
    assert store.read(YIELDS).count() == len(base_rows) + 1
    assert read_stored_records(sample, YIELDS) == base_rows


def test_merge_reads_and_overwrites_only_affected_partitions(spark, sample, tmp_path):
    store = Store(spark, str(tmp_path), base=sample)
    base_years = [row["annee"] for row in read_stored_records(sample, PRICES)]

    def make_prices_df(*years):
        return make_df(spark, PRICES, [{"annee": year} for year in years])

    store.merge(
        PRICES, make_prices_df(2020, None), lambda existing_df, batch_df: batch_df
    )
    store.append(PRICES, make_prices_df(2020, 2021))
    store.merge(
        PRICES, make_prices_df(2022), lambda existing_df, batch_df: existing_df.limit(0)
    )
    expected = [year for year in base_years if year not in (2020, 2022)] + [
        2020,
        2020,
        2021,
    ]
    assert collect_tuples(store.read(PRICES), "annee") == [
        (None,),
        *((year,) for year in sorted(expected)),
    ]

    store.replace(PRICES, store.read(PRICES))
    assert {
        Path(path).parent.name for path in store.read(PRICES, [2021]).inputFiles()
    } == {"part=2021"}


def test_root_path_may_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a[1] {b,c}*"))
    store.replace(YIELDS, make_yields_df(spark, 1))
    assert collect_tuples(store.read(YIELDS), "valeur") == [(1,)]


@pytest.mark.parametrize("table", STORED_TABLES, ids=lambda table: table.name)
def test_constraint_violations_are_logged_and_rows_written_unchanged(
    spark, store, caplog, table
):
    column = next(iter(table.max_lengths))
    store.append(table, make_df(spark, table, [{column: "x" * 300}]))
    assert f"1 rows break a constraint of {table.name}" in caplog.text
    assert collect_tuples(store.read(table), column) == [("x" * 300,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables_even_on_error(
    spark, scratch_files
):
    unscoped_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_scope(), ThreadPoolExecutor(
        1
    ) as executor:
        other_thread_df = executor.submit(materialize, spark.range(2)).result()
        expected_files = scratch_files()
        outer_scope_df = materialize(spark.range(3))
        with scratch_scope():
            materialize(outer_scope_df)
        assert outer_scope_df.count() == 3
        raise ZeroDivisionError
    assert scratch_files() == expected_files and (
        unscoped_df.count(),
        other_thread_df.count(),
    ) == (1, 2)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_published_views_reflect_store_updates(spark, store):
    views.register_views(store)
    views.register_views(store)
    assert collect_tuples(spark.table("v_data_freshness")) == [
        ("DVF 2024", None, 0, None),
        ("DVF 2025", None, 0, None),
        ("OAT", None, None, 0),
        ("Taux crédit", None, None, 0),
    ]
    rates = [
        {"date_obs": date(2025, 3, 15), "duree_ans": 20, "taux_moyen": rate}
        for rate in (2.999, 3.0)
    ]
    store.replace(RATES, make_df(spark, RATES, rates))
    store.append(YIELDS, make_yields_df(spark, 3))
    assert collect_tuples(
        spark.sql("SELECT taux_moyen, spread_oat FROM v_taux_avec_oat")
    ) == [(3.0, -0.001)]


def test_open_session_sees_commits_from_another_session(spark, store):
    views.register_views(store)
    writer = Store(spark.newSession(), store.root)
    query = "SELECT transactions FROM v_data_freshness WHERE source = 'OAT'"
    for row_count in (1, 5):
        snapshot_df = spark.sql(query)
        writer.replace(YIELDS, make_yields_df(writer.spark, *range(1, row_count + 1)))
        assert (
            collect_tuples(spark.sql(query))
            == [(row_count,)]
            != collect_tuples(snapshot_df)
        )


def test_new_session_reads_latest_write_with_plain_parquet_scan(spark, store):
    for values in ([1, 2], [], [3]):
        store.replace(YIELDS, make_yields_df(spark, *values))
        df = spark.newSession().sql(
            f"SELECT valeur FROM parquet.`{table_path(store.root, YIELDS)}`"
        )
        assert collect_tuples(df) == list(zip(values))


def test_sql_prunes_year_partitions_and_runs_no_python(spark, store):
    store.replace(
        PRICES,
        make_df(
            spark, PRICES, [{"annee": year, "id": 1} for year in (2020, 2021, None)]
        ),
    )
    store.publish(PRICES)
    assert dict(spark.table(PRICES.name).dtypes) == PRICES.columns
    assert collect_tuples(spark.table(PRICES.name), "annee") == [
        (None,),
        (2020,),
        (2021,),
    ]
    for file in Path(store.root).rglob("part=2021/*.parquet"):
        file.write_text("spoilt on purpose, so that reading it fails")
    filtered_df = spark.sql("SELECT annee, id FROM prix_immobilier WHERE annee = 2020")
    assert collect_tuples(filtered_df) == [(2020, 1)]
    assert "Python" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.replace(YIELDS, make_yields_df(spark, 1))
    copied_store = Store(spark, str(shutil.copytree(store.root, tmp_path / "a copy")))
    assert all("copy" in file for file in copied_store.read(YIELDS).inputFiles())
    copied_store.append(YIELDS, make_yields_df(spark, 2))
    copied_store.publish(YIELDS)
    assert all("copy" in file for file in spark.table(YIELDS.name).inputFiles())
    assert collect_tuples(spark.table(YIELDS.name), "valeur") == [(1,), (2,)]


def test_view_diff_counts_duplicates_and_is_null_safe(spark):
    before_df, *after_dfs = (
        make_df(spark, "x int", zip(values))
        for values in ([1, 1, None], [1, None, 2, 2], [])
    )
    assert collect_tuples(
        views.diff_view_snapshots(before_df, dict(zip("ab", after_dfs)))
    ) == [("a", 4, 2, 1), ("b", 0, 0, 4)]


@parametrize_sample_queries("watch_views")
def test_each_load_changes_only_dependent_views(result, sample):
    affected_views_by_job = {
        "load_prices": {"v_prix_recents", "v_prix_departement", "v_data_freshness"},
        "load_yields": {"v_taux_avec_oat", "v_data_freshness"},
        "load_rates": {"v_taux_avec_oat", "v_taux_et_predictions", "v_data_freshness"},
    }
    changes = {row[:2]: row[2:] for row in collect_tuples(result)}
    assert len(changes) == 15
    for view, query in VIEW_QUERIES.items():
        previous_count = len(run_statement(query, sample))
        for job, affected_views in affected_views_by_job.items():
            row_count, added, removed = changes[job, view]
            assert row_count == previous_count + added - removed and (
                added + removed > 0
            ) == (view in affected_views)
            previous_count = row_count


def test_published_views_and_tables_have_expected_row_and_column_counts(spark, sample):
    expected = [
        (name, "view", *run_statement(query, sample).shape)
        for name, query in VIEW_QUERIES.items()
    ]
    expected += [
        (t.name, "table", len(read_stored_records(sample, t)), len(t.columns))
        for t in STORED_TABLES
    ]
    assert collect_tuples(QUERIES["publish_views"](spark, sample)) == sorted(expected)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("latest_prices", lambda row: (row.code_insee, row.type_bien)),
        ("rate_spread", lambda row: (-row.date_obs.toordinal(), row.duree_ans)),
        ("rate_timeline", lambda row: (row.date_obs, row.duree_ans)),
    ],
)
def test_views_are_ordered_for_display(spark, sample, name, order):
    sort_keys = [order(row) for row in QUERIES[name](spark, sample).collect()]
    assert sort_keys == sorted(sort_keys)
