"""Tests for incremental price updates from changed register partitions, using synthetic sales."""

from pathlib import Path

import pytest

from maisonry.cli import main
from maisonry.plans import price_updates
from maisonry.plans.price_updates import PRICED_PARTS, update_prices
from maisonry.plans.prices import ORPHAN_PRICES
from maisonry.schemas import COMMUNES, PRICES, REGISTER, RUN_LOG
from tests.support import (
    SimulatedCrash,
    make_df,
    collect_tuples,
    last_written_partitions,
)


def write_register_partitions(store, partitions):
    """Overwrite each ``(year, department)`` register partition with sales at the given prices per m² by commune."""
    house_sale = {
        "nature_mutation": "Vente",
        "type_local": "Maison",
        "surface_reelle_bati": "100",
        "code_departement": "01",
    }
    files = {
        partition: {
            "annee": partition[0],
            "path": f"{partition[0]}/communes/{partition[1]}/lines.csv",
        }
        for partition in partitions
    }
    lines = [
        {
            **files[partition],
            **house_sale,
            "line_id": 1,
            "code_commune": code,
            "valeur_fonciere": str(100 * price),
        }
        for partition, prices_by_commune in partitions.items()
        for code, prices in prices_by_commune.items()
        for price in prices
    ]
    store.merge(
        REGISTER,
        make_df(store.spark, REGISTER, files.values()),
        lambda *_: make_df(store.spark, REGISTER, lines),
    )


def read_medians(store, table=PRICES):
    return collect_tuples(
        store.read(table), "code_insee", "annee", "prix_m2_median", "nb_transactions"
    )


def test_update_reads_only_changed_partitions_and_those_sharing_a_commune(store):
    overlapping_partitions = {
        (2024, "01"): {"01001": [1000, 1000]},
        (2024, "02"): {"01001": [4000], "02001": 3 * [2000]},
    }
    write_register_partitions(
        store,
        overlapping_partitions
        | {(2024, "03"): {"03001": 3 * [3000]}, (2023, "01"): {"01001": 3 * [500]}},
    )
    main(["update-prices", "--store", store.root])
    unchanged_rows = [("02001", 2024, 2000, 3), ("03001", 2024, 3000, 3)]
    assert read_medians(store) == [
        ("01001", 2023, 500, 3),
        ("01001", 2024, 1000, 3),
        *unchanged_rows,
    ]

    for partition in ("2024_03", "2023_01"):
        (file,) = Path(store.root).glob(
            f"mutations.parquet/*/part={partition}/*.parquet"
        )
        file.write_text("spoilt on purpose, so that reading it fails")
    write_register_partitions(store, {(2024, "01"): {"01001": [1000, 5000, 6000]}})
    assert update_prices(store) == ["2024_01"] and last_written_partitions(
        store, PRICES
    ) == [2024]
    assert read_medians(store) == [
        ("01001", 2023, 500, 3),
        ("01001", 2024, 4500, 4),
        *unchanged_rows,
    ]
    assert collect_tuples(store.read(RUN_LOG), "source", "records") == [
        ("DVF 2023", 1),
        ("DVF 2024", 1),
        ("DVF 2024", 3),
    ]

    output_tables = PRICES, PRICED_PARTS, RUN_LOG
    versions = list(map(store.version, output_tables))
    assert (
        update_prices(store) == []
        and list(map(store.version, output_tables)) == versions
    )


def test_update_deletes_stale_prices_after_crash_and_preserves_other_rows(
    spark, store, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    unaffected_rows = [{"code_insee": "01001", "trimestre": 2}, {"code_insee": "09001"}]
    stored_rows = (
        {"id": n, "annee": 2024, "type_bien": "maison", **row}
        for n, row in enumerate(unaffected_rows)
    )
    store.replace(PRICES, make_df(spark, PRICES, stored_rows))
    write_register_partitions(
        store,
        {
            (2024, "01"): {"01001": 3 * [1000]},
            (2024, "02"): {"02001": 3 * [900], "overlong code": 3 * [800]},
        },
    )
    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        patcher.setattr(price_updates, "log_yearly_prices", simulate_crash)
        update_prices(store)
    assert len(read_medians(store)) == 4 and read_medians(store, ORPHAN_PRICES) == [
        ("overlong code", 2024, 800, 3)
    ]
    assert collect_tuples(store.read(COMMUNES), "code_insee") == [
        ("01001",),
        ("02001",),
    ]

    write_register_partitions(
        store, {(2024, "01"): {"01001": 2 * [1000]}, (2024, "02"): {}}
    )
    assert (
        update_prices(store) == ["2024_01", "2024_02"]
        and read_medians(store, ORPHAN_PRICES) == []
    )
    assert collect_tuples(store.read(PRICES), "code_insee", "trimestre") == [
        ("01001", 2),
        ("09001", None),
    ]
    assert update_prices(store) == []


def test_update_is_noop_without_register_table(store):
    assert update_prices(store) == [] and store.tables() == []
