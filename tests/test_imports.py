"""Tests for building the register from files and importing a database. Malformed files and rows are synthetic."""

from datetime import date

import pytest

from maisonry.cli import main
from maisonry.plans.migration import import_store, build_rejects_table
from maisonry.plans.register import build_register
from maisonry.schemas import COMMUNES, PRICES, REGISTER, RUN_LOG, STORED_TABLES, YIELDS
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    timestamp_at,
    make_df,
    write_landing_file,
    parametrize_sample_queries,
    read_stored_records,
    collect_tuples,
    last_written_partitions,
)


def test_unparseable_fields_become_null_without_dropping_rows(store, tmp_path):
    lines = [
        'A, 2024-02-29 ,"3,0",-1e1',
        " B ,2023-02-29,2.5,1e999",
        "C,2024-2-9,3000000000,nan",
        ",,2e2",
    ]
    header = "code_commune,date_mutation,surface_terrain,longitude"
    write_landing_file(
        tmp_path, "2024/communes/01/01001.csv", "\n".join([header, *lines])
    )
    main(
        [
            "build-register",
            "--store",
            store.root,
            "--folder",
            str(tmp_path),
            "--departments",
            "1",
        ]
    )
    assert collect_tuples(
        store.read(REGISTER), "line_no", "annee", *header.split(",")
    ) == [
        (1, 2024, "A", date(2024, 2, 29), 3, -10),
        (2, 2024, " B ", None, None, None),
        (3, 2024, "C", None, None, None),
        (4, 2024, None, None, 200, None),
    ]


def test_rerun_overwrites_only_rows_from_reprocessed_files(store, tmp_path, caplog):
    folder = tmp_path / "sales[1]"
    build_register(store, str(folder), [2024])
    assert "no sale files for 2024" in caplog.text and store.read(REGISTER).isEmpty()

    for year, department in ((2023, "01"), (2024, "01"), (2024, "02"), (2024, "57")):
        write_landing_file(
            folder,
            f"{year}/communes/{department}/{department}001.csv",
            "code_commune\nold\nold",
        )
    write_landing_file(folder, "2025/communes/01/01001.csv", "code_commune\nold")
    build_register(store, str(folder), departments=["1", "2", "3", "57"])
    assert (
        "departments 03" in caplog.text
        and "department 57 is not covered" in caplog.text
    )

    write_landing_file(folder, "2024/communes/01/01001.csv", "code_commune\nnew")
    write_landing_file(folder, "2025/communes/01/01001.csv", "<html>Not found</html>")
    build_register(store, str(folder), [2024, 2025, 2026], ["01"])
    assert (
        last_written_partitions(store, REGISTER) == ["2024_01"]
        and store.read(REGISTER, [(2025, "01")]).isEmpty()
    )
    register_df = store.read(REGISTER).filter("received_at IS NOT NULL")
    assert (
        collect_tuples(register_df, "annee", "code_commune")
        == [(2023, "old")] * 2 + [(2024, "new")] + [(2024, "old")] * 2
    )
    assert len(set(collect_tuples(register_df, "line_id"))) == 5


@parametrize_sample_queries("import_store")
def test_import_statuses_match_row_by_row_validation(result, sample):
    expected, seen_keys = [], set()
    for table in STORED_TABLES:
        rows = read_stored_records(sample, table)
        if table is PRICES:
            rows.sort(
                key=lambda row: (row["loaded_at"] or timestamp_at(-(10**6)), row["id"]),
                reverse=True,
            )
        for row in rows:
            key = (table.name, *(row[name] for name in table.key))
            if any(
                len(row[name] or "") > limit
                for name, limit in table.max_lengths.items()
            ):
                status = "too_long"
            elif (
                table is PRICES and (COMMUNES.name, row["code_insee"]) not in seen_keys
            ):
                status = "orphan"
            else:
                status = "duplicate" if key in seen_keys else "imported"
                seen_keys.add(key)
            expected.append(
                (
                    table.name,
                    str(row["id"]) if "id" in row else "|".join(map(str, key[1:])),
                    status,
                )
            )
    assert collect_tuples(result) == sorted(expected)


def test_interrupted_import_leaves_no_orphan_prices_and_rerun_quarantines_original_values(
    spark, store
):
    def make_price(price_id, code, **overrides):
        return {
            "id": price_id,
            "code_insee": code,
            "annee": 2025,
            "type_bien": "maison",
            **overrides,
        }

    log_entry = {
        "id": 1,
        "dag_id": "job",
        "source": "",
        "type": "oat",
        "status": "success",
    }
    rows_by_table = {
        COMMUNES.name: [
            {"code_insee": "A", "nom": "é" * 200},
            {"code_insee": "B", "nom": "B", "departement": "0123"},
        ],
        PRICES.name: [
            make_price(1, "A", loaded_at=timestamp_at(0)),
            make_price(2, "A"),
            make_price(3, "B"),
            make_price(4, "A", source="x" * 51),
        ],
        RUN_LOG.name: [log_entry, log_entry, log_entry | {"id": 2, "status": None}],
    }
    source_dfs = {
        table.name: make_df(spark, table, rows_by_table.get(table.name, []))
        for table in STORED_TABLES
    }
    source_dfs[YIELDS.name] = make_df(
        spark, "date_obs date, valeur double", [(date(2025, 1, 1), 12345.0)]
    )
    with pytest.raises(SimulatedCrash):
        import_store(CrashingStore(store, writes=4), source_dfs)
    assert (
        collect_tuples(store.read(PRICES), "code_insee")
        == collect_tuples(store.read(COMMUNES), "code_insee")
        == [("A",)]
    )

    assert [row[1:] for row in collect_tuples(import_store(store, source_dfs))] == [
        *[("A", "imported"), ("B", "too_long"), ("2025-01-01", "out_of_range")],
        *[("1", "imported"), ("2", "duplicate"), ("3", "orphan"), ("4", "too_long")],
        *[("1", "duplicate"), ("1", "imported"), ("2", "null_value")],
    ]
    assert (
        collect_tuples(store.read(PRICES), "id", "source")
        == collect_tuples(store.read(RUN_LOG), "id", "records")
        == [(1, None)]
    )
    assert collect_tuples(
        store.read(build_rejects_table(YIELDS, source_dfs[YIELDS.name]))
    ) == [(date(2025, 1, 1), 12345, "out_of_range")]
