"""Tests for reloading the stored register by department and reading it as a single table."""

from pathlib import Path

import pytest

from maisonry.audits.tables import register_contents
from maisonry.cli import main
from maisonry.plans.register import build_register
from maisonry.schemas import PRICES, REGISTER
from maisonry.store import Store
from maisonry.views import register_views
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    write_landing_file,
    collect_tuples,
    last_written_partitions,
)


def publish(folder, year, code, unit_price):
    """Write a CSV file with three identical sales for a commune to its department's folder."""
    header = "code_commune,code_departement,nature_mutation,type_local,valeur_fonciere,surface_reelle_bati\n"
    sale = f"{code},{code[:2]},Vente,Maison,{100 * unit_price},100\n"
    write_landing_file(
        folder, f"{year}/communes/{code[:2]}/{code}.csv", header + 3 * sale
    )


@pytest.fixture
def downloads(store, tmp_path):
    """Return a download folder covering two years and two departments, already loaded into the store."""
    for year, code in (
        (2023, "01001"),
        (2024, "01001"),
        (2024, "01002"),
        (2024, "2A001"),
    ):
        publish(tmp_path / "downloads", year, code, 1000)
    build_register(store, str(tmp_path / "downloads"), departments=["1", "2A"])
    return tmp_path / "downloads"


def test_reload_does_not_read_or_write_other_partitions(spark, store, downloads):
    other_files = [
        file
        for file in Path(store.root).rglob("part=*/*.parquet")
        if file.parent.name != "part=2024_01"
    ]
    original_contents = {file: file.read_bytes() for file in other_files}
    for file in other_files:
        file.write_text("spoilt on purpose, so that reading it fails")
    for code in ("01001", "2A001"):
        publish(downloads, 2024, code, 2000)

    build_register(store, str(downloads), [2024], ["01"])
    assert len(other_files) == 2 and last_written_partitions(store, REGISTER) == [
        "2024_01"
    ]
    assert store.read(REGISTER, [(2024, "01")]).count() == 6
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_tuples(register_contents(store.read(REGISTER))) == [
        (2023, "01", 1, 3, 3, 1000),
        (2024, "01", 2, 6, 6, 1500),
        (2024, "2A", 1, 3, 3, 1000),
    ]


def test_sql_reflects_replaced_and_emptied_files_and_line_ids_are_not_reused(
    spark, store, downloads
):
    assert register_views(store)["mutations"] == "table"
    original_ids = set(collect_tuples(spark.table("mutations"), "line_id"))
    write_landing_file(downloads, "2023/communes/01/01001.csv", "")
    write_landing_file(downloads, "2024/communes/01/01001.csv", "")
    write_landing_file(downloads, "2024/communes/01/01002.csv", "code_commune\n01002")
    writer_store = Store(spark.newSession(), store.root)
    with pytest.raises(SimulatedCrash):
        build_register(
            CrashingStore(writer_store, writes=1), str(downloads), departments=["01"]
        )
    assert spark.table("mutations").count() == len(original_ids) == 12

    build_register(writer_store, str(downloads), departments=["01"])
    lines_df = spark.sql("SELECT * FROM mutations")
    assert collect_tuples(register_contents(lines_df)) == [
        (2024, "01", 1, 1, 0, None),
        (2024, "2A", 1, 3, 3, 1000),
    ]
    assert max(collect_tuples(lines_df, "line_id")) > max(original_ids)


def test_concurrent_loads_of_same_year_preserve_both_departments(
    spark, store, tmp_path
):
    class ConcurrentWriteStore(Store):
        def _write_files(self, table, *args):
            if table is REGISTER:
                build_register(store, str(tmp_path), [2024], ["02"])
            return super()._write_files(table, *args)

    for code in ("01001", "02001"):
        publish(tmp_path, 2024, code, 1000)
    build_register(
        ConcurrentWriteStore(spark, store.root, attempts=1),
        str(tmp_path),
        [2024],
        ["01"],
    )
    lines = collect_tuples(store.read(REGISTER), "line_id", "code_commune")
    assert [code for _, code in lines] == 3 * ["01001"] + 3 * ["02001"] and len(
        dict(lines)
    ) == 6


def test_report_rebuild_and_export_commands_read_stored_register(
    spark, store, downloads, tmp_path
):
    publish(downloads, 2024, "2A001", 4000)
    main(
        [
            "build-register",
            "--store",
            store.root,
            "--folder",
            str(downloads),
            "--departments",
            "2A",
        ]
    )
    expected = [
        ("01001", 2023, 1000),
        ("01001", 2024, 1000),
        ("01002", 2024, 1000),
        ("2A001", 2024, 4000),
    ]

    main(
        [
            "report",
            "price_stats",
            "--tables",
            store.root,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    main(["rebuild-prices", "--store", store.root, "--landing", store.root])
    for prices_df in (spark.read.parquet(f"{tmp_path}/report"), store.read(PRICES)):
        assert (
            collect_tuples(prices_df, "code_insee", "annee", "prix_m2_median")
            == expected
        )
    main(["export-tables", "--store", store.root, "--output", f"{tmp_path}/export"])
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/export/mutations.parquet")
    ) == collect_tuples(store.read(REGISTER))
