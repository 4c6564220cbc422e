"""Tests for the command-line interface."""

import re

import pytest

from maisonry.cli import main
from maisonry.schemas import YIELDS
from tests.support import make_sale_file, collect_tuples


def test_loaded_csv_files_are_queryable_with_sql(spark, store, tmp_path):
    for _, path, _, content in (
        make_sale_file(1, 0, 3000),
        make_sale_file(2, 0, 2000, year=2024),
    ):
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes(content)
    main(
        [
            "load-prices",
            "--store",
            store.root,
            "--landing",
            str(tmp_path),
            "--csv",
            "--years",
            "2024",
        ]
    )
    query = "SELECT annee, prix_m2_median FROM v_prix_recents"
    main(["sql", query, "--store", store.root, "--output", f"{tmp_path}/out"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out")) == [(2024, 2000)]


def test_streaming_load_can_be_exported_and_reported_on(
    store, sample, tmp_path, capsys
):
    main(
        [
            "stream-yields",
            "--store",
            store.root,
            "--landing",
            sample,
            "--since",
            "2025-01-01",
        ]
    )
    months = collect_tuples(store.read(YIELDS), "date_obs")
    assert {day.year for (day,) in months} == {2025}

    main(["export-tables", "--store", store.root, "--output", f"{tmp_path}/export"])
    main(["report", "data_freshness", "--tables", f"{tmp_path}/export"])
    assert re.search(rf"OAT .*\|{len(months)} ", capsys.readouterr().out)


def test_rejects_flag_unsupported_by_job():
    with pytest.raises(SystemExit):
        main(["compact-prices", "--store", "anywhere", "--horizon", "3"])
