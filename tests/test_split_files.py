"""Tests for reading a single CSV file in parallel splits. The malformed files are synthetic."""

import csv
import io
import random
import statistics

import pytest
from pyspark.sql import functions as F

from maisonry.cli import main
from maisonry.plans.prices import ORPHAN_PRICES, load_prices
from maisonry.plans.register import FILE_COLUMNS, load_national_files
from maisonry.prices.files import select_files
from maisonry.schemas import COMMUNES, MUTATION_FILES, MUTATIONS, PRICES, REGISTER
from maisonry.sources.sale_files import (
    read_sale_files,
    read_sales,
    read_split_file_lines,
)
from maisonry.sources.split_csv import read_csv_records
from maisonry.store import Store
from tests.support import (
    assert_same_rows,
    write_landing_file,
    collect_dicts,
    read_stored_records,
    collect_tuples,
    last_written_partitions,
)


@pytest.fixture
def cut_every(settings):
    """Return a function that sets the file split size in bytes, with several Arrow batches per split."""
    return lambda split_bytes: settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.maxPartitionNum": "6",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(
                max(3, split_bytes // 100)
            ),
        }
    )


def to_csv(rows, line_end="\n"):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return "".join(",".join(map(format_field, row)) + line_end for row in rows)


@pytest.mark.parametrize(("size", "line_end"), [(301, "\n"), (997, "\r\n")])
def test_multiline_records_stay_intact_across_split_boundaries(
    spark, tmp_path, cut_every, size, line_end
):
    rng = random.Random(size)
    fragments = [
        "",
        "é🙂",
        "\n",
        "\r\n",
        "\n\n",
        '"',
        '""',
        ",",
        '\n"',
        '",\n',
        "\n7,looks,like a record\n",
        "x" * 40,
    ]
    rows = [
        [str(n), *("".join(rng.choices(fragments, k=rng.randint(0, 3))) for _ in "ab")]
        for n in range(400)
    ]
    rows[200][1] = "a field that covers whole ranges\n" * 100
    write_landing_file(tmp_path, "one file.csv", to_csv(rows, line_end))
    cut_every(size)

    records_df = read_csv_records(spark, [str(tmp_path / "one file.csv")])
    assert (
        sum("step-" in file for file in records_df.inputFiles()) > 4
    ), "several tasks must have read the file"
    numbered_records = collect_tuples(records_df, "record_no", "record")
    assert [
        (n, *csv.reader(io.StringIO(record, newline="")))
        for n, record in numbered_records
    ] == list(enumerate(rows))


def test_split_read_matches_whole_file_read(spark, sample, tmp_path, cut_every):
    rng = random.Random(0)
    fragments = [
        b'"',
        b'""',
        b",",
        b',"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b"\xff",
        b"\xc3",
        b" ",
    ]
    fuzzed_bodies = [
        b"".join(rng.choices(fragments, k=rng.choice([0, 5, 30, 2000])))
        for _ in range(40)
    ]
    headers = [
        b"code_commune,nom_commune\n",
        b'\xef\xbb\xbf\n\r\n"x\ny",nom_commune,"code_commune"\r\n',
        b"error\n",
    ]
    sample_contents = (
        file["content"] for file in read_stored_records(sample, MUTATION_FILES)
    )
    small_contents = [
        content for content in sample_contents if content and len(content) < 3000
    ]
    for index, content in enumerate(
        [
            *(headers[n % 3] + body for n, body in enumerate(fuzzed_bodies)),
            *small_contents[:30],
        ]
    ):
        write_landing_file(tmp_path, f"2024/communes/01/{index:05d}.csv", content)

    whole_file_rows = collect_tuples(read_sales(spark, str(tmp_path)))
    cut_every(700)
    assert (
        len(whole_file_rows) > 1000
        and collect_tuples(read_sales(spark, str(tmp_path), whole_bytes=30))
        == whole_file_rows
    )


def test_large_commune_prices_are_exact_without_loading_whole_file(
    spark, store, tmp_path, cut_every, settings
):
    rng = random.Random(1)
    prices = [rng.randrange(40_000, 900_000) for _ in range(10_000)]
    header = [
        "code_commune",
        "nom_commune",
        "nature_mutation",
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
    ]
    sales = [["75056", "Later\nname", "Vente", "Maison", price, 50] for price in prices]
    write_landing_file(
        tmp_path,
        "2024/communes/75/75056.csv",
        to_csv([header, ["75056", "First name", "Echange"], *sales]),
    )
    write_landing_file(
        tmp_path,
        "2024/communes/01/01001.csv",
        to_csv([header, *3 * [["01001", "A", "Vente", "Maison", 9e4, 90]]]),
    )
    cut_every(40_000)
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})

    load_prices(store, read_sale_files(spark, str(tmp_path), whole_bytes=1000))
    assert collect_tuples(
        store.read(PRICES),
        "code_insee",
        "prix_m2_moyen",
        "prix_m2_median",
        "nb_transactions",
    ) == [
        ("01001", 1000, 1000, 3),
        (
            "75056",
            round(statistics.mean(prices) / 50, 2),
            round(statistics.median(prices) / 50, 2),
            len(prices),
        ),
    ]
    assert collect_tuples(store.read(COMMUNES), "code_insee", "nom") == [
        ("01001", "A"),
        ("75056", "First name"),
    ]


def test_load_prices_writes_same_tables_for_whole_and_split_files(
    spark, sample, tmp_path
):
    sample_contents = [
        file["content"]
        for file in read_stored_records(sample, MUTATION_FILES)
        if file["content"] is not None
    ]
    for index, content in enumerate(sample_contents[:30]):
        write_landing_file(
            tmp_path, f"down loads/2024/communes/01/{index:05d}.csv", content
        )

    def load_and_collect(whole_bytes):
        store = Store(spark, str(tmp_path / f"store{whole_bytes}"))
        load_prices(
            store,
            read_sale_files(
                spark, str(tmp_path / "down loads"), whole_bytes=whole_bytes
            ),
        )
        tables = PRICES, COMMUNES, ORPHAN_PRICES
        return [
            collect_tuples(store.read(table).drop("loaded_at", "updated_at"))
            for table in tables
        ]

    whole_file_tables = load_and_collect(2**30)
    assert whole_file_tables[0] and load_and_collect(0) == whole_file_tables


def test_unselected_large_file_is_not_read(spark, tmp_path):
    write_landing_file(tmp_path, "2024/communes/57/57001.csv", "code_commune\n57001\n")
    assert (
        read_split_file_lines(
            select_files(read_sale_files(spark, str(tmp_path), whole_bytes=0))
        )
        is None
    )


def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path, cut_every):
    unquoted_records = [f"{n},plain" for n in range(100)]
    expected = [
        'a,"stray',
        *unquoted_records,
        'b,tall 6"',
        'c,"short\nbreak"',
        'd,"closed\nand","never closed',
        *unquoted_records,
    ]
    write_landing_file(tmp_path, "file.csv", "\n\n".join(expected))
    cut_every(300)
    records_df = read_csv_records(
        spark, [str(tmp_path / "file.csv")], max_field_bytes=500
    )
    assert collect_tuples(records_df, "record_no", "record") == list(
        enumerate(expected)
    )


def test_national_files_round_trip_with_line_numbers(
    spark, store, sample, tmp_path, cut_every
):
    source_rows = sorted(
        read_stored_records(sample, MUTATIONS), key=lambda row: row["line_id"]
    )
    expected = []
    for year in (2023, 2024):
        year_rows = (row for row in source_rows if row["annee"] == year)
        rows = [
            {
                column: None if row[column] == "" else row[column]
                for column in FILE_COLUMNS
            }
            for row in year_rows
        ]
        write_landing_file(
            tmp_path,
            f"{year}.csv",
            to_csv([FILE_COLUMNS, *(row.values() for row in rows)]),
        )
        expected += [
            {"annee": year, "line_no": n, **row} for n, row in enumerate(rows, 1)
        ]
    cut_every(50_000)
    main(["load-national-files", "--store", store.root, "--folder", str(tmp_path)])
    assert_same_rows(collect_dicts(store.read(REGISTER).select(*expected[0])), expected)


def test_load_scans_source_file_once_and_scratch_copy_twice(store, tmp_path, rows_read):
    row_count = 105_000
    rows = [[n, "two\nlines" if n % 1000 == 0 else None] for n in range(row_count)]
    write_landing_file(
        tmp_path, "2024.csv", to_csv([["code_commune", "nom_commune"], *rows])
    )
    assert (
        row_count
        < rows_read(lambda: load_national_files(store, str(tmp_path)))
        < 3.5 * row_count
    )
    assert (
        store.read(REGISTER).filter("line_no = code_commune + 1").count() == row_count
    )


def test_line_numbers_are_correct_with_irregular_headers_and_duplicate_or_empty_records(
    store, tmp_path, cut_every
):
    write_landing_file(
        tmp_path,
        "2020.csv",
        "\n" * 100 + '"a\n\nb",code_commune\r\n\r\n,x\n,x\n,\n,"y\n\n"\n,"y\n\n"',
    )
    write_landing_file(tmp_path, "2021.csv", 'code_commune,"stray\nx\n\nx\n')
    write_landing_file(tmp_path, "2022.csv", "code_commune")
    write_landing_file(tmp_path, "2023.csv", "\n\r\n")
    write_landing_file(tmp_path, "2024.csv", "not found\ncode_commune\nx\n")
    cut_every(20)
    load_national_files(store, str(tmp_path))
    assert collect_tuples(store.read(REGISTER), "annee", "line_no", "code_commune") == [
        *[
            (2020, 1, "x"),
            (2020, 2, "x"),
            (2020, 3, None),
            (2020, 4, "y\n\n"),
            (2020, 5, "y\n\n"),
        ],
        *[(2021, 1, "x"), (2021, 2, "x")],
    ]


def test_rerun_overwrites_only_loaded_years(store, tmp_path, caplog):
    load_national_files(store, str(tmp_path))
    assert "no sale files for any year" in caplog.text and not store.exists(REGISTER)
    for year in (2022, 2023, 2024):
        write_landing_file(tmp_path, f"{year}.csv", "code_commune\nold\nold\n")
    write_landing_file(tmp_path, "2024 copy.csv", "code_commune\nstray\n")
    load_national_files(store, str(tmp_path))

    write_landing_file(tmp_path, "2022.csv", "code_commune\nnot asked for\n")
    write_landing_file(tmp_path, "2023.csv", "")
    write_landing_file(
        tmp_path,
        "2024.csv",
        'surface_terrain,code_commune\nlarge,"new\nline",surplus\n7\n',
    )
    load_national_files(store, str(tmp_path), [2023, 2024, 2025])
    assert "no sale files for 2025" in caplog.text and last_written_partitions(
        store, REGISTER
    ) == ["2024_null"]
    register_df = store.read(REGISTER)
    assert collect_tuples(
        register_df, "path", "line_no", "code_commune", "surface_terrain"
    ) == [
        *[("2022.csv", 1, "old", None), ("2022.csv", 2, "old", None)],
        *[("2024.csv", 1, "new\nline", None), ("2024.csv", 2, None, 7)],
    ]
    assert register_df.agg(F.count_distinct("line_id")).first()[0] == 4
