"""Tests for sale price cleaning rules, statistics, indices and models."""

import math
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from maisonry.places.segments import commune_segments
from maisonry.prices import cleaning, deeds, trends, valuation
from maisonry.prices.statistics import price_stats, rolling_median_prices
from maisonry.reporting import valid_sales
from maisonry.schemas import COMMUNES
from maisonry.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    parametrize_sample_queries,
    collect_dicts,
    make_register_df,
    run_statement,
    collect_tuples,
)


@pytest.fixture(scope="module")
def sales(sample):
    return run_statement("valid_sales", sample).to_pylist()


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_cleaning_rules_and_boundary_values(spark):
    def make_sale_fields(price, area):
        return {"valeur_fonciere": price, "surface_reelle_bati": area}

    cases = [
        (
            {
                "nature_mutation": "\tVente\xa0",
                "type_local": " Appartement ",
                **make_sale_fields("150000,00", "30"),
            },
            "valid",
        ),
        (make_sale_fields("2700", "9"), "valid"),
        (make_sale_fields("5e7", "1000"), "valid"),
        ({"code_commune": " ", "nature_mutation": None}, "no_commune"),
        ({"nature_mutation": "vente"}, "not_sale"),
        ({"nature_mutation": None}, "not_sale"),
        ({"type_local": "MAISON"}, "not_dwelling"),
        (make_sale_fields("nan", "80"), "unreadable"),
        (make_sale_fields("0", None), "unreadable"),
        (make_sale_fields("0", "0"), "price"),
        (make_sale_fields("90000", "8.99"), "area"),
        (make_sale_fields("900000", "1001"), "area"),
        (make_sale_fields("29999", "100"), "unit_price"),
        (make_sale_fields("1e999", "10"), "unit_price"),
    ]
    lines_df = make_register_df(spark, [overrides for overrides, _ in cases])
    assert [
        row[1]
        for row in collect_tuples(cleaning.assess_lines(lines_df), "line_id", "outcome")
    ] == [outcome for _, outcome in cases]
    assert collect_tuples(
        cleaning.clean_sales(lines_df), "line_id", "type_bien", "prix_m2"
    ) == [
        (1, "appartement", 5000.0),
        (2, "maison", 300.0),
        (3, "maison", 50000.0),
    ]


def test_select_departments_excludes_uncovered_departments(spark):
    lines_df = make_register_df(
        spark,
        [
            {"code_departement": code}
            for code in ("1", " 2A", "20", "57", "971", "976", "", None)
        ],
    )
    department_col = cleaning.line_department()
    assert collect_tuples(
        cleaning.select_departments(lines_df, department_col), "line_id"
    ) == [(1,), (2,), (5,)]
    assert collect_tuples(
        cleaning.select_departments(lines_df, department_col, ["1", "57", "97"]),
        "line_id",
    ) == [(1,)]


def test_price_stats_suppress_groups_under_three_sales(spark):
    flats = [
        {"type_local": "Appartement", "valeur_fonciere": str(100 * price)}
        for price in (4000, 5000, 300, 50000)
    ]
    actual_df = price_stats(
        cleaning.clean_sales(make_register_df(spark, [*flats, {}, {}]))
    )
    assert collect_tuples(actual_df) == [
        ("01001", 2025, "appartement", 14825.0, 4500.0, 4)
    ]


def test_rolling_medians_end_at_latest_priced_sale_across_communes(spark):
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    null_key_rows = [
        (None, None, date(2024, 11, 30), price) for price in (1000.0, 1000.0, 4000.0)
    ]
    single_sale_rows = [("a", "maison", date(2025, 1, 31), 2000.0)]
    incomplete_rows = [(None, None, None, 9000.0), (None, None, date(2025, 6, 1), None)]
    schema = "code_insee string, type_bien string, date_mutation date, prix_m2 double"
    actual_df = rolling_median_prices(
        make_df(spark, schema, null_key_rows + single_sale_rows + incomplete_rows)
    )
    assert collect_tuples(actual_df) == [
        (None, None, month, 3, 1000) for month in (november, december, january)
    ]
    assert (
        rolling_median_prices(
            make_df(spark, schema, incomplete_rows), min_count=1
        ).count()
        == 0
    )


def test_rolling_medians_are_not_materialized_and_reread(spark, rows_read):
    sales_df = spark.range(1000).selectExpr(
        *("CAST(id % 100 AS string) AS code_insee", "'maison' AS type_bien"),
        *(
            "add_months('2020-01-15', id DIV 500 * 12) AS date_mutation",
            "CAST(id AS double) AS prix_m2",
        ),
    )
    sales_df = spark.createDataFrame(sales_df.toArrow())
    assert rows_read(lambda: rolling_median_prices(sales_df).toArrow()) <= 2 * (
        1000 + 200
    )


def test_deed_prices_count_price_once_and_deduplicate_dwellings(spark):
    lots = [
        {"id_mutation": "d", "lot1_numero": lot, "surface_reelle_bati": "50"}
        for lot in ("1", " 1", "", None)
    ]
    assert collect_tuples(
        deeds.deed_prices(make_register_df(spark, [*lots, {"id_mutation": " "}]))
    ) == [("d", None, 4, 2, 100.0, 200000.0, 2000.0)]


@parametrize_sample_queries("mix_adjusted_index")
def test_mix_adjusted_index_matches_full_regression(result, sales):
    expected = []
    for property_type, group in grouped(
        [sale for sale in sales if sale["mois"]], lambda sale: sale["type_bien"]
    ).items():
        quarter_starts = [
            sale["mois"].replace(month=(sale["mois"].month - 1) // 3 * 3 + 1)
            for sale in group
        ]
        quarters, quarter_idx, counts = np.unique(
            quarter_starts, return_inverse=True, return_counts=True
        )
        communes, commune_idx = np.unique(
            [sale["code_insee"] for sale in group], return_inverse=True
        )
        dummies = np.hstack(
            [
                np.eye(len(quarters))[quarter_idx][:, 1:],
                np.eye(len(communes))[commune_idx],
            ]
        )
        effects = np.r_[
            0, np.linalg.lstsq(dummies, np.log([sale["prix_m2"] for sale in group]))[0]
        ]
        expected += [
            {
                "type_bien": property_type,
                "quarter_start": quarter_start,
                "nb_transactions": int(n),
                "price_index": 100 * math.exp(effect),
            }
            for quarter_start, n, effect in zip(quarters, counts, effects)
        ]
    assert_same_rows(collect_dicts(result), expected)


def test_mix_adjusted_index_is_null_for_quarter_without_shared_communes(spark):
    sale_rows = [
        ("a", 1, "100000"),
        ("a", 4, "110000"),
        ("b", 4, "500000"),
        ("b", 10, "1000000"),
        ("c", 7, "300000"),
    ]
    lines = [
        {"code_commune": c, "date_mutation": date(2025, month, 9), "valeur_fonciere": p}
        for c, month, p in sale_rows
    ]
    index_rows = collect_tuples(
        trends.mix_adjusted_index(cleaning.clean_sales(make_register_df(spark, lines)))
    )
    assert [row[3] for row in index_rows] == [
        100,
        pytest.approx(110),
        None,
        pytest.approx(220),
    ]


@parametrize_sample_queries("repeat_sales_index")
def test_repeat_sales_index_matches_full_regression(result, sample, sales):
    sales_by_line_id = {sale["line_id"]: sale for sale in sales}
    repeat_sales = run_statement("repeat_sales", sample).to_pylist()
    pairs = [
        (sales_by_line_id[row["previous_line_id"]], sales_by_line_id[row["line_id"]])
        for row in repeat_sales
    ]
    pairs = [pair for pair in pairs if pair[0]["mois"].year != pair[1]["mois"].year]
    expected = []
    for department, group in grouped(
        pairs, lambda pair: pair[1]["departement"]
    ).items():
        years, year_indices = np.unique(
            [[sale["mois"].year for sale in pair] for pair in group],
            return_inverse=True,
        )
        dummies = (
            np.eye(len(years))[year_indices[:, 1]]
            - np.eye(len(years))[year_indices[:, 0]]
        )
        effects = np.linalg.lstsq(
            dummies, [math.log(b["prix_m2"] / a["prix_m2"]) for a, b in group]
        )[0]
        connected_to_base = (
            np.linalg.matrix_power(np.abs(dummies.T @ dummies), len(years))[0] > 0
        )
        expected += [
            {
                "departement": department,
                "annee": int(year),
                "n_pairs": int((year_indices == i).sum()),
                "price_index": (
                    100 * math.exp(effects[i] - effects[0])
                    if connected_to_base[i]
                    else None
                ),
            }
            for i, year in enumerate(years)
        ]
    assert_same_rows(collect_dicts(result), expected)


def test_repeat_sales_index_is_null_for_years_disconnected_from_base_year(spark):
    histories = {
        "a": {
            date(2020, 1, 1): "100000",
            date(2020, 6, 1): "200000",
            date(2022, 1, 1): "300000",
        },
        "b": {date(2021, 1, 1): "100000", date(2023, 1, 1): "900000"},
    }
    lines = [
        {
            "id_parcelle": parcel,
            "date_mutation": sale_date,
            "valeur_fonciere": price,
            "code_departement": None,
        }
        for parcel, history in histories.items()
        for sale_date, price in history.items()
    ]
    index_df = trends.repeat_sales_index(
        cleaning.clean_sales(make_register_df(spark, 2 * lines))
    )
    expected = {2020: 100, 2021: None, 2022: pytest.approx(150), 2023: None}
    assert collect_tuples(index_df) == [
        (None, year, 1, level) for year, level in expected.items()
    ]


def test_department_forecast_is_flat_for_constant_prices(spark):
    full_history = [
        {"date_mutation": date(2025, month, 9), "code_departement": ""}
        for month in range(1, 13)
    ]
    short_history = [line | {"code_departement": "1"} for line in full_history[1:]]
    actual_df = trends.forecast_department_prices(
        cleaning.clean_sales(
            make_register_df(spark, [*full_history, *short_history, {}])
        )
    )
    assert collect_tuples(
        actual_df, "departement", "date_prediction", "n_months", "prix_predit"
    ) == [
        (None, date(2026, month, 1), 12, pytest.approx(2000)) for month in range(1, 7)
    ]


@parametrize_sample_queries("value_dwellings")
def test_valuation_beats_commune_median_baseline_on_holdout_year(result, sales):
    sales_by_holdout = grouped(sales, lambda sale: sale["annee"] == 2025)
    global_median = statistics.median(
        sale["prix_m2"] for sale in sales_by_holdout[False]
    )
    sales_by_market = grouped(
        sales_by_holdout[False], lambda sale: (sale["code_insee"], sale["type_bien"])
    )
    medians = {
        market: statistics.median(sale["prix_m2"] for sale in group)
        for market, group in sales_by_market.items()
    }

    predictions = collect_tuples(result)
    assert [row[0] for row in predictions] == sorted(
        sale["line_id"] for sale in sales_by_holdout[True]
    )
    model_error = sum(
        abs(math.log(estimate / price)) for *_, price, estimate in predictions
    )
    assert model_error < sum(
        abs(math.log(medians.get((code, property_type), global_median) / price))
        for _, code, property_type, price, _ in predictions
    )


def test_valuation_does_not_leak_holdout_prices(spark):
    def estimate_prices(overrides):
        sales_df = cleaning.clean_sales(make_register_df(spark, overrides))
        return collect_tuples(
            valuation.value_dwellings(sales_df, make_df(spark, COMMUNES, [])),
            "line_id",
            "prix_m2_estime",
        )

    unseen_dwelling = {
        "code_commune": "?",
        "type_local": "Appartement",
        "nombre_pieces_principales": 0,
        "surface_terrain": -1,
    }
    assert estimate_prices(
        [{"annee": 2024}, {"valeur_fonciere": "900000"}, unseen_dwelling]
    ) == [(2, 2000.0), (3, 2000.0)]
    assert estimate_prices([{}, unseen_dwelling]) == []


def test_segments_are_compact_ordered_by_price_and_deterministic(spark, sample, sales):
    sales_df = valid_sales(spark, sample)
    communes_df = read_table(spark, sample, COMMUNES)
    actual = collect_tuples(commune_segments(sales_df, communes_df))
    assert actual == collect_tuples(
        commune_segments(sales_df.repartition(5), communes_df)
    )

    population_by_code = dict(
        collect_tuples(communes_df.filter("population > 0"), "code_insee", "population")
    )
    assert [row[:4] for row in actual] == [
        (
            code,
            population_by_code[code],
            statistics.median(sale["prix_m2"] for sale in group),
            sum(sale["type_bien"] == "appartement" for sale in group) / len(group),
        )
        for code, group in sorted(
            grouped(sales, lambda sale: sale["code_insee"]).items()
        )
        if code in population_by_code and len(group) >= 3
    ]

    population, price, flat_share, segment = np.array([row[1:] for row in actual]).T
    features = np.column_stack([np.log(price), np.log(population), flat_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    squared_distances = np.stack(
        [
            ((features - features[segment == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(1, 7)
        ]
    )
    assert (squared_distances.argmin(axis=0) + 1 == segment).mean() >= 0.95
    assert (
        np.choose(segment.astype(int) - 1, squared_distances).sum()
        <= (features**2).sum() / 2
    )
    assert (np.diff([price[segment == s].mean() for s in range(1, 7)]) > 0).all()


@pytest.mark.parametrize("kinds", [0, 1, 3, 7])
def test_segment_count_is_capped_by_distinct_commune_profiles(spark, kinds):
    codes = [f"{kind}{suffix}" for kind in range(kinds) for suffix in "ab"]
    lines_df = make_register_df(
        spark,
        3
        * [
            {"code_commune": code, "valeur_fonciere": f"1{code[0]}0000"}
            for code in codes
        ],
    )
    communes_df = make_df(
        spark, COMMUNES, [{"code_insee": code, "population": 10} for code in codes]
    )
    segments = (
        commune_segments(cleaning.clean_sales(lines_df), communes_df)
        .agg(F.collect_set("segment"))
        .first()[0]
    )
    assert sorted(segments) == list(range(1, min(kinds, 6) + 1))
