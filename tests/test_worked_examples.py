"""Test report queries on small synthetic tables, with hand-computed expected rows covering ties, nulls and boundaries."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from maisonry.catalog import QUERIES
from maisonry.schemas import LANDED_TABLES, STORED_TABLES
from maisonry.sources.tables import table_path
from tests.support import make_arrow_table, timestamp_at, collect_tuples

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables, leaving all others empty. IDs are auto-generated and floats compare approximately."""

    def run_query(query_name, *columns, **rows_by_table):
        for table in (*LANDED_TABLES, *STORED_TABLES):
            id_columns = table.columns.keys() & {"id", "line_id", "file_id", "page_id"}
            rows = [
                dict.fromkeys(id_columns, n) | row
                for n, row in enumerate(rows_by_table.get(table.name, ()), 1)
            ]
            pq.write_table(make_arrow_table(table, rows), table_path(tmp_path, table))
        result = collect_tuples(QUERIES[query_name](spark, str(tmp_path)), *columns)
        return [
            tuple(
                pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in result
        ]

    return run_query


def month(number: int, day: int = 1) -> date:
    """Return a date in the given month, where month 1 is January 2024."""
    return date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, day)


def make_sales(code, *unit_prices, **overrides):
    defaults = {
        "annee": 2025,
        "nature_mutation": "Vente",
        "type_local": "Maison",
        "surface_reelle_bati": "100",
    }
    return [
        defaults
        | {"code_commune": code, "valeur_fonciere": f"{100 * p:.0f}"}
        | overrides
        for p in unit_prices
    ]


def commune(code, departement="01", **others):
    return {
        "code_insee": code,
        "nom": f"Town {code}",
        "departement": departement,
        **others,
    }


def make_equator_communes(**km_east):
    return [
        commune(code, latitude=0, longitude=round(km / KM_PER_DEGREE, 6))
        for code, km in km_east.items()
    ]


def make_price(code, median, annee=2025, **others):
    return {
        "code_insee": code,
        "annee": annee,
        "type_bien": "maison",
        "prix_m2_median": median,
        **others,
    }


def make_rate(day, value, source="bank", term=20, **others):
    return {
        "date_obs": day,
        "duree_ans": term,
        "taux_moyen": value,
        "source": source,
        **others,
    }


def make_bond_yield(day, value):
    return {"date_obs": day, "valeur": value}


def make_forecast(day, value, model="m", lower=None, upper=None, run=month(1)):
    bounds = {"taux_lower": lower, "taux_upper": upper}
    return {
        "date_prediction": day,
        "duree_ans": 20,
        "taux_predit": value,
        "modele": model,
        "run_date": run,
        **bounds,
    }


REGION_COMMUNES = [commune("A", region="R"), commune("B", region="R"), commune("C")]


def test_department_prices(ask):
    included = [
        make_price("A", 1000, nb_transactions=3),
        make_price("A", 1001),
        make_price("B", 2000.5),
        make_price("C", 100.5),
    ]
    excluded = [
        make_price("A", 9, trimestre=1),
        make_price("B", None, nb_transactions=50),
        make_price("unknown", 9),
    ]
    assert ask(
        "department_prices",
        prix_immobilier=included + excluded,
        communes=REGION_COMMUNES,
    ) == [
        ("01", None, "maison", 2025, 1, 101, 101, 101, None),
        ("01", "R", "maison", 2025, 2, 1334, 1000, 2001, 3),
    ]


def test_department_prices_from_sales(ask):
    sales = make_sales("A", 299, 1000, 2000, 3000, 50_000) + make_sales(
        " B", 1000.5, 1000.5, 1000.5
    )
    sales += make_sales("C", 900, 900, 50_001) + make_sales("unknown", 900, 900, 900)
    assert ask(
        "department_prices_from_sales", mutations=sales, communes=REGION_COMMUNES
    ) == [("01", "R", "maison", 2025, 2, 1750, 1001, 2500, 7)]


def test_quarterly_prices(ask):
    sales = make_sales(
        "A", 1000, 1000, 1000.02, date_mutation=month(3, 31)
    ) + make_sales("A", 900, 900, date_mutation=month(4))
    assert ask(
        "quarterly_prices", mutations=sales + make_sales("A", 900, 900, 900)
    ) == [("A", 2024, 1, "maison", 1000.01, 1000, 3)]


def test_price_rollup(ask):
    sales = (
        make_sales("A", 1000, 2000)
        + make_sales("C", 3000)
        + make_sales("D", 6000)
        + make_sales("unknown", 900)
    )
    columns = (
        "geo_level",
        "region",
        "departement",
        "nb_transactions",
        "nb_communes",
        "prix_m2_moyen",
        "prix_m2_median",
    )
    assert ask(
        "price_rollup",
        *columns,
        mutations=sales,
        communes=[*REGION_COMMUNES, commune("D", None, region="R")],
    ) == [
        ("country", None, None, 4, 3, 3000, 2500),
        ("departement", None, "01", 1, 1, 3000, 3000),
        ("departement", "R", None, 1, 1, 6000, 6000),
        ("departement", "R", "01", 2, 1, 1500, 1500),
        ("region", None, None, 1, 1, 3000, 3000),
        ("region", "R", None, 3, 2, 3000, 2000),
    ]


def test_rolling_median_prices(ask):
    sales = make_sales("A", 1000, date_mutation=month(1, 31)) + make_sales(
        "A", 2000, 4000, date_mutation=month(2)
    )
    sales += make_sales("A", 9000, date_mutation=month(12)) + make_sales(
        "B", 500, 600, 700, date_mutation=month(14)
    )
    assert ask(
        "rolling_median_prices",
        "code_insee",
        "mois",
        "nb_transactions",
        "prix_m2_median",
        mutations=sales,
    ) == [
        *(("A", month(n), 3, 2000) for n in range(2, 12)),
        ("A", month(12), 4, 3000),
        ("A", month(13), 3, 4000),
        ("B", month(14), 3, 600),
    ]


def test_price_map_cells(ask):
    sales = make_sales(
        "A", 1000, 2000, 3000, longitude=-0.001, latitude=0.0
    ) + make_sales("A", 900, 900, 900, longitude=0.0)
    sales += make_sales("B", 5000, longitude=-0.25, latitude=0.1) + make_sales(
        "B", 900, 900, 900, longitude=0.0, latitude=91.0
    )
    columns = (
        "cells_per_degree",
        "cell_x",
        "cell_y",
        "nb_transactions",
        "prix_m2_median",
    )
    assert ask("price_map_cells", *columns, mutations=sales) == [
        (4, -1, 0, 4, 2500),
        (32, -1, 0, 3, 2000),
        (256, -1, 0, 3, 2000),
    ]


def test_price_histogram(ask):
    sales = make_sales(
        "A", 499.99, 500, 999.99, 2000, code_departement=" 1"
    ) + make_sales("A", 300, code_departement="")
    columns = "departement", "band_start", "nb_transactions", "cumulative_share"
    assert ask("price_histogram", *columns, mutations=sales) == [
        (None, 0, 1, 1),
        ("01", 0, 1, 0.25),
        ("01", 500, 2, 0.75),
        ("01", 2000, 1, 1),
    ]


def test_price_outliers(ask):
    sales = make_sales("A", 449, *range(1000, 1800, 100), 2251) + make_sales(
        "B", 451, *range(1000, 1800, 100), 2249
    )
    sales += make_sales("nine", *[1000] * 8, 9000)
    assert ask("price_outliers", "line_id", "q1", "q3", "side", mutations=sales) == [
        (1, 1125, 1575, "low"),
        (10, 1125, 1575, "high"),
    ]


def test_market_turnover(ask):
    communes = [
        commune(code, population=n)
        for code, n in zip("ABCDE", (1999, 2000, 20_000, 1, 0))
    ]
    sales = (
        make_sales("A", 1000)
        + make_sales("A", 3000, type_local="Appartement")
        + make_sales("B", 500, annee=2024)
    )
    assert ask(
        "market_turnover",
        mutations=sales + make_sales("E", 900, annee=2023),
        communes=communes,
    ) == [
        ("01", "city", 2024, 20_000, 0, 0, None),
        ("01", "city", 2025, 20_000, 0, 0, None),
        ("01", "town", 2024, 2000, 1, 0.5, 500),
        ("01", "town", 2025, 2000, 0, 0, None),
        ("01", "village", 2024, 2000, 0, 0, None),
        ("01", "village", 2025, 2000, 2, 1, 2000),
    ]


def test_annual_prices(ask):
    prices = [
        make_price("A", 1),
        make_price("A", None),
        make_price("A", 3, trimestre=2),
        make_price("unknown", 4),
    ]
    result = ask(
        "annual_prices",
        "id",
        "prix_m2_median",
        "nom",
        "region",
        prix_immobilier=prices,
        communes=REGION_COMMUNES,
    )
    assert result == [(1, 1, "Town A", "R"), (2, None, "Town A", "R")]


def test_price_growth(ask):
    prices = [
        make_price("A", 1000, 2020, loaded_at=timestamp_at(0)),
        make_price("A", 500, 2020),
        make_price("A", 1100, 2021),
    ]
    prices += [
        make_price("A", 900, 2022),
        make_price("A", 0, 2022),
        make_price("A", 1500, 2023),
        make_price("A", 1, 2019, trimestre=1),
    ]
    assert ask("price_growth", prix_immobilier=prices) == [
        ("A", "maison", 2020, 1000, None, None, 2020, 100),
        ("A", "maison", 2021, 1100, 1000, 1.1, 2020, 110),
        ("A", "maison", 2023, 1500, None, None, 2020, 150),
    ]


def test_commune_ranking(ask):
    medians = dict(zip("ABCDEFGHIJK", (5, 5, 1, 2, 3, 4, 6, 7, 8, 9, 9)))
    prices = [make_price(*item) for item in medians.items()]
    communes = list(map(commune, medians))
    result = ask(
        "commune_ranking",
        "side",
        "place",
        "code_insee",
        prix_immobilier=prices,
        communes=communes,
    )
    rankings = {"cheapest": "CDEFABGHIJ", "dearest": "JKIHGABFED"}
    assert result == [
        (side, rank, code)
        for side, codes in rankings.items()
        for rank, code in enumerate(codes, 1)
    ]


def test_parcel_groups_converge_on_long_chain(ask):
    chain_edges = [
        (f"d{n}", f"p{n + offset:03d}") for n in range(400) for offset in (0, 1, 1)
    ]
    other_edges = [
        ("e", "q"),
        (" f", "q "),
        ("", "p000"),
        ("", "r"),
        (None, "q"),
        ("e", None),
        ("d0", " "),
    ]
    mutations = [
        {"id_mutation": mutation_id, "id_parcelle": parcel_id}
        for mutation_id, parcel_id in chain_edges + other_edges
    ]
    expected_component = [(f"p{n:03d}", "p000", 401, 400) for n in range(401)]
    assert ask("parcel_groups", mutations=mutations) == [
        *expected_component,
        ("q", "q", 1, 2),
    ]


def test_comparable_sales(ask):
    origin = {"longitude": 0.0, "latitude": 0.0}
    prior_year = {"latitude": 0.0, "annee": 2024}
    sales = (
        make_sales("A", 999, **origin)
        + make_sales("B", 888, **origin)
        + make_sales("C", 777, **origin)
    )
    sales += make_sales(
        "A", 400, 500, 600, 700, 800, 300, longitude=0.0, **prior_year
    ) + make_sales("C", 900, annee=2023, **origin)
    sales += make_sales("B", 1000, longitude=1.0, **prior_year) + make_sales(
        "B", 2000, longitude=-2.0, **prior_year
    )
    assert ask("comparable_sales", mutations=sales) == [
        (1, 999, 5, 600, 0),
        (2, 888, 2, 1500, 2 * KM_PER_DEGREE),
    ]


def test_upsert_baseline_forecasts(ask):
    rates = [make_rate(month(n), 3) for n in range(1, 13)] + [
        make_rate(month(12, 15), 3.001)
    ]
    rates += [
        make_rate(month(n), 3, term=term)
        for term, months in ((15, 11), (30, 12))
        for n in range(1, months + 1)
    ]
    forecasts = [
        make_forecast(month(12), 9, "last_value"),
        make_forecast(month(13), 9, "last_value", 8, 9),
        make_forecast(month(13), 9),
    ]
    columns = "modele", "date_prediction", "taux_predit", "taux_lower", "run_date"
    assert ask(
        "upsert_baseline_forecasts",
        *columns,
        taux_nationaux=rates,
        predictions_taux=forecasts,
    ) == [
        ("last_value", month(12), 9, None, month(1)),
        *(
            ("last_value", month(n), 3.001, None, date(2026, 1, 1))
            for n in range(13, 19)
        ),
        ("m", month(13), 9, None, month(1)),
    ]


def test_rate_timeline(ask):
    rates = [make_rate(month(1), 3, source, taux_min=2) for source in "ab"]
    forecasts = [make_forecast(month(1), 4, upper=5)]
    assert ask("rate_timeline", taux_nationaux=rates, predictions_taux=forecasts) == [
        *[(month(1), 20, 3, 2, None, "historique")] * 2,
        (month(1), 20, 4, None, 5, "prediction"),
    ]


def test_monthly_rate_series(ask):
    series_lengths = {15: 11, 20: 12, 30: 12}
    rates = [
        make_rate(month(2 * n), 3, term=term)
        for term, count in series_lengths.items()
        for n in range(1, count + 1)
    ]
    yields = [
        make_bond_yield(month(2), 1),
        make_bond_yield(month(2, 9), 2),
        make_bond_yield(month(3), 9),
    ]
    result = ask(
        "monthly_rate_series",
        taux_nationaux=[*rates, make_rate(month(2, 15), 4, "other")],
        oat_historique=yields,
    )
    assert {(row[0], row[-1]) for row in result} == {
        (15, False),
        (20, True),
        (30, False),
    } and len(result) == 35
    assert result[11:13] == [
        (20, month(2), 3.5, 2, 1.5, True),
        (20, month(4), 3, 1, None, True),
    ]


def test_forecast_frame(ask):
    observed_months = {
        "six": [*range(1, 8), *range(9, 14)],
        "five": [1, *range(3, 8), *range(9, 15)],
        "short": range(1, 12),
    }
    rates = [
        make_rate(month(n), 3, source)
        for source, months in observed_months.items()
        for n in months
    ]
    yields = [make_bond_yield(month(n), n) for n in (*range(2, 9), 16)]
    columns = "source", "ds", "is_future", "y", "oat"
    assert ask(
        "forecast_frame", *columns, taux_nationaux=rates, oat_historique=yields
    ) == [
        *(("five", month(n), False, 3, None) for n in observed_months["five"]),
        *(("five", month(n), True, None, None) for n in range(15, 21)),
        *(
            ("six", month(n), False, 3, oat)
            for n, oat in zip(observed_months["six"], [None, 2, 3, 4, 5, 6, *[7] * 6])
        ),
        *(("six", month(n), True, None, 7) for n in range(14, 20)),
    ]


def test_term_curve(ask):
    curves = {
        1: {10: 3.5, 15: 3.6, 25: 3.4},
        2: {15: 3, 20: 3},
        3: {10: 1, 30: 0.5},
        4: {30: 2},
    }
    rates = [
        make_rate(month(n), value, term=term)
        for n, curve in curves.items()
        for term, value in curve.items()
    ]
    assert ask(
        "term_curve", taux_nationaux=[*rates, make_rate(month(3, 20), 1.001, term=10)]
    ) == [
        ("bank", month(1), 3.5, 3.6, None, 3.4, -0.2, True),
        ("bank", month(2), None, 3, 3, None, None, False),
        ("bank", month(3), 1.001, None, None, None, None, False),
    ]


def test_cheapest_sources(ask):
    quotes = {"a": 3, "B": 3, "c": 3.001, "d": 4, "x_manual": 1}
    assert ask(
        "cheapest_sources",
        taux_nationaux=[
            make_rate(month(1), value, source) for source, value in quotes.items()
        ],
    ) == [
        (month(1), 20, 1, "B", 3, 4, 3.0005, 0.0005),
        (month(1), 20, 2, "a", 3, 4, 3.0005, 0.0005),
        (month(1), 20, 3, "c", 3.001, 4, 3.0005, -0.0005),
    ]


def test_usury_headroom(ask):
    rates = [
        make_rate(month(1), 3),
        make_rate(month(2), 3, taux_max=4, taux_usure=4),
        make_rate(month(40), 4.001),
    ]
    assert ask(
        "usury_headroom", taux_nationaux=[*rates, make_rate(month(3), 9, "other")]
    ) == [
        ("bank", 20, month(1), 3, None, None, None, None),
        ("bank", 20, month(2), 4, 4, month(2), 0, False),
        ("bank", 20, month(40), 4.001, 4, month(2), -0.001, True),
        ("other", 20, month(3), 9, None, None, None, None),
    ]


def test_yield_lag_correlation(ask):
    yields = [make_bond_yield(month(n), n * n % 7) for n in range(1, 14)]
    rates = [make_rate(month(n + 2), 9 - n * n % 7, "mirror") for n in range(1, 14)]
    rates += [make_rate(month(n), 3, "flat") for n in range(1, 14)]
    rates += [make_rate(month(n), 3, "gappy") for n in (*range(1, 13), 14)]
    assert ask(
        "yield_lag_correlation", taux_nationaux=rates, oat_historique=yields
    ) == [
        ("flat", 20, 0, 12, None),
        ("mirror", 20, 2, 12, -1),
    ]


def test_rate_pass_through(ask):
    yields = [make_bond_yield(month(n), n) for n in range(1, 13)] + [
        make_bond_yield(month(n), 1) for n in range(21, 33)
    ]
    rates = [make_rate(month(n + 1), 1 + n / 2, "half") for n in range(1, 13)]
    constant_rate_months = {
        "flat": range(2, 14),
        "eleven": range(1, 13),
        "still yield": range(22, 34),
    }
    rates += [
        make_rate(month(n), 3, source)
        for source, months in constant_rate_months.items()
        for n in months
    ]
    assert ask("rate_pass_through", taux_nationaux=rates, oat_historique=yields) == [
        ("flat", 20, 12, 3, 0, None),
        ("half", 20, 12, 1, 0.5, 1),
    ]


def test_forecast_accuracy(ask):
    rates = [
        make_rate(month(2), 3),
        make_rate(month(2), 3.001, "other"),
        make_rate(month(3), 3),
        make_rate(month(4), 3),
    ]
    forecasts = [
        make_forecast(month(2), 3.301, "m", 3.001, 4, month(1, 31)),
        make_forecast(month(3), 2.6, "m", 1, None, month(2)),
    ]
    forecasts += [make_forecast(month(4), 3, run=month(5)), make_forecast(month(9), 3)]
    assert ask(
        "forecast_accuracy", taux_nationaux=rates, predictions_taux=forecasts
    ) == [
        ("m", 20, -1, 1, 0, 0, 0, None),
        ("m", 20, 1, 2, -0.05, 0.35, math.sqrt(0.125), 1),
    ]


def test_purchasing_power(ask):
    communes = [
        commune("A", revenu_median_annuel=24_000),
        commune("B", revenu_median_annuel=0),
    ]
    prices = [make_price("A", 2000, year) for year in (2023, 2024, 2025)] + [
        make_price("B", 2000)
    ]
    rates = [
        make_rate(month(1), 0),
        make_rate(month(2), 9, term=15),
        make_rate(month(13), 11),
        make_rate(month(24), 13),
    ]
    expected_loan = 700 * (1 - 1.01**-240) / 0.01
    assert ask(
        "purchasing_power",
        prix_immobilier=prices,
        communes=communes,
        taux_nationaux=rates,
    ) == [
        ("A", 2024, "maison", 0, 168_000, 84),
        ("A", 2025, "maison", 12, round(expected_loan, 10), expected_loan / 2000),
    ]


def test_sale_financing_cost(ask):
    rates = [
        make_rate(month(2), 0),
        make_rate(month(2, 15), 11),
        make_rate(month(2, 15), 13, "other"),
        make_rate(month(1), 5, term=15),
    ]
    sale_dates = None, month(1, 31), month(2, 14), month(2, 15)
    sales = [
        sale
        for sale_date in sale_dates
        for sale in make_sales("A", 2400, date_mutation=sale_date)
    ]
    assert ask("sale_financing_cost", mutations=sales, taux_nationaux=rates) == [
        (1, 240_000, None, None, None),
        (2, 240_000, None, None, None),
        (3, 240_000, month(2), 0, 1000),
        (4, 240_000, month(2, 15), 12, 2400 / (1 - 1.01**-240)),
    ]


def test_market_monthly(ask):
    sales = make_sales("A", 1000, 2000, date_mutation=month(1)) + make_sales(
        "B", 500, date_mutation=month(13, 31)
    )
    sales += make_sales("A", 700, date_mutation=month(14)) + make_sales("A", 900)
    rates = [
        make_rate(month(1), 3),
        make_rate(month(1, 15), 4),
        make_rate(month(13), 9, term=15),
    ]
    assert ask(
        "market_monthly",
        mutations=sales,
        taux_nationaux=rates,
        oat_historique=[make_bond_yield(month(14, 2), -1)],
    ) == [
        (month(1), 2, 1500, None, 3.5, None),
        *((month(n), 0, None, None, None, None) for n in range(2, 13)),
        (month(13), 1, 500, 0.5, None, None),
        (month(14), 1, 700, None, None, -1),
    ]


def test_neighbour_prices(ask):
    communes = [
        *make_equator_communes(A=0, B=14.99, C=-14.99, D=30),
        commune("nowhere"),
    ]
    prices = [
        make_price("A", 3000),
        make_price("B", 1000),
        make_price("C", 1000),
        make_price("D", 500),
        make_price("nowhere", 1),
    ]
    assert ask(
        "neighbour_prices",
        prix_immobilier=[*prices, make_price("B", 7, 2024)],
        communes=communes,
    ) == [
        ("A", 2025, "maison", 3000, 2, 1000, 3, "B"),
        ("B", 2024, "maison", 7, 0, None, None, None),
        ("B", 2025, "maison", 1000, 1, 3000, 1 / 3, "A"),
        ("C", 2025, "maison", 1000, 1, 3000, 1 / 3, "A"),
        ("D", 2025, "maison", 500, 0, None, None, None),
    ]


def test_market_zones_converge_on_long_chain(ask):
    codes = [f"c{n:03d}" for n in range(301)]
    prices = [
        make_price(code, median)
        for code, median in zip(codes, [*[1000, 1150] * 150, 1322.51])
    ]
    communes = make_equator_communes(**{code: 14 * n for n, code in enumerate(codes)})
    result = ask("market_zones", prix_immobilier=prices, communes=communes)
    assert result[:-1] == [
        (code, 2025, "maison", "c000", 300, 1075) for code in codes[:-1]
    ]
    assert result[-1] == ("c300", 2025, "maison", "c300", 1, 1322.51)


def test_fill_missing_prices(ask):
    communes = make_equator_communes(
        **{code: 10 * n for n, code in enumerate("ABCDEFGHI")}
    )
    sales = (
        make_sales("A", 1000, 1000, 9000)
        + make_sales("B", 9000, 9000)
        + make_sales("C", 1000, 2000, 4000, 9000)
    )
    assert ask(
        "fill_missing_prices",
        "code_insee",
        "prix_m2",
        "wave",
        mutations=sales,
        communes=communes,
    ) == [
        ("A", 1000, 0),
        ("B", 2000, 1),
        *((code, 3000, iteration) for iteration, code in enumerate("CDEFGH")),
    ]


def test_listing_coverage(ask):
    body = "".join(
        f"<a>{code}.csv</a>" for code in ("01001", "01001", "01002", "01003")
    )
    pages = [
        {"kind": "index", "annee": 2025, "departement": code, "body": body}
        for code in ("1", "01", None)
    ]
    fetches = [
        ("01001", 1, b"x"),
        ("01001", 2, b""),
        ("01002", 3, None),
        ("01004", 4, b"x"),
    ]
    files = [
        {
            "path": f"2025/communes/01/{code}.csv",
            "fetched_at": timestamp_at(n),
            "content": raw,
        }
        for code, n, raw in fetches
    ]
    assert ask("listing_coverage", portal_pages=pages, mutation_files=files) == [
        (2025, "01", "01001", 2, 2, timestamp_at(1), "landed"),
        (2025, "01", "01002", 2, 1, None, "empty"),
        (2025, "01", "01003", 2, 0, None, "missing"),
        (2025, "01", "01004", 0, 1, timestamp_at(4), "unlisted"),
    ]


def test_price_drift(ask):
    sales = (
        make_sales("A", 1000, 1000, 2000, 2000)
        + make_sales("B", 900, 900)
        + make_sales("C", 700, 800, 900)
    )
    stored_prices = [
        make_price("A", 1),
        make_price("A", 1000),
        make_price("B", 500),
        make_price("C", 600),
        make_price("C", None),
    ]
    assert ask("price_drift", mutations=sales, prix_immobilier=stored_prices) == [
        ("A", 2025, "maison", 1000, 1500, 4, 1.5, "both"),
        ("B", 2025, "maison", 500, None, None, None, "stored_only"),
        ("C", 2025, "maison", None, 800, 3, None, "fresh_only"),
    ]


def test_run_log_summary(ask):
    runs = [
        ("a", "success", 5, 1, timestamp_at(1)),
        ("a", "success", None, 2, timestamp_at(2)),
        ("a", "failed", 7, 9, timestamp_at(2)),
    ]
    runs += [("a", "success", 1, None, None), ("b", "Success", 3, 3, None)]
    log_rows = [
        dict(
            zip(("source", "status", "records", "duration_s", "ran_at"), run),
            dag_id="job",
        )
        for run in runs
    ]
    assert ask("run_log_summary", run_log=log_rows) == [
        ("job", "a", 4, 3, 6, 1.5, timestamp_at(2), "failed"),
        ("job", "b", 1, 0, 0, None, None, "Success"),
    ]
