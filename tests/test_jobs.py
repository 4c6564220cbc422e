"""Tests for job outputs, run logging and idempotent retries after a crash."""

import json
from datetime import date

import pytest

from maisonry.market import COVERED_DEPARTMENTS
from maisonry.plans import bootstrap, places, prices, rates, upserts
from maisonry.plans.run_log import append_run_log
from maisonry.schemas import (
    COMMUNES,
    FORECASTS,
    MUTATION_FILES,
    PLACE_PAYLOADS,
    PORTAL_PAGES,
    PRICES,
    RATE_PAGES,
    RATES,
    RUN_LOG,
    STORED_TABLES,
    YIELD_PAYLOADS,
    YIELDS,
)
from maisonry.sources.rate_pages import FallbackRate
from tests import by_hand
from tests.support import (
    SimulatedCrash,
    CrashingStore,
    assert_same_rows,
    timestamp_at,
    make_df,
    parametrize_sample_queries,
    make_rate_page,
    collect_dicts,
    make_register_df,
    run_statement,
    make_sale_file,
    read_stored_records,
    collect_tuples,
    last_written_partitions,
    make_yield_payload,
)

METRIC_COLUMNS = ("prix_m2_moyen", "prix_m2_median", "nb_transactions")


@pytest.fixture(scope="module")
def files(sample):
    return by_hand.parse_files(read_stored_records(sample, MUTATION_FILES))


def reference_merged_prices(sample, files) -> list[dict]:
    """Return the expected price rows after upserting the files sequentially."""
    stored_rows = run_statement("compact_prices", sample).to_pylist()
    rows_by_key = {tuple(row[name] for name in PRICES.key): row for row in stored_rows}
    for row in by_hand.compute_file_prices(files):
        key = (row["code_insee"], row["annee"], None, row["type_bien"])
        rows_by_key[key] = (
            rows_by_key.get(key, {"trimestre": None, "source": "DVF"}) | row
        )
    rows = [
        {name: row[name] for name in (*PRICES.key, *METRIC_COLUMNS, "source")}
        for row in rows_by_key.values()
    ]
    return [
        row | {"prix_m2_moyen": row["prix_m2_moyen"] and float(row["prix_m2_moyen"])}
        for row in rows
    ]


def make_price(id, code, **overrides):
    return {
        "id": id,
        "code_insee": code,
        "annee": 2025,
        "type_bien": "maison",
        **overrides,
    }


@parametrize_sample_queries("load_prices")
def test_load_prices_matches_sequential_upserts(result, sample, files):
    assert_same_rows(collect_dicts(result), reference_merged_prices(sample, files))


@parametrize_sample_queries("refresh_prices")
def test_refresh_prices_matches_reference_implementation(result, sample, files):
    year_by_page = {
        row["page_id"]: row["annee"]
        for row in run_statement("target_year", sample).to_pylist()
    }
    pages = by_hand.deduplicate_pages(read_stored_records(sample, PORTAL_PAGES))
    year = [
        year_by_page[page["page_id"]] for page in pages if page["kind"] == "catalog"
    ][-1]
    links = run_statement("listing_codes", sample).to_pylist()
    listed_keys = {(link["annee"], link["departement"], link["code"]) for link in links}
    selected_files = [
        file
        for file in files
        if file["annee"] == year
        and (year, file["departement"], file["code"]) in listed_keys
    ]

    communes = {
        row["code_insee"]: row
        for row in run_statement("load_places", sample).to_pylist()
    }
    for line in (
        line
        for file in selected_files
        if file["departement"] in COVERED_DEPARTMENTS
        for line in file["lines"]
    ):
        code, name, department, *_ = ((text or "").strip() for text in line.values())
        communes.setdefault(code, {"nom": name or code, "departement": department})

    matched_rows = [
        row
        for row in reference_merged_prices(sample, selected_files)
        if row["code_insee"] in communes
    ]
    yearly_rows = [row for row in matched_rows if row["trimestre"] is None]
    expected = [
        {
            name: row[name]
            for name in ("code_insee", "type_bien", "annee", *METRIC_COLUMNS)
        }
        | {
            name: communes[row["code_insee"]].get(name)
            for name in list(COMMUNES.columns)[1:7]
        }
        for row in by_hand.keep_last_per_key(
            sorted(yearly_rows, key=lambda row: row["annee"]),
            ("code_insee", "type_bien"),
        )
    ]
    assert_same_rows(collect_dicts(result), expected)


@parametrize_sample_queries("load_rates", "stream_rates")
def test_rate_loads_match_sequential_upserts(result, sample):
    rate_rows = read_stored_records(sample, RATES) + by_hand.extract_rate_rows(
        read_stored_records(sample, RATE_PAGES)
    )
    assert_same_rows(
        collect_dicts(result), by_hand.keep_last_per_key(rate_rows, RATES.key)
    )


@parametrize_sample_queries("refresh_rates", "refresh_incremental")
def test_full_and_incremental_refresh_return_merged_history_and_new_forecasts(
    result, sample, sample_runs
):
    actual = collect_dicts(result)
    for query_name in sample_runs.keys() & {"refresh_rates", "refresh_incremental"}:
        assert_same_rows(actual, collect_dicts(sample_runs[query_name].result()))

    def get_values_by_key(row_type, column):
        return {
            (r["date_obs"], r["duree_ans"], r["origin"]): r[column]
            for r in actual
            if r["type"] == row_type
        }

    rate_rows = read_stored_records(sample, RATES) + by_hand.extract_rate_rows(
        read_stored_records(sample, RATE_PAGES)
    )
    assert get_values_by_key("historique", "taux_moyen") == {
        tuple(r[name] for name in RATES.key): r["taux_moyen"] for r in rate_rows
    }
    stored_run_dates = {
        tuple(row[name] for name in FORECASTS.key): row["run_date"]
        for row in read_stored_records(sample, FORECASTS)
    }
    new_keys = [
        (date(2026, month, 1), term, "piecewise_linear")
        for month in range(1, 7)
        for term in (10, 15, 20, 25)
    ]
    assert get_values_by_key(
        "prediction", "run_date"
    ) == stored_run_dates | dict.fromkeys(new_keys, date(2026, 1, 1))

    bond_yields = run_statement("load_yields", sample).to_pylist()
    for month, oat in {(row["date_obs"].replace(day=1), row["oat"]) for row in actual}:
        values = [
            float(row["valeur"])
            for row in bond_yields
            if row["date_obs"].replace(day=1) == month
        ]
        assert oat == (pytest.approx(sum(values) / len(values)) if values else None)


@parametrize_sample_queries("first_load")
def test_first_load_logs_submitted_row_count_per_stage(result, sample, files):
    log_rows = collect_tuples(result)
    assert [row[:3] for row in log_rows] == [
        (
            "dvf",
            "success",
            len(
                by_hand.compute_file_prices(
                    [file for file in files if file["annee"] == 2025]
                )
            ),
        ),
        ("oat", "success", len(run_statement("monthly_yields", sample))),
        ("prediction", "success", 24),
        (
            "taux",
            "success",
            len(by_hand.extract_rate_rows(read_stored_records(sample, RATE_PAGES))),
        ),
    ]
    assert all(0 <= row[3] < 600 for row in log_rows)


def test_seed_tables_creates_all_tables_and_preserves_existing_rows(spark, store):
    for values in ([1], [2, 2]):
        seed_df = make_df(
            spark,
            YIELDS,
            [
                {"date_obs": date(2025, n, 1), "valeur": v}
                for n, v in enumerate(values, 1)
            ],
        )
        bootstrap.seed_tables(store, {YIELDS.name: seed_df})
    assert collect_tuples(store.read(YIELDS), "date_obs", "valeur") == [
        (date(2025, 1, 1), 1),
        (date(2025, 2, 1), 2),
    ]
    assert all(
        store.exists(table) and dict(store.read(table).dtypes) == table.columns
        for table in STORED_TABLES
    )


def test_load_places_patches_existing_communes_and_records_rejected_rows(spark, store):
    existing_commune = {
        "code_insee": "1",
        "nom": "Old",
        "population": 5,
        "latitude": 9,
        "revenu_annee_ref": 2020,
    }
    store.replace(COMMUNES, make_df(spark, COMMUNES, [existing_commune]))
    first_payload = [
        {"code": "2", "nom": "A", "population": 7},
        {"code": "2", "nom": "B"},
        {"code": "3"},
    ]
    second_payload = [
        {"code": "1", "nom": "New", "centre": {"coordinates": [4.5]}},
        {"code": "2", "nom": "C"},
    ]
    payloads_df = make_df(
        spark,
        PLACE_PAYLOADS,
        [
            (9, "1", timestamp_at(0), json.dumps(first_payload)),
            (1, "02", timestamp_at(1), json.dumps(second_payload)),
        ],
    )
    for _ in range(2):
        places.load_places(store, payloads_df)
        assert collect_tuples(
            store.read(COMMUNES).drop("region", "revenu_median_annuel")
        ) == [
            ("1", "New", None, 5, 9, 4.5, None, 2020, timestamp_at(1)),
            ("2", "C", "01", 7, None, None, None, None, timestamp_at(1)),
        ]
        assert collect_tuples(
            store.read(places.REJECTED_PLACES), "code_insee", "verdict"
        ) == [("3", "null_value")]


def test_seed_tables_deduplicates_by_key(spark, store):
    seed_df = make_df(
        spark,
        YIELDS,
        [{"date_obs": date(2025, 1, 1), "valeur": value} for value in (2, 1, 1)],
    )
    bootstrap.seed_tables(store, {YIELDS.name: seed_df})
    assert collect_tuples(store.read(YIELDS), "valeur") == [(1,)]


def test_overflowing_population_is_rejected_as_out_of_range(spark, store):
    populations = ["2147483647", "2147483648", "1" + "0" * 39, "1e40", "-1e999", "1e3"]
    entries = ",".join(
        f'{{"code":"{n}","nom":"A","population":{population}}}'
        for n, population in enumerate(populations)
    )
    validated_df = places.validate_places(
        store,
        make_df(spark, PLACE_PAYLOADS, [(1, "01", timestamp_at(0), f"[{entries}]")]),
    )
    assert [row[1] for row in collect_tuples(validated_df, "entry_no", "verdict")] == [
        "valid",
        *["out_of_range"] * 4,
        "valid",
    ]
    assert collect_tuples(store.read(places.VALID_PLACES), "population") == [
        (1000,),
        (2**31 - 1,),
    ]


def test_run_log_splits_counts_above_int_max_across_entries(spark, store):
    counts_df = make_df(
        spark,
        "source string, records long",
        [("huge", 2**32), ("full", 2**31 - 1), ("none", 0)],
    )
    append_run_log(store, "job", "dvf", counts_df, started=0)
    log_rows = collect_tuples(store.read(RUN_LOG), "source", "records", "id")
    assert [row[:2] for row in log_rows] == [
        ("full", 2**31 - 1),
        ("huge", 2),
        *[("huge", 2**31 - 1)] * 2,
        ("none", 0),
    ]
    assert len({row[2] for row in log_rows}) == 5


def test_price_is_quarantined_when_commune_cannot_be_registered(spark, store, caplog):
    store.replace(PRICES, make_df(spark, PRICES, [make_price(1, "orphan")]))
    for unit_price in (1000, 2000):
        files = [
            make_sale_file(1, 0, 3000),
            make_sale_file(2, 0, unit_price, code="01002 too long"),
        ]
        prices.load_prices(store, make_df(spark, MUTATION_FILES, files))
        assert collect_tuples(store.read(PRICES), "code_insee") == [
            ("01001",),
            ("orphan",),
        ]
        assert collect_tuples(store.read(prices.ORPHAN_PRICES), "prix_m2_median") == [
            (unit_price,)
        ]
    assert "1 prices belong to communes that could not be registered" in caplog.text


def test_reload_writes_only_target_partition_once_all_years_are_compacted(spark, store):
    def reload_and_get_written_partitions():
        prices.reload_departments(
            store, make_register_df(spark, 3 * [{}]), 2025, ["01"]
        )
        assert collect_tuples(store.read(PRICES), "annee", "code_insee") == [
            (2020, "a"),
            (2025, "01001"),
            (2025, "b"),
        ]
        return last_written_partitions(store, PRICES)

    duplicated_df = make_df(
        spark,
        PRICES,
        [
            make_price(1, "a", annee=2020),
            make_price(2, "a", annee=2020),
            make_price(3, "b"),
        ],
    )
    store.replace(PRICES, duplicated_df)
    assert [
        reload_and_get_written_partitions(),
        reload_and_get_written_partitions(),
    ] == [[2020, 2025], [2025]]
    store.append(PRICES, duplicated_df)
    assert reload_and_get_written_partitions() == [2020, 2025]


def test_register_communes_uses_first_line_and_skips_invalid_values(spark, store):
    commune_rows = [
        (" 7 ", " ", None),
        ("7", "Later", "01"),
        ("8", "x" * 201, "01"),
        ("8", "Short", "01"),
        ("", "None", "01"),
    ]
    lines_df = make_register_df(
        spark,
        [
            dict(zip(("code_commune", "nom_commune", "code_departement"), line))
            for line in commune_rows
        ],
    )
    for _ in range(2):
        places.register_communes(store, lines_df)
        timestamped_df = store.read(COMMUNES).filter("updated_at IS NOT NULL")
        assert collect_tuples(timestamped_df, "code_insee", "nom", "departement") == [
            ("7", "7", "")
        ]


def test_upsert_prices_merges_or_appends_yearly_rows_by_null_key_mode(spark):
    stored_df = make_df(
        spark,
        PRICES,
        [
            make_price(1, "a", source="old", loaded_at=timestamp_at(0)),
            make_price(2, "a", source="undated"),
        ],
    )
    batch_df = make_df(spark, PRICES, [make_price(None, "a", nb_transactions=3)]).drop(
        "source"
    )
    columns = ("source", "nb_transactions", "loaded_at")
    assert collect_tuples(
        upserts.upsert_prices(stored_df, batch_df, timestamp_at(5)), "id", *columns
    ) == [(1, "old", 3, timestamp_at(5))]
    assert collect_tuples(
        upserts.upsert_prices(
            stored_df, batch_df, timestamp_at(5), null_keys="distinct"
        ),
        *columns,
    ) == [
        ("DVF", 3, timestamp_at(5)),
        ("old", None, timestamp_at(0)),
        ("undated", None, None),
    ]


def test_reload_warns_on_uncovered_department_registers_communes_and_logs_run(
    spark, store, caplog
):
    lines_df = make_register_df(
        spark,
        3 * [{}, {"code_commune": "57001", "code_departement": "57"}, {"annee": 2024}],
    )
    for _ in range(2):
        prices.reload_departments(store, lines_df, 2025, ["1", "57"])
    assert "department 57 is not covered" in caplog.text
    assert collect_tuples(
        store.read(PRICES), "code_insee", "annee", *METRIC_COLUMNS
    ) == [("01001", 2025, 2000, 2000, 3)]
    assert collect_tuples(store.read(COMMUNES), "code_insee") == [("01001",)]
    assert collect_tuples(
        store.read(RUN_LOG), "source", "type", "status", "records"
    ) == 2 * [("DVF 2025", "dvf", "success", 1)]


def test_rebuild_overwrites_stored_prices_and_logs_each_year(spark, store):
    store.replace(PRICES, make_df(spark, PRICES, [make_price(1, "gone")]))
    prices.rebuild_prices(store, make_register_df(spark, 3 * [{}, {"annee": 2024}]))
    rebuilt_rows = collect_tuples(store.read(PRICES), "code_insee", "annee", "source")
    assert rebuilt_rows == [("01001", 2024, "DVF"), ("01001", 2025, "DVF")]
    assert collect_tuples(store.read(RUN_LOG), "source", "records") == [
        ("DVF 2024", 1),
        ("DVF 2025", 1),
    ]


def test_named_rebuild_resumes_with_missing_years(spark, store):
    def make_lines(sale_price):
        return make_register_df(
            spark,
            [
                {"annee": year, "valeur_fonciere": sale_price}
                for year in 3 * (2024, 2025)
            ],
        )

    def read_medians():
        return collect_tuples(store.read(PRICES), "annee", "prix_m2_median")

    # Use a different price for each attempt to identify which attempt wrote each year.
    for run_name, sale_price in (("abandoned", "900000"), ("spring", "100000")):
        with pytest.raises(SimulatedCrash):
            prices.rebuild_prices(
                CrashingStore(store, writes=1), make_lines(sale_price), run_name
            )
    assert read_medians() == []
    with pytest.raises(SimulatedCrash):
        prices.rebuild_prices(
            CrashingStore(store, writes=2), make_lines("200000"), "spring"
        )
    assert not store.exists(RUN_LOG)

    for _ in range(2):
        prices.rebuild_prices(store, make_lines("300000"), "spring")
        assert (
            read_medians() == [(2024, 1000), (2025, 2000)]
            and store.version(PRICES) == 1
        )
        assert collect_tuples(store.read(RUN_LOG), "source", "records") == [
            ("DVF 2024", 1),
            ("DVF 2025", 1),
        ]


def test_rejected_sales_preserve_raw_values(spark, store):
    prices.quarantine_sales(
        store, make_register_df(spark, [{}, {"valeur_fonciere": " 12 € "}])
    )
    rejected_df = store.read(prices.REJECTED_SALES)
    assert collect_tuples(rejected_df, "line_id", "valeur_fonciere", "outcome") == [
        (2, " 12 € ", "unreadable")
    ]


def test_interrupted_cleanup_jobs_do_not_lose_or_orphan_prices(spark, store):
    communes = [
        {"code_insee": "kept", "nom": "A"},
        {"code_insee": "doomed", "nom": "B", "departement": "57"},
    ]
    store.replace(COMMUNES, make_df(spark, COMMUNES, communes))
    store.replace(
        PRICES,
        make_df(
            spark,
            PRICES,
            [make_price(1, "kept"), make_price(2, "doomed"), make_price(3, "57999")],
        ),
    )
    for job, ids_after_crash in (
        (places.delete_communes, [(1,), (3,)]),
        (prices.quarantine_orphans, [(1,), (3,)]),
    ):
        with pytest.raises(SimulatedCrash):
            job(CrashingStore(store, writes=1))
        assert collect_tuples(store.read(PRICES), "id") == ids_after_crash
        job(store)
    assert collect_tuples(store.read(COMMUNES), "code_insee") == [("kept",)]
    assert collect_tuples(store.read(PRICES), "id") == [(1,)]
    assert collect_tuples(store.read(prices.ORPHAN_PRICES), "id") == [(3,)]


def test_refresh_prices_recovers_from_crash_after_each_stage(spark, store):
    listing = '<a href="01001.csv">01001.csv</a>'
    catalog_pages = [
        (
            n,
            "catalog",
            None,
            None,
            timestamp_at(-n),
            json.dumps({"last_modified": f"202{n}"}),
        )
        for n in (5, 6)
    ]
    other_year_file = make_sale_file(2, 1, 3000)
    unlisted_file = make_sale_file(3, 1, 4000, 2024, "01002")
    inputs = (
        make_df(
            spark,
            PORTAL_PAGES,
            [(1, "index", 2024, "1", timestamp_at(0), listing), *catalog_pages],
        ),
        make_df(
            spark,
            PLACE_PAYLOADS,
            [(1, "01", timestamp_at(0), '[{"code": "01009", "nom": "Iota"}]')],
        ),
        make_df(
            spark,
            MUTATION_FILES,
            [make_sale_file(1, 0, 1000, 2024), other_year_file, unlisted_file],
        ),
    )
    for writes in (2, 3, 4):
        with pytest.raises(SimulatedCrash):
            prices.refresh_prices(CrashingStore(store, writes), *inputs)
        assert not store.exists(RUN_LOG)
    assert prices.refresh_prices(store, *inputs) == 2024
    assert collect_tuples(
        store.read(PRICES), "code_insee", "annee", "prix_m2_median"
    ) == [("01001", 2024, 1000)]
    assert collect_tuples(store.read(COMMUNES), "code_insee") == [
        ("01001",),
        ("01009",),
    ]
    assert collect_tuples(store.read(RUN_LOG), "source", "records") == [("DVF 2024", 1)]


def test_load_rates_overwrites_with_nulls_and_uses_fallback_for_failed_page(
    spark, store
):
    stored_rate = {
        "date_obs": date(2025, 1, 1),
        "duree_ans": 20,
        "source": "bank",
        "taux_moyen": 1,
        "taux_usure": 5,
    }
    store.replace(
        RATES, make_df(spark, RATES, [stored_rate | {"scraped_at": timestamp_at(500)}])
    )
    pages_df = make_df(
        spark,
        RATE_PAGES,
        [
            make_rate_page(2, 1, "3,10"),
            make_rate_page(1, 2, "3,20"),
            (3, "bank", timestamp_at(3), None),
        ]
        * 2,
    )
    rates.load_rates(store, pages_df, fallback=[FallbackRate(15, 2.5, None, None, 6)])
    assert collect_tuples(
        store.read(RATES),
        "source",
        "duree_ans",
        "taux_moyen",
        "taux_usure",
        "scraped_at",
    ) == [
        ("bank", 20, 3.2, None, timestamp_at(2)),
        ("bank_manual", 15, 2.5, 6, timestamp_at(3)),
    ]
    assert collect_tuples(store.read(RUN_LOG), "source", "records") == [
        ("bank", 2),
        ("bank_manual", 1),
    ]


def test_forecast_rates_caps_horizon_warns_on_short_history_and_preserves_other_rows(
    spark, store, caplog
):
    monthly_rates = [
        {
            "date_obs": date(2025, n, 1),
            "duree_ans": 20,
            "taux_moyen": 3,
            "source": "bank",
        }
        for n in range(1, 13)
    ]
    store.replace(
        RATES,
        make_df(
            spark,
            RATES,
            monthly_rates + [row | {"duree_ans": 15} for row in monthly_rates[1:]],
        ),
    )
    existing_forecasts = [
        (date(2025, 12, 1), 20, 9, 9, 9, "piecewise_linear", date(2025, 6, 1)),
        (date(2026, 1, 1), 20, 9, 9, 9, "piecewise_linear", date(2025, 6, 1)),
        (date(2026, 1, 1), 20, 9, 9, 9, "other", date(2025, 6, 1)),
    ]
    store.replace(FORECASTS, make_df(spark, FORECASTS, existing_forecasts))

    with pytest.raises(ValueError, match="horizon"):
        rates.forecast_rates(store, horizon=0)
    rates.forecast_rates(store, date(2026, 1, 1), terms=(15, 20), horizon=9)
    assert "no forecast for 15-year loans" in caplog.text
    assert collect_tuples(
        store.read(FORECASTS), "modele", "date_prediction", "taux_predit"
    ) == [
        ("other", date(2026, 1, 1), 9),
        ("piecewise_linear", date(2025, 12, 1), 9),
        *(("piecewise_linear", date(2026, n, 1), 3) for n in range(1, 7)),
    ]
    assert collect_tuples(store.read(RUN_LOG), "type", "records") == [("prediction", 6)]


def test_refresh_rates_skips_forecast_after_failed_load(spark, store):
    pages_df = make_df(spark, RATE_PAGES, [make_rate_page(1, 0, "3,10")])
    inputs = pages_df, make_df(spark, YIELD_PAYLOADS, [make_yield_payload(1, 0, "2")])
    with pytest.raises(SimulatedCrash):
        rates.refresh_rates(CrashingStore(store, writes=3), *inputs)
    assert not store.exists(FORECASTS)
    rates.refresh_rates(store, *inputs)
    assert collect_tuples(store.read(RATES), "taux_moyen") + collect_tuples(
        store.read(YIELDS), "valeur"
    ) == [(3.1,), (2,)]


def test_first_load_with_empty_inputs_logs_zero_records_per_stage(spark, store):
    empty_dfs = (
        make_df(spark, table, [])
        for table in (PLACE_PAYLOADS, MUTATION_FILES, YIELD_PAYLOADS, RATE_PAGES)
    )
    bootstrap.first_load(store, {}, *empty_dfs)
    assert collect_tuples(store.read(RUN_LOG), "type", "records") == [
        ("dvf", 0),
        ("oat", 0),
        ("prediction", 0),
        ("taux", 0),
    ]
