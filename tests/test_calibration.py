"""Tests for rolling-origin forecasts and prediction intervals calibrated on the errors known at each origin."""

import math
import random
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from maisonry.cli import main
from maisonry.operators.quantiles import expanding_quantile
from maisonry.rates.forecasts import (
    calibrate_forecasts,
    forecast_source_rates,
    replay_forecasts,
)
from maisonry.rates.series import MARKET_KEYS, PUBLISHER_KEYS
from maisonry.schemas import FORECASTS, RATES, YIELDS
from maisonry.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    make_df,
    parametrize_sample_queries,
    collect_dicts,
    read_stored_records,
    collect_tuples,
)


def add_months(month: date, count: int) -> date:
    year, month_index = divmod(12 * month.year + month.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def read_tables_as_of(spark, sample, origin):
    is_known = F.col("date_obs") < add_months(origin, 1)
    return [df.filter(is_known) for df in read_tables(spark, sample, RATES, YIELDS)]


@pytest.mark.parametrize("fraction", [0.8, 0.07])
def test_expanding_quantile_matches_brute_force_sort(spark, fraction):
    rng = random.Random(1)
    rows = [
        ("packed", rng.randint(1, 9), 1 + rng.random() * 1e-9) for _ in range(9000)
    ] + [("packed", 3, 1e12)]
    rows += [
        (None, period, period * rng.random())
        for period in range(2, 9)
        for _ in range(100)
    ]
    rows += [("ties", rng.randint(4, 5), float(rng.randint(0, 1))) for _ in range(9000)]
    rows += [("one", 5, -2.0), ("one", 1, None)]
    cutoffs = [
        (key, period)
        for key in ("packed", None, "ties", "one", "absent")
        for period in range(11)
    ]
    expected = []
    for key, cutoff in cutoffs:
        if values := sorted(
            v
            for row_key, period, v in rows
            if row_key == key and period <= cutoff and v is not None
        ):
            rank = math.ceil(Fraction(str(fraction)) * len(values))
            expected.append(
                {
                    "key": key,
                    "period": cutoff,
                    "n": len(values),
                    "quantile": values[rank - 1],
                }
            )
    input_dfs = make_df(spark, "key string, period int, x double", rows), make_df(
        spark, "key string, period int", cutoffs * 2
    )
    actual_df = expanding_quantile(*input_dfs, ["key"], "period", "x", fraction)
    assert collect_tuples(actual_df) == collect_tuples(
        make_df(spark, actual_df.schema.toDDL(), expected)
    )


@parametrize_sample_queries("calibrate_forecasts")
def test_origins_start_at_twelfth_month_and_actuals_are_monthly_means(result, sample):
    series = {}
    for row in read_stored_records(sample, RATES):
        if row["duree_ans"] in (10, 15, 20, 25):
            months = series.setdefault((row["source"], row["duree_ans"]), {})
            months.setdefault(row["date_obs"].replace(day=1), []).append(
                float(row["taux_moyen"])
            )
    expected = [
        dict(
            source=source,
            duree_ans=term,
            origin=origin,
            horizon=horizon,
            actual=rates and sum(rates) / len(rates),
        )
        for (source, term), months in series.items()
        for origin in sorted(months)[11:]
        for horizon in range(1, 7)
        for rates in [months.get(add_months(origin, horizon))]
    ]
    assert_same_rows(collect_dicts(result.select(list(expected[0]))), expected)


@parametrize_sample_queries("calibrate_forecasts")
def test_bounds_use_80th_percentile_of_errors_known_at_origin(result):
    rows, margins = collect_dicts(result), {}
    errors = [
        (
            row["horizon"],
            add_months(row["origin"], row["horizon"]),
            abs(row["taux_predit"] - row["actual"]),
        )
        for row in rows
        if row["actual"] is not None
    ]
    for horizon, origin in {(row["horizon"], row["origin"]) for row in rows}:
        known_errors = sorted(
            error
            for error_horizon, month, error in errors
            if error_horizon == horizon and month <= origin
        )
        margins[horizon, origin] = len(known_errors), (
            known_errors[-(-4 * len(known_errors) // 5) - 1] if known_errors else None
        )
    for row in rows:
        (count, margin), point = (
            margins[row["horizon"], row["origin"]],
            row["taux_predit"],
        )
        bounds = (None, None) if margin is None else (point - margin, point + margin)
        assert math.isfinite(point) and (
            row["n_errors"],
            row["taux_lower"],
            row["taux_upper"],
        ) == (count, *bounds)


@parametrize_sample_queries("calibrate_forecasts")
@pytest.mark.parametrize(
    "origin",
    [date(2016, 6, 1), date(2022, 9, 1)],
    ids=["without yields", "with yields"],
)
def test_replayed_forecasts_match_point_in_time_forecasts(
    spark, result, sample, origin
):
    replayed = {
        (row["source"], row["duree_ans"], add_months(origin, row["horizon"])): row[
            "taux_predit"
        ]
        for row in collect_dicts(result)
        if row["origin"] == origin
    }
    as_of_df = forecast_source_rates(*read_tables_as_of(spark, sample, origin))
    expected = {
        row[:3]: row[3]
        for row in collect_tuples(
            as_of_df, "source", "duree_ans", "date_prediction", "taux_predit"
        )
    }
    assert len(replayed) > 30 and replayed == pytest.approx(
        {key: expected[key] for key in replayed}, abs=1e-9
    )


@parametrize_sample_queries("calibrate_forecasts")
def test_future_data_does_not_leak_into_forecasts_or_bounds(spark, result, sample):
    cutoff = date(2018, 3, 1)
    expected = [
        row
        for row in collect_dicts(result.drop_columns("actual"))
        if row["origin"] <= cutoff
    ]
    assert_same_rows(
        collect_dicts(
            calibrate_forecasts(*read_tables_as_of(spark, sample, cutoff)).drop(
                "actual"
            )
        ),
        expected,
    )


@parametrize_sample_queries("calibrate_forecasts")
def test_calibrated_interval_coverage_is_about_80_percent(result):
    scored = [
        row
        for row in collect_dicts(result)
        if row["actual"] is not None and row["n_errors"]
    ]
    assert (
        0.75
        <= sum(
            row["taux_lower"] <= row["actual"] <= row["taux_upper"] for row in scored
        )
        / len(scored)
        <= 0.85
    )


def test_forecast_job_stores_calibrated_bounds_where_errors_are_known(spark, store):
    months = [add_months(date(2024, 1, 1), n) for n in range(15)]
    quotes = [
        dict(date_obs=day, duree_ans=20, source="a", taux_moyen=3 + n % 4 / 4)
        for n, day in enumerate(months)
    ]
    store.replace(RATES, make_df(spark, RATES, quotes))
    main(["forecast-rates", "--store", store.root, "--terms", "20", "--calibrated"])

    interval_cols = ("taux_lower", "taux_predit", "taux_upper")
    stored = [
        row[1:]
        for row in collect_tuples(
            store.read(FORECASTS), "date_prediction", *interval_cols
        )
    ]
    replayed_df = calibrate_forecasts(store.read(RATES), store.read(YIELDS)).filter(
        F.col("origin") == months[-1]
    )
    calibrated = collect_tuples(
        replayed_df.filter("n_errors > 0"), "horizon", *interval_cols
    )
    assert stored[:3] == [pytest.approx(row[1:], abs=5e-4) for row in calibrated]
    assert len(stored) == 6 and all(
        lower < point < upper for lower, point, upper in stored
    )


def test_memory_flag_limits_calibration_to_recent_errors(spark, store):
    months = [add_months(date(2022, 1, 1), n) for n in range(30)]
    series_key = {"duree_ans": 20, "source": "a"}
    quotes = [
        {**series_key, "date_obs": day, "taux_moyen": 3 + (12 <= n < 18) * n % 2}
        for n, day in enumerate(months)
    ]
    store.replace(RATES, make_df(spark, RATES, quotes))
    main(
        [
            "forecast-rates",
            "--store",
            store.root,
            "--terms",
            "20",
            "--horizon",
            "1",
            "--memory",
            "4",
        ]
    )

    replayed_df = replay_forecasts(
        store.read(RATES), store.read(YIELDS), MARKET_KEYS, horizon=1
    ).dropna()
    errors = [
        abs(point - actual)
        for _, point, actual in collect_tuples(replayed_df, "origin", "point", "actual")
    ]
    ((lower, upper),) = collect_tuples(
        store.read(FORECASTS), "taux_lower", "taux_upper"
    )
    assert (upper - lower) / 2 == pytest.approx(np.quantile(errors[-4:], 0.8), abs=1e-3)
    assert upper - lower < np.quantile(errors, 0.8)


@parametrize_sample_queries("interval_coverage")
def test_all_interval_methods_are_scored_on_same_forecasts(spark, result, sample):
    rows = collect_dicts(
        replay_forecasts(
            *read_tables(spark, sample, RATES, YIELDS), PUBLISHER_KEYS
        ).dropna(subset="actual")
    )
    errors, margins, metrics = {}, {}, {}
    for row in rows:
        errors.setdefault(row["horizon"], []).append(
            (row["date_prediction"], abs(row["point"] - row["actual"]))
        )
    for horizon, origin in {(row["horizon"], row["origin"]) for row in rows}:
        known_errors, window_start = sorted(
            error for month, error in errors[horizon] if month <= origin
        ), add_months(origin, -2)
        if recent_errors := [
            error for month, error in errors[horizon] if window_start <= month <= origin
        ]:
            expanding_margin = known_errors[-(-4 * len(known_errors) // 5) - 1]
            margins[horizon, origin] = {
                "all_errors": expanding_margin,
                "recent_errors": np.quantile(recent_errors, 0.8),
            }
    for row in (row for row in rows if (row["horizon"], row["origin"]) in margins):
        point, actual = row["point"], row["actual"]
        intervals = {
            method: (point - margin, point + margin)
            for method, margin in margins[row["horizon"], row["origin"]].items()
        }
        for method, (lower, upper) in (
            intervals | {"model": (row["lower"], row["upper"])}
        ).items():
            miss_distance = max(lower - actual, actual - upper, 0)
            width = upper - lower
            metrics.setdefault((method, row["origin"].year), []).append(
                (miss_distance == 0, width, width + 10 * miss_distance)
            )
    expected = (
        (*key, len(values), *np.mean(values, axis=0).tolist())
        for key, values in metrics.items()
    )
    assert len(result) > 20
    assert_same_rows(
        collect_dicts(result), (dict(zip(result.column_names, row)) for row in expected)
    )


def test_empty_rates_produce_no_forecasts(spark):
    assert calibrate_forecasts(
        make_df(spark, RATES, []), make_df(spark, YIELDS, [])
    ).isEmpty()
