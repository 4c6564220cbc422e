"""Tests for the trend model and the forecasts built on it."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from maisonry.catalog import QUERIES
from maisonry.operators.trend import (
    _fit_batch,
    fit_trends,
    forecast_intervals,
    replay_trends,
)
from maisonry.plans import rates as jobs
from maisonry.rates import forecasts
from maisonry.schemas import FORECASTS, RATES, YIELDS
from tests.support import (
    make_df,
    parametrize_sample_queries,
    collect_dicts,
    run_statement,
    collect_tuples,
)


def month(offset: int) -> date:
    return date(2015 + offset // 12, offset % 12 + 1, 1)


def elapsed_years(month_offsets) -> np.ndarray:
    return np.array(
        [(month(offset) - month(0)).days / 365.25 for offset in month_offsets]
    )


def fit(spark, series: dict, regressor=None):
    rows = [
        (name, month(n), float(y), None if regressor is None else regressor[n])
        for name, values in series.items()
        for n, y in enumerate(values)
        if not np.isnan(y)
    ]
    return fit_trends(
        make_df(spark, "name string, ds date, y double, x double", rows), ["name"], "x"
    )


def make_rates_df(spark, values, source="bank"):
    series_key = {"source": source, "duree_ans": 20}
    rows = [
        series_key | {"date_obs": month(n), "taux_moyen": round(y, 3)}
        for n, y in enumerate(values)
    ]
    return make_df(spark, RATES, rows)


def assert_valid_forecasts(rows: list[tuple]) -> None:
    """Assert that ``(*key, month, point, lower, upper)`` rows hold six collinear, in-bounds points per series."""
    series = defaultdict(list)
    for *key, day, point, lower, upper in rows:
        assert np.isfinite([lower, upper]).all() and lower <= point <= upper
        series[tuple(key)].append((day.toordinal(), point))
    for points in series.values():
        days, values = np.array(points).T
        assert len(days) == 6
        assert np.ptp(np.diff(values) / np.diff(days)) < 1e-9


def test_extrapolates_linear_trends_across_gaps_and_skips_short_series(spark):
    trend = 4 - 0.3 * elapsed_years(range(46))
    with_gaps = np.where(np.arange(40) % 3 == 0, trend[:40], np.nan)
    series = {
        "falling": trend[:40],
        "gappy": with_gaps,
        "brief": trend[:12],
        "too short": trend[:11],
    }
    series |= {"flat": [2500] * 12, "zero": [0] * 12}
    points = defaultdict(list)
    for name, _, point in collect_tuples(
        forecast_intervals(fit(spark, series)), "name", "horizon", "point"
    ):
        points[name].append(point)
    expected = {
        "falling": trend[40:],
        "gappy": trend[40:],
        "brief": trend[12:18],
        "flat": [2500] * 6,
        "zero": [0] * 6,
    }
    assert points == {
        name: pytest.approx(list(values), abs=1e-3) for name, values in expected.items()
    }


def test_equal_monthly_increments_are_not_treated_as_changepoints(spark):
    series = {
        f"{start:02d}": [np.nan] * start + [1 + n / 4 for n in range(12)]
        for start in range(12)
    }
    for horizon, point in collect_tuples(
        forecast_intervals(fit(spark, series)), "horizon", "point"
    ):
        assert point == pytest.approx(1 + (11 + horizon) / 4, abs=0.02)


def test_regressor_effect_is_estimated_and_held_at_last_value(spark):
    bond_yields = np.random.default_rng(1).normal(1, 0.5, 60)
    bond_yields[:3] = bond_yields[3]
    values = 1 + 0.1 * elapsed_years(range(60)) + 0.8 * bond_yields
    regressor = [None] * 3 + bond_yields[3:].tolist()
    (model,) = collect_dicts(fit(spark, {"a": values}, regressor))
    assert model["uses_regressor"]
    assert (model["level"], model["slope"] * 365.25) == pytest.approx(
        (values[-1], 0.1), abs=1e-4
    )
    assert model["wander"] * model["span_days"] == pytest.approx(
        np.sum(np.diff(0.8 * bond_yields) ** 2), rel=1e-3
    )


def test_batch_size_does_not_affect_solver_call_count_or_fits(monkeypatch):
    calls = []
    original_solve = np.linalg.solve
    rng = np.random.default_rng(1)
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    series = [
        (30 * np.arange(n), 3 + rng.normal(size=n).cumsum() / 9, rng.normal(size=n))
        for n in (40, 12, 25)
    ]
    small_batch = _fit_batch(*zip(*series), 10, 0.05, 500)
    small_batch_calls = len(calls)
    large_batch = _fit_batch(*zip(*series * 50), 10, 0.05, 500)
    assert len(calls) - small_batch_calls == small_batch_calls
    assert small_batch["span_days"].tolist() == [1170, 330, 720]
    for name in ("level", "slope", "noise", "level_variance"):
        assert large_batch[name].tolist() == pytest.approx(
            small_batch[name].tolist() * 50, rel=1e-12
        )


def test_replay_fits_each_expanding_window_once_and_uses_regressor_when_available(
    spark,
):
    rows = [
        (key, month(2 * n), 3 + n % 3 / 8, n / 2 if n >= 12 else None)
        for key in ("a", None)
        for n in range(15)
    ]
    series_df = make_df(
        spark,
        "key string, ds date, y double, x double",
        [*rows, ("short", month(0), 1.0, 1.0)],
    )
    fitted_df = replay_trends(series_df, ["key"], "x", min_regressor_months=2).fillna(
        "none"
    )
    expected = [
        (key, n, month(2 * n - 2), n >= 14)
        for key in ("a", "none")
        for n in range(12, 16)
    ]
    assert (
        collect_tuples(fitted_df, "key", "n_months", "origin", "uses_regressor")
        == expected
    )


def test_fit_matches_posterior_mode_from_proximal_gradient_descent(spark):
    time = elapsed_years(range(50)) / elapsed_years([49])
    y = (
        2
        + time
        - 3 * np.maximum(time - 0.5, 0)
        + np.random.default_rng(2).normal(0, 0.03, 50)
    )
    knots = time[np.round(np.linspace(0, 39, 11)).astype(int)[1:]]
    design = np.column_stack([np.ones(50), time, np.maximum(time[:, None] - knots, 0)])
    target = y / y.max()

    weights = prev_weights = np.zeros(12)
    variance = 1.0
    step = 1 / (np.linalg.norm(design, 2) ** 2 + 1)
    for _ in range(40_000):
        prev_weights, weights = weights, weights + 0.99 * (weights - prev_weights)
        residual = target - design @ weights
        weights += step * (
            design.T @ residual - variance * np.r_[weights[:2] / 25, np.zeros(10)]
        )
        weights[2:] -= np.clip(
            weights[2:], -step * variance / 0.05, step * variance / 0.05
        )
        variance = (np.sqrt(50**2 + 16 * residual @ residual) - 50) / 8

    (model,) = collect_dicts(fit(spark, {"a": y}))
    assert model["level"] == pytest.approx(design[-1] @ weights * y.max(), abs=1e-4)
    assert model["noise"] == pytest.approx(np.sqrt(variance) * y.max(), rel=1e-3)
    assert np.array(model["slope_changes"]) * model[
        "span_days"
    ] / y.max() == pytest.approx(weights[2:], abs=1e-3)


def test_interval_coverage_is_about_80_percent_and_series_are_fitted_independently(
    spark,
):
    actuals = (
        3
        + 0.2 * elapsed_years(range(66))
        + np.random.default_rng(3).normal(0, 0.1, (300, 66))
    )
    series = {f"{n:03d}": values[:60] for n, values in enumerate(actuals)}
    intervals = collect_tuples(
        forecast_intervals(fit(spark, series)), "name", "horizon", "lower", "upper"
    )
    covered = [
        lower <= actuals[int(name), 59 + horizon] <= upper
        for name, horizon, lower, upper in intervals
    ]
    assert 0.74 < np.mean(covered) < 0.86
    single_series_df = forecast_intervals(fit(spark, {"000": series["000"]}))
    assert (
        collect_tuples(single_series_df, "name", "horizon", "lower", "upper")
        == intervals[:6]
    )


@parametrize_sample_queries("forecast_source_rates")
def test_publisher_forecasts_cover_future_rows_of_forecast_frame(result, sample):
    future_rows = [
        row
        for row in run_statement("forecast_frame", sample).to_pylist()
        if row["is_future"]
    ]
    assert collect_tuples(
        result, "source", "duree_ans", "date_prediction", "uses_oat"
    ) == sorted(
        (row["source"], row["duree_ans"], row["ds"], row["oat"] is not None)
        for row in future_rows
    )
    assert_valid_forecasts(
        collect_tuples(result.drop_columns(["n_months", "uses_oat"]))
    )


@parametrize_sample_queries("forecast_department_prices")
def test_department_forecasts_cover_all_series_with_at_least_twelve_months(
    result, sample
):
    months_by_key = defaultdict(set)
    for sale in run_statement("valid_sales", sample).to_pylist():
        months_by_key[sale["departement"], sale["type_bien"]] |= {sale["mois"]} - {None}
    rows = collect_tuples(result)
    assert {row[:2]: row[3] for row in rows} == {
        key: len(months) for key, months in months_by_key.items() if len(months) >= 12
    }
    assert_valid_forecasts([row[:3] + row[4:] for row in rows])


@parametrize_sample_queries("forecast_backtest")
def test_backtest_mae_is_at_most_three_times_naive_baseline(result):
    scored = collect_tuples(result)
    actual, baseline, point, lower, upper = np.array([row[4:] for row in scored]).T
    assert len(actual) >= 500
    assert ((lower <= point) & (point <= upper)).all()
    assert np.abs(point - actual).mean() <= 3 * np.abs(baseline - actual).mean()


def test_backtest_interval_coverage_is_about_80_percent(spark, data_dir):
    scored = collect_tuples(
        QUERIES["forecast_backtest"](spark, str(data_dir / "sf0.1")),
        "taux_lower",
        "actual",
        "taux_upper",
    )
    assert (
        0.7
        <= np.mean([lower <= actual <= upper for lower, actual, upper in scored])
        <= 0.9
    )


def test_backtest_has_no_lookahead_bias(spark):
    def run_backtest(future_value):
        bond_yields = [
            {"date_obs": month(n), "valeur": n % 5 if n < 14 else future_value}
            for n in range(20)
        ]
        rates_df = make_rates_df(
            spark, [1 + n % 3 / 10 for n in range(14)] + [future_value] * 6
        )
        rates_df = rates_df.filter(F.col("date_obs") != month(15))
        return forecasts.forecast_backtest(
            rates_df, make_df(spark, YIELDS, bond_yields)
        )

    expected = [(horizon, month(13), 9, 1.1) for horizon in (1, 3, 4, 5, 6)]
    assert (
        collect_tuples(run_backtest(9), "horizon", "origin", "actual", "baseline")
        == expected
    )
    assert collect_tuples(run_backtest(9).drop("actual")) == collect_tuples(
        run_backtest(2).drop("actual")
    )


def test_detects_trend_break_at_slope_change(spark):
    time = elapsed_years(range(51))
    piecewise_df = make_rates_df(
        spark, 1 + 0.1 * time + 0.9 * np.maximum(time - time[20], 0)
    )
    breaks_df = forecasts.rate_trend_breaks(
        piecewise_df.union(make_rates_df(spark, 1 + time / 2, "steady")),
        make_df(spark, YIELDS, []),
    )
    slopes = (pytest.approx(slope, abs=0.01) for slope in (0.1, 1.0, 0.9))
    assert collect_tuples(breaks_df) == [("bank", 20, month(20), *slopes, False)]


def test_out_of_range_market_forecast_is_quarantined_with_original_values(
    spark, store, caplog
):
    constant_df = make_rates_df(spark, [3] * 12).withColumn("duree_ans", F.lit(15))
    store.replace(
        RATES, make_rates_df(spark, 90 * elapsed_years(range(12))).union(constant_df)
    )
    assert set(
        collect_tuples(jobs.forecast_rates(store), "duree_ans", "taux_predit")
    ) == {(15, 3)}
    assert (
        "terms [20] are out of range" in caplog.text
        and store.read(FORECASTS).count() == 6
    )
    rejected = collect_tuples(store.read(jobs.REJECTED_FORECASTS), "taux_predit")
    assert [point for (point,) in rejected] == pytest.approx(
        90 * elapsed_years(range(12, 18)), abs=0.02
    )


def test_unconverged_fits_are_flagged_and_logged(spark, caplog):
    rows = [
        (name, month(n), value)
        for n in range(40)
        for name, value in (("bent", abs(n - 20.0)), ("flat", 1.0))
    ]
    series_df = make_df(spark, "name string, ds date, y double", rows)
    assert (
        collect_tuples(fit_trends(series_df, ["name"]), "settled") == [(True,), (True,)]
        and "settle" not in caplog.text
    )
    assert collect_tuples(fit_trends(series_df, ["name"], max_steps=1), "settled") == [
        (False,),
        (False,),
    ]
    assert "2 trends did not settle in 1 steps, such as bent" in caplog.text
