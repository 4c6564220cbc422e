"""Rate forecasting, backtesting and accuracy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start, calendar_months_between
from maisonry.functions.numbers import exact_mean, round_float
from maisonry.market import TERMS
from maisonry.operators.calibration import (
    calibrated_intervals,
    compared_intervals,
    latest_calibrated,
)
from maisonry.operators.frames import union_all
from maisonry.operators.trend import (
    HORIZON,
    INTERVAL_WIDTH,
    MIN_MONTHS,
    fit_trends,
    forecast_intervals,
    replay_trends,
)
from maisonry.rates.series import (
    MARKET_KEYS,
    MIN_REGRESSOR_MONTHS,
    PUBLISHER_KEYS,
    fill_regressor,
    monthly_rates,
    monthly_series,
    rates_with_yields,
)
from maisonry.session import materialize

TREND_MODEL = "piecewise_linear"
BASELINE_MODEL = "last_value"
WIDE_RATE = "decimal(18,3)"
# One quarter of forecast errors, pooled across publishers, is enough to calibrate an interval.
RECENT_MONTHS = 3

_FORECAST_COLUMNS = {
    "point": "taux_predit",
    "lower": "taux_lower",
    "upper": "taux_upper",
}
_DAYS_PER_YEAR = 365.25


def forecast_market_rates(
    rates: DataFrame,
    yields: DataFrame,
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
    calibrated: bool = False,
    lookback_months: int | None = None,
) -> DataFrame:
    """Forecast each term's mean rate across publishers, rounded to three decimals and not clamped.

    If ``calibrated``, intervals are derived from these terms' past forecast errors once at least one is available.
    Setting ``lookback_months`` also enables calibration, using only the errors from that many recent months.
    """
    if calibrated or lookback_months is not None:
        replayed = replay_forecasts(rates, yields, MARKET_KEYS, terms, horizon)
        forecasts = latest_calibrated(
            replayed, MARKET_KEYS, INTERVAL_WIDTH, lookback_months
        )
    else:
        forecasts = forecast_intervals(
            _fit_rate_trends(
                monthly_series(rates, yields, MARKET_KEYS), MARKET_KEYS, terms
            ),
            horizon,
        )
    return forecasts.select(
        "date_prediction",
        "duree_ans",
        *(
            round_float(name, 18, 3).alias(output_name)
            for name, output_name in _FORECAST_COLUMNS.items()
        ),
        F.lit(TREND_MODEL).alias("modele"),
    )


def forecast_source_rates(
    rates: DataFrame,
    yields: DataFrame,
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each publisher's rate series independently."""
    fitted = _fit_rate_trends(
        monthly_series(rates, yields, PUBLISHER_KEYS), PUBLISHER_KEYS, terms
    )
    return (
        forecast_intervals(fitted, horizon)
        .select(
            *PUBLISHER_KEYS,
            "date_prediction",
            "n_months",
            "uses_regressor",
            *_FORECAST_COLUMNS,
        )
        .withColumnsRenamed({"uses_regressor": "uses_oat", **_FORECAST_COLUMNS})
    )


def baseline_forecasts(
    rates: DataFrame, terms: Sequence[int] = TERMS, horizon: int = HORIZON
) -> DataFrame:
    """Return the naive baseline forecast: each term's latest monthly mean, repeated over the horizon."""
    latest_rates = (
        monthly_rates(rates.filter(F.col("duree_ans").isin(list(terms))), MARKET_KEYS)
        .groupBy("duree_ans")
        .agg(
            F.count("*").alias("months"),
            F.max("mois").alias("origin"),
            F.max_by("taux", "mois").alias("taux_predit"),
        )
        .filter(F.col("months") >= MIN_MONTHS)
    )
    return latest_rates.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        F.add_months("origin", "ahead").alias("date_prediction"),
        "duree_ans",
        "taux_predit",
        F.lit(BASELINE_MODEL).alias("modele"),
    )


def forecast_backtest(
    rates: DataFrame,
    yields: DataFrame,
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Hold out the last ``horizon`` months of each series and forecast them from the earlier months.

    ``actual`` is the observed rate, and ``baseline`` is the rate at ``origin``, the last training month.
    """
    series_window = Window.partitionBy(*PUBLISHER_KEYS)
    series = monthly_series(rates, yields, PUBLISHER_KEYS).filter(
        F.col("duree_ans").isin(list(terms))
    )
    series = series.withColumn(
        "known", F.col("ds") <= F.add_months(F.max("ds").over(series_window), -horizon)
    )
    holdout = (
        series.withColumn(
            "baseline",
            F.max_by("y", F.when(F.col("known"), F.col("ds"))).over(series_window),
        )
        .filter(~F.col("known"))
        .select(
            *PUBLISHER_KEYS,
            F.col("ds").alias("date_prediction"),
            F.col("y").alias("actual"),
            "baseline",
        )
    )
    return (
        forecast_intervals(
            _fit_rate_trends(series.filter("known"), PUBLISHER_KEYS, terms), horizon
        )
        .join(holdout, [*PUBLISHER_KEYS, "date_prediction"])
        .select(
            *PUBLISHER_KEYS,
            "horizon",
            "origin",
            "actual",
            "baseline",
            *_FORECAST_COLUMNS,
        )
        .withColumnsRenamed(_FORECAST_COLUMNS)
    )


def calibrate_forecasts(
    rates: DataFrame,
    yields: DataFrame,
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
    width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Return rolling-origin forecasts per publisher, with intervals calibrated on the errors known at each origin.

    An interval covers the fraction ``width`` of all publishers' past errors at that horizon, and is null until one is
    available. ``n_errors`` counts those errors. Only ``actual`` depends on data after a row's ``origin``.
    """
    return calibrated_intervals(
        replay_forecasts(rates, yields, PUBLISHER_KEYS, terms, horizon), width
    ).select(
        *(*PUBLISHER_KEYS, "origin", "horizon", "actual", "n_errors"),
        *(
            F.col(name).alias(output_name)
            for name, output_name in _FORECAST_COLUMNS.items()
        ),
    )


def interval_coverage(
    rates: DataFrame,
    yields: DataFrame,
    terms: Sequence[int] = TERMS,
    lookback_months: int = RECENT_MONTHS,
) -> DataFrame:
    """Compare prediction interval methods by year on the publishers' forecasts, using only point-in-time data."""
    return compared_intervals(
        replay_forecasts(rates, yields, PUBLISHER_KEYS, terms),
        INTERVAL_WIDTH,
        lookback_months,
    )


def replay_forecasts(
    rates: DataFrame,
    yields: DataFrame,
    keys: Sequence[str],
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return rolling-origin forecasts for each series, with the ``actual`` rate where available."""
    series = materialize(
        monthly_series(rates, yields, keys).filter(F.col("duree_ans").isin(list(terms)))
    )
    # Join each fit to the following observed months once, before exploding it into one row per horizon.
    series_window = Window.partitionBy(*keys).orderBy("ds")
    target_month = F.col("date_prediction")
    lead_columns = {
        f"{name}{n}": F.lead(name, n).over(series_window)
        for n in range(1, horizon + 1)
        for name in ("ds", "y")
    }
    observed = series.withColumns(lead_columns).select(
        *keys, F.col("ds").alias("origin"), *lead_columns
    )
    fitted = replay_trends(series, keys, "oat", MIN_REGRESSOR_MONTHS).join(
        observed, [*keys, "origin"], "left"
    )
    forecasts = forecast_intervals(fitted, horizon)
    actual = F.coalesce(
        *(
            F.when(F.col(f"ds{n}") == target_month, F.col(f"y{n}"))
            for n in range(1, horizon + 1)
        )
    )
    return forecasts.select(
        *keys,
        target_month,
        "origin",
        "horizon",
        *_FORECAST_COLUMNS,
        actual.alias("actual"),
    )


def rate_trend_breaks(
    rates: DataFrame,
    yields: DataFrame,
    terms: Sequence[int] = TERMS,
    min_change: float = 0.01,
) -> DataFrame:
    """Return the changepoints where the slope of a publisher's fitted trend changes by at least ``min_change``.

    Slopes are in percentage points per year, controlling for the bond yield. A changepoint therefore reflects a
    change in the publisher's own pricing.
    """
    fitted = _fit_rate_trends(
        monthly_series(rates, yields, PUBLISHER_KEYS), PUBLISHER_KEYS, terms
    )
    changepoints = fitted.select(
        "*", F.posexplode("slope_changes").alias("slot", "change")
    )
    later_changes = F.slice("slope_changes", F.col("slot") + 2, F.size("slope_changes"))
    slope_after = (
        F.aggregate(later_changes, F.col("slope"), lambda slope, delta: slope - delta)
        * _DAYS_PER_YEAR
    )
    slope_change = F.col("change") * _DAYS_PER_YEAR
    return changepoints.filter(F.abs(slope_change) >= min_change).select(
        *PUBLISHER_KEYS,
        F.date_from_unix_date(F.get("change_days", "slot")).alias("break_month"),
        (slope_after - slope_change).alias("slope_before"),
        slope_after.alias("slope_after"),
        slope_change.alias("slope_change"),
        F.col("uses_regressor").alias("uses_oat"),
    )


def forecast_accuracy(forecasts: DataFrame, rates: DataFrame) -> DataFrame:
    """Score stored forecasts against observed market rates, by model, term and horizon."""
    with_actuals = (
        forecasts.withColumn("mois", month_start("date_prediction"))
        .join(monthly_rates(rates, MARKET_KEYS), ["duree_ans", "mois"])
        .withColumn("horizon", calendar_months_between("date_prediction", "run_date"))
    )
    error = F.col("taux_predit") - F.col("taux")
    has_interval = F.isnotnull("taux_lower") & F.isnotnull("taux_upper")
    is_covered = F.col("taux").between(F.col("taux_lower"), F.col("taux_upper"))
    return with_actuals.groupBy("modele", "duree_ans", "horizon").agg(
        F.count("*").alias("n_forecasts"),
        exact_mean(error).cast("double").alias("bias"),
        exact_mean(F.abs(error)).cast("double").alias("mae"),
        F.sqrt(exact_mean(error * error)).alias("rmse"),
        F.avg(F.when(has_interval, is_covered.cast("int"))).alias("coverage"),
    )


def history_and_forecasts(
    rates: DataFrame, forecasts: DataFrame, yields: DataFrame
) -> DataFrame:
    """Union observed rates and forecasts, labelled by publisher or model, and join the monthly bond yield."""
    observed = rates.withColumnRenamed("source", "origin").withColumn(
        "type", F.lit("historique")
    )
    predicted = forecasts.withColumnsRenamed(
        {"date_prediction": "date_obs", "modele": "origin"}
    )
    timeline = union_all([observed, predicted.withColumn("type", F.lit("prediction"))])
    return rates_with_yields(timeline, yields).select(
        "date_obs",
        "duree_ans",
        "type",
        "origin",
        "taux_moyen",
        "oat",
        "run_date",
        *_FORECAST_COLUMNS.values(),
    )


def _fit_rate_trends(
    series: DataFrame, keys: Sequence[str], terms: Sequence[int]
) -> DataFrame:
    filtered_series = series.filter(F.col("duree_ans").isin(list(terms)))
    return fit_trends(fill_regressor(filtered_series, keys), keys, regressor="oat")
