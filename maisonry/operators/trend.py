"""Piecewise-linear trend forecasts for any number of monthly series.

The model is that of Taylor and Letham, "Forecasting at Scale" (The American Statistician, 2018), without
seasonality: a linear trend with changepoints at evenly spaced observations, plus an optional regressor. A
Laplace prior shrinks most slope changes to zero. The fit is the posterior mode (MAP estimate) and the
intervals have a closed form, so results are deterministic.

A series has one row per month, with the month in ``ds`` and the value in ``y``. Its length is bounded by
the number of months, regardless of how many source rows were aggregated into it.
"""

import logging
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from maisonry.operators.frames import task_count
from maisonry.session import materialize

logger = logging.getLogger(__name__)

CHANGEPOINTS = 10
CHANGEPOINT_PRIOR_SCALE = 0.05
INTERVAL_WIDTH = 0.8
MIN_MONTHS = 12
HORIZON = 6
MAX_STEPS = 500

# Restrict changepoints to this leading fraction of the history, so the final slope is based on several months.
_CHANGEPOINT_RANGE = 0.8
# Design matrix column indices, and the standard deviations of the normal priors on the first three columns.
_INTERCEPT, _TIME, _REGRESSOR, _FIRST_CHANGE = range(4)
_NORMAL_PRIORS = (5.0, 5.0, 10.0)
_NOISE_PRIOR = 0.5
# A perfect fit would drive the noise, and with it all regularisation, to zero. The noise is therefore floored at the
# series' movement over a few days, which also stops uneven month lengths from being fitted as slope changes.
_DATING_ERROR_DAYS = 3
_MIN_NOISE = 1e-4
_TOLERANCE = 1e-9
# Number of fits held in memory at once, and number per vectorised solver step (sized to fit the CPU cache).
_FITS_PER_BATCH = 10_000
_FITS_PER_STEP = 500

_LABEL_SCHEMA = "n_months: int, origin: date, uses_regressor: boolean"
_FIT_SCHEMA = (
    "level double, slope double, noise double, wander double, span_days double, "
    "level_variance double, covariance double, slope_variance double, "
    "change_days array<int>, slope_changes array<double>, settled boolean"
)


def fit_trends(
    series_df: DataFrame,
    keys: Sequence[str],
    regressor: str | None = None,
    min_months: int = MIN_MONTHS,
    changepoints: int = CHANGEPOINTS,
    prior_scale: float = CHANGEPOINT_PRIOR_SCALE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit a trend to every series with at least ``min_months`` observations and return one row per series.

    ``origin`` is the last month, ``level`` the fitted value at that month, ``slope`` the final slope per day and
    ``noise`` the residual standard deviation. ``wander`` is the per-day variance of the regressor's contribution.
    ``change_days`` (days since the Unix epoch) and ``slope_changes`` list the changepoints. Null regressor values
    are filled with the series' first non-null value; a series with only nulls is fitted without the regressor.

    A fit that has not converged after ``max_steps`` is returned with ``settled`` false, and a warning is logged.
    """
    observation = _observation_struct(regressor)
    histories_df = series_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(observation)).alias("points"),
        F.count("*").alias("shortest"),
        F.when(F.count(observation["x"]) > 0, 0)
        .otherwise(F.count("*"))
        .alias("without_regressor"),
    )
    return _fit_histories(
        histories_df, keys, min_months, changepoints, prior_scale, max_steps
    )


def replay_trends(
    series_df: DataFrame,
    keys: Sequence[str],
    regressor: str | None = None,
    min_regressor_months: int = 1,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Return the :func:`fit_trends` result as of each month of each series, starting at month ``min_months``.

    Each fit uses only data up to its ``origin``. It includes the forward-filled regressor if that has at least
    ``min_regressor_months`` non-null values by then. Rows are shuffled once, and the expanding windows are built
    in the task that fits them.
    """
    expanding_window = (
        Window.partitionBy(*keys)
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    x = _observation_struct(regressor)["x"]
    # Fitting is far more expensive than the data size suggests, so AQE must not coalesce these partitions.
    filled_df = series_df.repartition(task_count(series_df), *keys).select(
        *(*keys, "ds", "y"),
        F.last(x, ignorenulls=True).over(expanding_window).alias("x"),
        (F.count(x).over(expanding_window) >= min_regressor_months).alias(
            "uses_regressor"
        ),
    )
    histories_df = filled_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(_observation_struct("x"))).alias("points"),
        F.lit(min_months).alias("shortest"),
        F.count_if(~F.col("uses_regressor")).alias("without_regressor"),
    )
    return _fit_histories(
        histories_df, keys, min_months, CHANGEPOINTS, CHANGEPOINT_PRIOR_SCALE, MAX_STEPS
    )


def forecast_intervals(
    fits_df: DataFrame, horizon: int = HORIZON, width: float = INTERVAL_WIDTH
) -> DataFrame:
    """Forecast ``point``, ``lower`` and ``upper`` for ``horizon`` months per fit, holding the regressor constant.

    The prediction interval accounts for residual noise, parameter uncertainty, a random walk in the regressor at its
    historical variance, and drift from future slope changes with the same frequency and size as the fitted ones.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1 month, got {horizon}")
    total_change = F.aggregate(
        "slope_changes", F.lit(0.0), lambda acc, change: acc + F.abs(change)
    )
    n_changes = F.greatest(F.size("slope_changes"), F.lit(1))
    future_df = (
        fits_df.withColumn(
            "_drift", 2 * total_change**2 / (n_changes * F.col("span_days"))
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("date_prediction", F.add_months("origin", "horizon"))
    )
    days_ahead = F.datediff("date_prediction", "origin")
    drift_variance = F.col("_drift") * days_ahead**3 / 3
    daily_variance = (
        2 * F.col("covariance") + F.col("slope_variance") * days_ahead + F.col("wander")
    )
    variance = (
        F.col("noise") ** 2
        + F.col("level_variance")
        + daily_variance * days_ahead
        + drift_variance
    )
    margin = NormalDist().inv_cdf((1 + width) / 2) * F.sqrt(variance)
    point = F.col("level") + F.col("slope") * days_ahead
    return future_df.withColumns(
        {"point": point, "lower": point - margin, "upper": point + margin}
    ).drop("_drift")


def _observation_struct(regressor: str | None) -> Column:
    x = (F.col(regressor) if regressor else F.lit(None)).cast("double")
    return F.struct(
        F.unix_date("ds").alias("day"),
        F.col("y").cast("double").alias("y"),
        x.alias("x"),
    )


def _fit_histories(
    histories_df: DataFrame,
    keys: Sequence[str],
    min_months: int,
    changepoints: int,
    prior_scale: float,
    max_steps: int,
) -> DataFrame:
    """Fit every prefix of each series' ``points``, from length ``shortest`` up to the full series.

    Prefixes of at most ``without_regressor`` months omit the regressor. Each series is sent to Python only once.
    """
    if min_months < 2:
        raise ValueError(f"a trend needs at least 2 months, got {min_months}")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labels, series in _iter_prefix_batches(batch, keys):
                fits = pa.RecordBatch.from_pandas(
                    _fit_batch(*series, changepoints, prior_scale, max_steps),
                    nthreads=1,
                )
                yield pa.record_batch(
                    labels | dict(zip(fits.schema.names, fits.columns))
                )

    eligible_df = histories_df.where(F.size("points") >= min_months)
    series_df = eligible_df.select(
        *keys, "points.day", "points.y", "points.x", "shortest", "without_regressor"
    )
    labels_df = series_df.select(
        *keys, F.lit(None).cast(f"struct<{_LABEL_SCHEMA}>").alias("label")
    ).select(*keys, "label.*")
    fits_df = series_df.mapInArrow(
        fit_partition, f"{labels_df.schema.toDDL()}, {_FIT_SCHEMA}"
    )
    convergence = Observation()
    unconverged_key = F.when(~F.col("settled"), F.concat_ws(" ", *keys))
    fits_df = materialize(
        fits_df.observe(
            convergence,
            F.count(unconverged_key).alias("series"),
            F.min(unconverged_key).alias("first"),
        )
    )
    if (metrics := convergence.get).get("series"):
        logger.warning(
            "%s trends did not settle in %s steps, such as %s",
            metrics["series"],
            max_steps,
            metrics["first"],
        )
    return fits_df


def _iter_prefix_batches(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[dict[str, pa.Array], tuple[list, ...]]]:
    """Yield the series prefixes to fit in batches of ``(labels, (days, values, regressors))``."""
    days, values, regressors = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("day", "y", "x")
    )
    lengths = batch["day"].value_lengths().to_numpy()
    origins = batch["day"].flatten().cast(pa.date32())
    rows = np.repeat(np.arange(len(batch)), lengths)
    n_months = np.arange(1, len(rows) + 1) - (lengths.cumsum() - lengths)[rows]
    uses_regressor = n_months > batch["without_regressor"].to_numpy()[rows]
    prefix_ends = np.flatnonzero(n_months >= batch["shortest"].to_numpy()[rows])
    for ends in _iter_chunks(prefix_ends, _FITS_PER_BATCH):
        labels = {key: batch[key].take(rows[ends]) for key in keys} | {
            "n_months": pa.array(n_months[ends], pa.int32()),
            "origin": origins.take(ends),
            "uses_regressor": pa.array(uses_regressor[ends]),
        }
        prefixes = list(
            zip(
                rows[ends].tolist(),
                n_months[ends].tolist(),
                uses_regressor[ends].tolist(),
            )
        )
        x = [
            regressors[row][:size] if has_regressor else np.full(size, np.nan)
            for row, size, has_regressor in prefixes
        ]
        yield labels, (
            [days[row][:size] for row, size, _ in prefixes],
            [values[row][:size] for row, size, _ in prefixes],
            x,
        )


def _iter_chunks(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[start : start + size] for start in range(0, len(items), size))


def _fit_batch(
    days: list[np.ndarray],
    values: list[np.ndarray],
    regressors: list[np.ndarray],
    changepoints: int,
    prior_scale: float,
    max_steps: int,
) -> pd.DataFrame:
    """Fit with time scaled to [0, 1] and values scaled to [-1, 1], and return results in the original units.

    Series of equal length are stacked, so every step is vectorised across series and needs no padding.
    """
    lengths = np.fromiter(map(len, days), int)
    length_order = np.argsort(lengths, kind="stable")
    split_indices = np.flatnonzero(np.diff(lengths[length_order])) + 1
    stacks = [
        _Stack(
            *(
                np.array([column[row] for row in rows])
                for column in (days, values, regressors)
            ),
            changepoints,
        )
        for rows in map(np.ndarray.tolist, np.split(length_order, split_indices))
    ]
    sufficient_stats = map(np.concatenate, zip(*(stack.sums() for stack in stacks)))
    weights, variance, converged = _posterior_mode(
        *sufficient_stats, prior_scale, max_steps
    )
    fits = list(
        map(
            _Stack.report,
            stacks,
            np.split(weights, split_indices),
            np.split(variance, split_indices),
        )
    )
    columns = {
        name: np.concatenate([fit[name] for fit in fits]) for name in fits[0]
    } | {"settled": converged}
    return pd.DataFrame(columns, index=length_order).sort_index(ignore_index=True)


class _Stack:
    """A batch of equal-length series, scaled for fitting. The first axis of every array indexes the series."""

    def __init__(
        self,
        days: np.ndarray,
        values: np.ndarray,
        regressors: np.ndarray,
        changepoints: int,
    ):
        self.change_days = _select_changepoint_days(days, changepoints)
        self.designs = _build_design_matrices(
            days, regressors, self.change_days, changepoints
        )
        self.spans = (days[:, -1] - days[:, 0]).astype(float)
        self.scales = np.abs(values).max(axis=1)
        self.scales[self.scales == 0] = 1
        self.targets = values / self.scales[:, None]

    def sums(self) -> tuple[np.ndarray, ...]:
        """Return each series' sufficient statistics and variance floor for :func:`_posterior_mode`."""
        designs, targets = self.designs, self.targets
        min_noise = np.maximum(
            _DATING_ERROR_DAYS * np.ptp(targets, axis=1) / self.spans, _MIN_NOISE
        )
        xty = (designs.mT @ targets[:, :, None])[:, :, 0]
        n_obs = np.full(*targets.shape)
        return (
            designs.mT @ designs,
            xty,
            np.vecdot(targets, targets),
            n_obs,
            min_noise**2,
        )

    def report(
        self, weights: np.ndarray, variance: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert fitted weights and noise variances to output columns in the original units."""
        designs = self.designs
        scales = self.scales
        spans = self.spans
        covariance = (
            _line_covariance(designs, self.targets, weights, variance)
            * scales[:, None, None] ** 2
        )
        daily_weights = weights * (scales / spans)[:, None]
        slope_changes = daily_weights[:, _FIRST_CHANGE:]
        regressor_variation = np.square(np.diff(designs[:, :, _REGRESSOR])).sum(axis=1)
        return {
            "level": scales * (designs[:, -1] * weights).sum(axis=1),
            "slope": daily_weights[:, _TIME] + slope_changes.sum(axis=1),
            "noise": scales * np.sqrt(variance),
            "wander": (scales * weights[:, _REGRESSOR]) ** 2
            * regressor_variation
            / spans,
            "span_days": spans,
            "level_variance": covariance[:, 0, 0],
            "covariance": covariance[:, 0, 1] / spans,
            "slope_variance": covariance[:, 1, 1] / spans**2,
            "change_days": np.fromiter(self.change_days, object),
            "slope_changes": np.fromiter(
                slope_changes[:, : self.change_days.shape[1]], object
            ),
        }


def _line_covariance(
    designs: np.ndarray, targets: np.ndarray, weights: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Return the covariance of each series' final level and slope, conditional on the active changepoints.

    Autocorrelated residuals reduce the effective sample size, so the covariance is inflated by the standard
    AR(1) factor.
    """
    column_index = np.arange(weights.shape[1])
    active = (column_index < _FIRST_CHANGE) | (weights != 0)
    prior_precision = np.r_[
        np.power(_NORMAL_PRIORS, -2.0), np.zeros(len(column_index) - _FIRST_CHANGE)
    ]
    precision = designs.mT @ designs / variance[:, None, None] + np.diag(
        prior_precision
    )
    precision = np.where(
        active[:, :, None] & active[:, None, :], precision, np.eye(len(column_index))
    )
    jacobian = np.stack(
        [
            designs[:, -1] * active,
            ((column_index == _TIME) | (column_index >= _FIRST_CHANGE)) & active,
        ],
        axis=1,
    )
    residuals = targets - (designs @ weights[:, :, None])[:, :, 0]
    lag_product = np.vecdot(residuals[:, 1:], residuals[:, :-1])
    rss = np.vecdot(residuals, residuals)
    autocorrelation = (
        np.maximum(lag_product, 0) / np.maximum(rss, targets.shape[1] * variance)
    )[:, None, None]
    return (
        jacobian
        @ np.linalg.solve(precision, jacobian.mT)
        * (1 + autocorrelation)
        / (1 - autocorrelation)
    )


def _select_changepoint_days(days: np.ndarray, changepoints: int) -> np.ndarray:
    last_index = int(_CHANGEPOINT_RANGE * days.shape[1]) - 1
    return days.take(
        np.linspace(0, last_index, min(changepoints, last_index) + 1)
        .round()
        .astype(int)[1:],
        axis=1,
    )


def _build_design_matrices(
    days: np.ndarray, regressors: np.ndarray, change_days: np.ndarray, changepoints: int
) -> np.ndarray:
    """Build each series' intercept, time, standardised regressor and changepoint columns; unused ones are zero."""
    spans = days[:, -1:] - days[:, :1]
    designs = np.zeros((*days.shape, _FIRST_CHANGE + changepoints))
    designs[:, :, _INTERCEPT] = 1
    designs[:, :, _TIME] = (days - days[:, :1]) / spans
    missing = np.isnan(regressors)
    filled = np.where(
        missing,
        np.take_along_axis(regressors, missing.argmin(axis=1)[:, None], axis=1),
        regressors,
    )
    has_variance = np.ptp(filled, axis=1) > 0
    filled = filled[has_variance]
    designs[has_variance, :, _REGRESSOR] = (
        filled - filled.mean(axis=1)[:, None]
    ) / filled.std(axis=1, ddof=1)[:, None]
    changepoint_columns = designs[
        :, :, _FIRST_CHANGE : _FIRST_CHANGE + change_days.shape[1]
    ]
    np.divide(
        np.maximum(days[:, :, None] - change_days[:, None, :], 0),
        spans[:, :, None],
        out=changepoint_columns,
    )
    return designs


def _posterior_mode(
    gram: np.ndarray,
    xty: np.ndarray,
    yty: np.ndarray,
    n_obs: np.ndarray,
    min_variance: np.ndarray,
    prior_scale: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve all series as a batch and return their weights, noise variances and convergence flags.

    For a design matrix X and a target y of ``n_obs`` months, ``gram`` is X'X, ``xty`` is X'y and ``yty`` is y'y.

    This is an active-set method for the lasso. Each step solves for the active changepoints with their signs
    fixed. If a weight would cross zero, the step is truncated and that changepoint leaves the active set. After a
    full step, the variance is updated and the inactive changepoint with the largest KKT violation enters the set.
    Converged series are no longer updated, so each result is independent of the rest of the batch.
    """
    identity = np.eye(xty.shape[1])
    is_changepoint = np.arange(len(identity)) >= _FIRST_CHANGE
    ridge_indices = np.arange(_FIRST_CHANGE)
    ridge_penalty = np.power(_NORMAL_PRIORS, -2.0)

    weights = np.zeros_like(xty)
    signs = np.zeros_like(xty)
    variance = np.ones(len(gram))

    def run_step(rows: np.ndarray) -> np.ndarray:
        """Run one solver step for the given series and return the indices of those that have not converged."""
        g = gram[rows]
        b = xty[rows]
        w = weights[rows]
        s = signs[rows]
        v = variance[rows]
        n = n_obs[rows]
        active = ~is_changepoint | (s != 0)
        system = np.where(active[:, :, None] & active[:, None, :], g, identity)
        system[:, ridge_indices, ridge_indices] += v[:, None] * ridge_penalty
        candidate_w = np.linalg.solve(
            system, (active * (b - s * v[:, None] / prior_scale))[:, :, None]
        )[:, :, 0]

        crosses_zero = candidate_w * s < 0
        step_limits = np.divide(
            w, w - candidate_w, out=np.ones_like(w), where=crosses_zero
        )
        step_size = step_limits.min(axis=1, keepdims=True)
        leaving = crosses_zero & (step_limits == step_size)
        w = np.where(leaving, 0, w + step_size * (candidate_w - w))
        s[leaving] = 0
        is_full_step = ~crosses_zero.any(axis=1)

        neg_gradient = b - (g @ w[:, :, None])[:, :, 0]
        rss = np.maximum(yty[rows] - (w * (b + neg_gradient)).sum(axis=1), 0)
        new_v = np.maximum(
            2 * rss / (n + np.sqrt(n * n + 4 * rss / _NOISE_PRIOR**2)),
            min_variance[rows],
        )
        kkt_violation = np.where(
            active, 0, np.abs(neg_gradient) - new_v[:, None] / prior_scale
        )
        has_violation = is_full_step & (kkt_violation.max(axis=1) > _TOLERANCE)
        entering = (
            np.flatnonzero(has_violation),
            kkt_violation.argmax(axis=1)[has_violation],
        )
        s[entering] = np.sign(neg_gradient[entering])

        weights[rows], signs[rows], variance[rows] = (
            w,
            s,
            np.where(is_full_step, new_v, v),
        )
        return rows[
            ~is_full_step
            | has_violation
            | (np.abs(np.sqrt(new_v) - np.sqrt(v)) > _TOLERANCE)
        ]

    unconverged = np.arange(len(gram))
    for _ in range(max_steps):
        unconverged = np.concatenate(
            [run_step(chunk) for chunk in _iter_chunks(unconverged, _FITS_PER_STEP)]
        )
        if not len(unconverged):
            break
    return weights, variance, ~np.isin(np.arange(len(gram)), unconverged)
