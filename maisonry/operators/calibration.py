"""Forecast intervals calibrated on past forecast errors instead of the model's own assumptions.

Backtest forecasts have an ``origin``, a ``horizon`` in months, a target month ``date_prediction``, a ``point``
forecast and, once the target month has been observed, the ``actual`` value. An error is available from that month
on. Errors are pooled across all series per horizon. With ``lookback_months``, only errors that became available in
that trailing window are used, so intervals widen soon after rates change direction and narrow when they stabilise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.operators.frames import broadcast_if_small
from maisonry.operators.quantiles import expanding_quantile, trailing_quantiles
from maisonry.session import materialize


def calibrated_intervals(
    backtest_df: DataFrame, coverage: float, lookback_months: int | None = None
) -> DataFrame:
    """Set ``lower`` and ``upper`` from the exact ``coverage`` quantile of the ``n_errors`` eligible absolute errors."""
    backtest_df = materialize(backtest_df)
    margins = _error_quantiles(backtest_df, coverage, lookback_months)
    point, margin = F.col("point"), F.col("quantile")
    bounds = {
        "n_errors": F.coalesce("n", F.lit(0)),
        "lower": point - margin,
        "upper": point + margin,
    }
    return (
        backtest_df.join(margins, ["horizon", "origin"], "left")
        .withColumns(bounds)
        .drop("n", "quantile")
    )


def latest_calibrated(
    backtest_df: DataFrame,
    keys: Sequence[str],
    coverage: float,
    lookback_months: int | None = None,
) -> DataFrame:
    """Return the calibrated forecasts from each series' latest origin. Horizons with no errors keep their bounds."""
    bounds = ("lower", "upper")
    calibrated = calibrated_intervals(
        backtest_df.withColumn("_given", F.struct(*bounds)), coverage, lookback_months
    )
    ranked = calibrated.withColumn(
        "_age", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("origin")))
    )
    bounds_with_fallback = {name: F.coalesce(name, f"_given.{name}") for name in bounds}
    return (
        ranked.filter("_age = 1")
        .withColumns(bounds_with_fallback)
        .drop("_given", "_age")
    )


def compared_intervals(
    backtest_df: DataFrame, coverage: float, lookback_months: int
) -> DataFrame:
    """Evaluate the ``model``, ``all_errors`` and ``recent_errors`` intervals per origin year (``annee``).

    Each ``method`` is evaluated on the same ``n_forecasts``: those with an actual value and all three intervals. The
    ``interval_score`` (Gneiting and Raftery, 2007) is the width plus a penalty for each miss, so lower is better, and
    both overly wide and overly narrow intervals score poorly.
    """
    backtest_df = evaluation_df = materialize(backtest_df.filter(F.isnotnull("actual")))
    intervals = {"model": (F.col("lower"), F.col("upper"))}
    for method, months in (("all_errors", None), ("recent_errors", lookback_months)):
        margins = _error_quantiles(backtest_df, coverage, months).selectExpr(
            "horizon", "origin", f"quantile AS {method}"
        )
        evaluation_df = evaluation_df.join(margins, ["horizon", "origin"])
        intervals[method] = F.col("point") - F.col(method), F.col("point") + F.col(
            method
        )

    structs = (F.struct(F.lit(method), *bounds) for method, bounds in intervals.items())
    exploded = F.inline(
        F.array(
            *(
                struct.cast("struct<method: string, lower: double, upper: double>")
                for struct in structs
            )
        )
    )
    width = F.expr("upper - lower")
    miss_distance = F.expr("greatest(lower - actual, actual - upper, 0)")
    return (
        evaluation_df.select(F.year("origin").alias("annee"), "actual", exploded)
        .groupBy("method", "annee")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg((miss_distance == 0).cast("int")).alias("coverage"),
            F.avg(width).alias("mean_width"),
            F.avg(width + 2 / (1 - coverage) * miss_distance).alias("interval_score"),
        )
    )


def _error_quantiles(
    backtest_df: DataFrame, coverage: float, lookback_months: int | None
) -> DataFrame:
    """Return the ``quantile`` of the ``n`` eligible errors per horizon and origin, interpolated if using a lookback."""
    errors = backtest_df.selectExpr(
        "horizon", "date_prediction AS origin", "abs(point - actual) AS error"
    )
    if lookback_months is None:
        return broadcast_if_small(
            expanding_quantile(
                errors, backtest_df, ["horizon"], "origin", "error", coverage
            )
        )
    return broadcast_if_small(
        trailing_quantiles(
            errors,
            ["horizon"],
            "origin",
            "error",
            {"quantile": coverage},
            lookback_months,
        )
    )
