"""Monthly rate series and their preprocessing for forecasting.

Rates are aggregated by month first, so every window partition here has at most one row per month,
regardless of the number of publishers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start
from maisonry.functions.numbers import exact_mean, round_decimal
from maisonry.market import TERMS
from maisonry.operators.trend import HORIZON, MIN_MONTHS

MARKET_KEYS = ("duree_ans",)
PUBLISHER_KEYS = ("source", "duree_ans")
# The bond yield is used as a regressor only if it is non-null for at least this many months of a series.
MIN_REGRESSOR_MONTHS = 6


def monthly_rates(rates: DataFrame, keys: Sequence[str] = PUBLISHER_KEYS) -> DataFrame:
    """Return the mean rate ``taux`` per key and month ``mois``, rounded to the quoted precision of three decimals."""
    grouped = rates.groupBy(*keys, month_start("date_obs").alias("mois"))
    return grouped.agg(round_decimal(exact_mean("taux_moyen"), 5, 3).alias("taux"))


def yields_by_month(yields: DataFrame) -> DataFrame:
    """Return the exact mean ``oat`` of the stored yields per month ``mois``."""
    return yields.groupBy(month_start("date_obs").alias("mois")).agg(
        exact_mean("valeur").alias("oat")
    )


def rates_with_yields(
    rates: DataFrame, yields: DataFrame, date_col: str = "date_obs"
) -> DataFrame:
    """Add ``oat``, the mean bond yield for the month of ``date_col``, or null if that month has none."""
    monthly_yields = yields_by_month(yields).select(
        F.col("mois").alias("_month"), F.col("oat").cast("double")
    )
    return rates.join(
        monthly_yields, month_start(date_col) == F.col("_month"), "left"
    ).drop("_month")


def monthly_series(
    rates: DataFrame, yields: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Return the mean rate ``y``, row count ``n_rates`` and yield ``oat`` per key and observed month ``ds``."""
    monthly_df = rates.groupBy(*keys, month_start("date_obs").alias("ds")).agg(
        exact_mean("taux_moyen").cast("double").alias("y"),
        F.count("*").alias("n_rates"),
    )
    return rates_with_yields(monthly_df, yields, "ds")


def is_eligible(
    keys: Sequence[str], terms: Sequence[int] = TERMS, min_points: int = MIN_MONTHS
) -> Column:
    """Return whether a row's series has a requested term and enough months, contiguous or not, to forecast."""
    return F.col("duree_ans").isin(list(terms)) & (
        F.count("*").over(_full_series_window(keys)) >= min_points
    )


def eligible_series(
    series: DataFrame,
    keys: Sequence[str],
    terms: Sequence[int] = TERMS,
    min_points: int = MIN_MONTHS,
) -> DataFrame:
    """Filter to the series that are eligible for forecasting."""
    filtered = series.filter(F.col("duree_ans").isin(list(terms)))
    return (
        filtered.withColumn("_eligible", is_eligible(keys, terms, min_points))
        .filter("_eligible")
        .drop("_eligible")
    )


def fill_regressor(
    series: DataFrame, keys: Sequence[str], min_obs: int = MIN_REGRESSOR_MONTHS
) -> DataFrame:
    """Forward-fill ``oat`` in each series, or set it to null if the series has fewer than ``min_obs`` values."""
    running_window = _ordered_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    has_enough_obs = F.count("oat").over(_full_series_window(keys)) >= min_obs
    return series.withColumn(
        "oat",
        F.when(has_enough_obs, F.last("oat", ignorenulls=True).over(running_window)),
    )


def future_months(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Append ``horizon`` future months to each series, with a null ``y`` and the last ``oat``."""
    is_last = F.lead("ds").over(_ordered_window(keys)).isNull()
    extended = series.withColumn(
        "_reach", F.when(is_last, horizon).otherwise(0)
    ).withColumn("_ahead", F.explode(F.sequence(F.lit(0), "_reach")))
    is_future = F.col("_ahead") > 0
    return extended.select(
        *keys,
        F.add_months("ds", "_ahead").alias("ds"),
        is_future.alias("is_future"),
        F.when(~is_future, F.col("y")).alias("y"),
        "oat",
    )


def forecast_frame(
    rates: DataFrame, yields: DataFrame, keys: Sequence[str] = PUBLISHER_KEYS
) -> DataFrame:
    """Build model-agnostic forecast input: eligible series with a forward-filled regressor and future months."""
    series = eligible_series(monthly_series(rates, yields, keys), keys)
    return future_months(fill_regressor(series, keys), keys)


def _ordered_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ds")


def _full_series_window(keys: Sequence[str]) -> Window:
    return _ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
