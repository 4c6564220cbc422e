"""Rate report queries that read their input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from maisonry import views
from maisonry.rates import financing, forecasts, publishers, series
from maisonry.reporting import valid_sales
from maisonry.schemas import COMMUNES, FORECASTS, PRICES, RATES, YIELDS
from maisonry.sources.tables import read_table, read_tables


def rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market rate and its spread over the bond yield."""
    return views.rate_spread(*read_tables(spark, folder, RATES, YIELDS))


def rate_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return observed and forecast rates as a single time series."""
    return views.rate_timeline(*read_tables(spark, folder, RATES, FORECASTS))


def rates_with_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored rate to the bond yield for its month."""
    return series.rates_with_yields(*read_tables(spark, folder, RATES, YIELDS))


def monthly_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly market rate per term, with a flag for series eligible for forecasting."""
    monthly_df = series.monthly_series(*read_tables(spark, folder, RATES, YIELDS))
    return monthly_df.withColumn("eligible", series.is_eligible(series.MARKET_KEYS))


def forecast_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's series, prepared for forecasting."""
    return series.forecast_frame(*read_tables(spark, folder, RATES, YIELDS))


def term_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's monthly rates, pivoted by loan term."""
    return publishers.term_curve(read_table(spark, folder, RATES))


def cheapest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three cheapest publishers per month and term."""
    return publishers.cheapest_sources(read_table(spark, folder, RATES))


def usury_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headroom between each quote and the usury rate."""
    return publishers.usury_headroom(read_table(spark, folder, RATES))


def yield_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation between each publisher's rate changes and bond yield changes, by lag."""
    return publishers.yield_lag_correlation(*read_tables(spark, folder, RATES, YIELDS))


def rate_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's margin and bond yield pass-through."""
    return publishers.rate_pass_through(*read_tables(spark, folder, RATES, YIELDS))


def forecast_source_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return six-month forecasts for each publisher and term."""
    return forecasts.forecast_source_rates(*read_tables(spark, folder, RATES, YIELDS))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecast on the last six months of each series."""
    return forecasts.forecast_backtest(*read_tables(spark, folder, RATES, YIELDS))


def calibrate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling-origin forecasts per publisher, with intervals calibrated on the errors known at each origin."""
    return forecasts.calibrate_forecasts(*read_tables(spark, folder, RATES, YIELDS))


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly coverage, width and score for model intervals and those calibrated on all or recent errors."""
    return forecasts.interval_coverage(*read_tables(spark, folder, RATES, YIELDS))


def rate_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changepoints in each publisher's rate trend."""
    return forecasts.rate_trend_breaks(*read_tables(spark, folder, RATES, YIELDS))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for the stored forecasts."""
    return forecasts.forecast_accuracy(*read_tables(spark, folder, FORECASTS, RATES))


def purchasing_power(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mortgage purchasing power of a median-income household in each commune."""
    return financing.purchasing_power(
        *read_tables(spark, folder, PRICES, COMMUNES, RATES)
    )


def sale_financing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly payment for each sale on a twenty-year loan."""
    return financing.sale_financing_cost(
        valid_sales(spark, folder), read_table(spark, folder, RATES)
    )


def market_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly time series for the dashboard."""
    return financing.market_monthly(
        valid_sales(spark, folder), *read_tables(spark, folder, RATES, YIELDS)
    )
