"""Dry runs of the incremental jobs. Each streams a folder's tables from the beginning into a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from maisonry.plans.queries import RUN_DATE
from maisonry.rates.forecasts import history_and_forecasts
from maisonry.reporting import cast_to_report_types, read_with_keys_first
from maisonry.schemas import (
    FORECASTS,
    MUTATION_FILES,
    MUTATIONS,
    RATE_PAGES,
    RATES,
    YIELD_PAYLOADS,
    YIELDS,
)
from maisonry.sources.tables import stream_table
from maisonry.store import Store
from maisonry.streaming import loads, monitors


def stream_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rate pages and return the resulting mortgage rates."""
    store = Store.scratch(spark, base=folder)
    loads.stream_rates(store, stream_table(spark, folder, RATE_PAGES))
    return read_with_keys_first(store, RATES)


def stream_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the yield payloads and return the resulting bond yields."""
    store = Store.scratch(spark, base=folder)
    loads.stream_yields(store, stream_table(spark, folder, YIELD_PAYLOADS))
    return store.read(YIELDS)


def stream_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sale files and return the commune prices, each with its source file ID."""
    store = Store.scratch(spark)
    loads.stream_price_files(store, stream_table(spark, folder, MUTATION_FILES))
    return cast_to_report_types(
        store.read(loads.PRICE_LEDGER).drop("fetched_at", "batch_no")
    )


def refresh_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental monthly refresh and return the rates and forecasts."""
    store = Store.scratch(spark, base=folder)
    pages, payloads = (
        stream_table(spark, folder, table) for table in (RATE_PAGES, YIELD_PAYLOADS)
    )
    loads.refresh_incremental(store, pages, payloads, RUN_DATE)
    return history_and_forecasts(
        store.read(RATES), store.read(FORECASTS), store.read(YIELDS)
    )


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the register and return the monthly sales aggregates."""
    store = Store.scratch(spark)
    monitors.stream_monthly_sales(store, stream_table(spark, folder, MUTATIONS))
    return store.read(monitors.MONTHLY_SALES)


def stream_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the register and return the lines that were delivered more than once."""
    store = Store.scratch(spark)
    monitors.stream_repeated_lines(store, stream_table(spark, folder, MUTATIONS))
    return monitors.read_duplicate_lines(store)


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales priced below half or above double their commune's latest stored median of an earlier year."""
    store = Store.scratch(spark, base=folder)
    monitors.stream_price_alerts(store, stream_table(spark, folder, MUTATIONS))
    return store.read(monitors.PRICE_ALERTS)


def stream_rate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored rates and return the latest rate and rate change of each series."""
    store = Store.scratch(spark)
    monitors.stream_rate_moves(store, stream_table(spark, folder, RATES))
    return store.read(monitors.LATEST_RATES)
