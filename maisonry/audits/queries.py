"""Audit queries that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from maisonry import views
from maisonry.audits import downloads, tables
from maisonry.operators.frames import spread
from maisonry.reporting import valid_sales
from maisonry.schemas import (
    MUTATION_FILES,
    PORTAL_PAGES,
    PRICES,
    RATES,
    RUN_LOG,
    YIELD_PAYLOADS,
    YIELDS,
)
from maisonry.sources.tables import read_table, read_tables


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the last load time and data volume of each source."""
    return views.data_freshness(*read_tables(spark, folder, PRICES, YIELDS, RATES))


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which listed sale files have been downloaded."""
    pages, files = read_tables(spark, folder, PORTAL_PAGES, MUTATION_FILES)
    return downloads.listing_coverage(spread(pages), files)


def file_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes between consecutive downloads of each sale file."""
    return downloads.file_revisions(spread(read_table(spark, folder, MUTATION_FILES)))


def yield_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the revisions to each month's bond yield."""
    return downloads.yield_revisions(spread(read_table(spark, folder, YIELD_PAYLOADS)))


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored prices with prices recomputed from the current register."""
    return tables.price_drift(
        valid_sales(spark, folder), read_table(spark, folder, PRICES)
    )


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing months in each publisher's rate series."""
    return tables.rate_gaps(read_table(spark, folder, RATES))


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize load health per job and source."""
    return tables.run_log_summary(read_table(spark, folder, RUN_LOG))
