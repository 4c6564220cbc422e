"""Query entry points that run the source parsers on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry.operators.frames import spread
from maisonry.schemas import (
    MUTATION_FILES,
    PLACE_PAYLOADS,
    PORTAL_PAGES,
    RATE_PAGES,
    YIELD_PAYLOADS,
)
from maisonry.sources import (
    bond_yields,
    gazetteer,
    html_tables,
    portal,
    rate_pages,
    sale_files,
)
from maisonry.sources.tables import read_table


def read_sale_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw lines of every fetched sale file, regardless of its column order."""
    files = sale_files.parse_file_paths(
        spread(read_table(spark, folder, MUTATION_FILES))
    )
    lines = sale_files.parse_sale_lines(files)
    return lines.select(
        "file_id", "line_no", "annee", "departement", *sale_files.REGISTER_COLUMNS
    )


def listing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commune files that the portal lists for download."""
    return portal.listing_codes(spread(read_table(spark, folder, PORTAL_PAGES)))


def target_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year to load for each catalogue response."""
    return portal.target_year(read_table(spark, folder, PORTAL_PAGES)).drop(
        "fetched_at"
    )


def parse_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return every place in the gazetteer responses, with its coordinates."""
    places = gazetteer.parse_places(spread(read_table(spark, folder, PLACE_PAYLOADS)))
    return places.withColumn("population", F.col("population").try_cast("bigint")).drop(
        "fetched_at"
    )


def parse_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bond yield observation that can be parsed."""
    return bond_yields.parse_yields(spread(read_table(spark, folder, YIELD_PAYLOADS)))


def monthly_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly mean yields for each download."""
    return bond_yields.monthly_yields(spread(read_table(spark, folder, YIELD_PAYLOADS)))


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell text of every HTML table row on the rate pages."""
    return html_tables.html_table_rows(spread(read_table(spark, folder, RATE_PAGES)))


def rate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mortgage rates quoted on the rate pages, by loan term."""
    return rate_pages.rate_quotes(spread(read_table(spark, folder, RATE_PAGES)))
