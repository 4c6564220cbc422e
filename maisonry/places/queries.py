"""Commune reports that read their input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from maisonry.operators.frames import spread
from maisonry.places import identity, lookup, neighbours, segments
from maisonry.reporting import valid_sales
from maisonry.schemas import COMMUNES, MUTATIONS, PLACE_PAYLOADS, PRICES
from maisonry.sources.gazetteer import incoming_communes
from maisonry.sources.tables import read_table, read_tables


def place_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return every commune in the register, with attributes from the first line that references it."""
    return identity.place_identity(read_table(spark, folder, MUTATIONS))


def commune_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each commune's name and population."""
    return identity.commune_history(
        incoming_communes(spread(read_table(spark, folder, PLACE_PAYLOADS)))
    )


def search_places(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each distinct commune name in the register against the stored communes."""
    communes_df, lines_df = read_tables(spark, folder, COMMUNES, MUTATIONS)
    return lookup.search_places(communes_df, lines_df.select("nom_commune"))


def places_within(spark: SparkSession, folder: str) -> DataFrame:
    """Return the communes within 5 km of each register line."""
    communes_df, lines_df = read_tables(spark, folder, COMMUNES, MUTATIONS)
    return lookup.places_within(
        communes_df, lines_df.select("line_id", "latitude", "longitude")
    )


def nearest_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commune nearest to each register line."""
    return lookup.nearest_commune(*read_tables(spark, folder, COMMUNES, MUTATIONS))


def neighbour_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each commune's price with those of communes within 15 km."""
    return neighbours.neighbour_prices(*read_tables(spark, folder, PRICES, COMMUNES))


def market_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group neighbouring communes with similar prices into zones."""
    return neighbours.market_zones(*read_tables(spark, folder, PRICES, COMMUNES))


def fill_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Impute prices for communes with too few sales from their neighbours' prices."""
    return neighbours.fill_missing_prices(
        valid_sales(spark, folder), read_table(spark, folder, COMMUNES)
    )


def commune_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster communes into six market segments."""
    return segments.commune_segments(
        valid_sales(spark, folder), read_table(spark, folder, COMMUNES)
    )
