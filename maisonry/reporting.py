"""Helpers shared by the report queries of several packages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry.prices.cleaning import clean_sales
from maisonry.schemas import MUTATIONS, Table
from maisonry.sources.tables import read_table
from maisonry.store import Store


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid sales from the register, keeping all columns."""
    return clean_sales(read_table(spark, folder, MUTATIONS))


def cast_to_report_types(prices: DataFrame) -> DataFrame:
    """Cast price columns to the types used in reports: the mean to double and the count to long."""
    report_types = {"prix_m2_moyen": "double", "nb_transactions": "bigint"}
    return prices.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in report_types.items()}
    )


def read_with_keys_first(store: Store, table: Table) -> DataFrame:
    """Read a stored table with its key columns first."""
    return store.read(table).select(
        *table.key, *(name for name in table.columns if name not in table.key)
    )
