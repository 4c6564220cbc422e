"""Price report queries that read their input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from maisonry import views
from maisonry.prices import deeds, statistics, stored, trends, valuation
from maisonry.reporting import cast_to_report_types, valid_sales
from maisonry.schemas import COMMUNES, MUTATIONS, PRICES
from maisonry.sources.tables import read_table, read_tables


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return residential sales with a plausible price per square metre."""
    return valid_sales(spark, folder).select(
        "line_id", *statistics.COMMUNE_YEAR, "valeur", "surface", "prix_m2"
    )


def price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and median price per commune, year and type, across all departments."""
    return cast_to_report_types(statistics.price_stats(valid_sales(spark, folder)))


def quarterly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and median price per commune, quarter and type."""
    return cast_to_report_types(statistics.quarterly_prices(valid_sales(spark, folder)))


def department_prices_from_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate commune prices by department, type and year, directly from the register."""
    prices = statistics.yearly_prices(valid_sales(spark, folder))
    return views.department_prices(prices, read_table(spark, folder, COMMUNES))


def price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sale-level statistics by department, region and country."""
    return statistics.price_rollup(
        valid_sales(spark, folder), read_table(spark, folder, COMMUNES)
    )


def rolling_median_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each commune's median price over the trailing twelve months."""
    return statistics.rolling_median_prices(valid_sales(spark, folder))


def price_map_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median prices per map grid cell at three zoom levels."""
    return statistics.price_map_cells(valid_sales(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales per 500-euro price band."""
    return statistics.price_histogram(valid_sales(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose price is an outlier within their commune."""
    return statistics.price_outliers(valid_sales(spark, folder))


def market_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales per thousand inhabitants in villages, towns and cities."""
    return statistics.market_turnover(
        valid_sales(spark, folder), read_table(spark, folder, COMMUNES)
    )


def annual_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored annual prices with the name, department and region of their commune."""
    prices, communes = read_tables(spark, folder, PRICES, COMMUNES)
    return stored.annual_prices(
        prices, communes.select("code_insee", "nom", "departement", "region")
    )


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored price for each commune and type."""
    return views.latest_prices(*read_tables(spark, folder, PRICES, COMMUNES))


def department_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typical, minimum and maximum stored commune price per department."""
    return views.department_prices(*read_tables(spark, folder, PRICES, COMMUNES))


def price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-on-year and cumulative growth of the stored prices."""
    return stored.price_growth(read_table(spark, folder, PRICES))


def commune_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten most and ten least expensive communes in each department."""
    return stored.commune_ranking(*read_tables(spark, folder, PRICES, COMMUNES))


def deed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price per square metre of each deed."""
    return deeds.deed_prices(read_table(spark, folder, MUTATIONS))


def repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Pair consecutive sales of the same dwelling."""
    return deeds.repeat_sales(valid_sales(spark, folder)).drop("departement")


def parcel_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group parcels connected by shared deeds."""
    return deeds.parcel_groups(read_table(spark, folder, MUTATIONS))


def mix_adjusted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a quarterly national price index, adjusted for the mix of communes."""
    return trends.mix_adjusted_index(valid_sales(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a yearly constant-quality price index per department."""
    return trends.repeat_sales_index(valid_sales(spark, folder))


def forecast_department_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast six months of prices per department and type."""
    return trends.forecast_department_prices(valid_sales(spark, folder))


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sale's price from the five nearest sales of the previous year."""
    return valuation.comparable_sales(valid_sales(spark, folder))


def value_dwellings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate prices for the latest year's sales with a model trained on earlier years."""
    return valuation.value_dwellings(
        valid_sales(spark, folder), read_table(spark, folder, COMMUNES)
    )
