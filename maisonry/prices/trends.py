"""Price trends: indices that control for the mix of dwellings sold, and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.indices import chain_index, fixed_effect_links
from maisonry.operators.trend import HORIZON, fit_trends, forecast_intervals
from maisonry.prices.cleaning import line_department
from maisonry.prices.deeds import repeat_sales
from maisonry.prices.statistics import filter_dated_sales, median_prices


def mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute a quarterly national index per property type from log prices with commune fixed effects.

    A simple average would rise whenever expensive communes made up a larger share of sales.
    """
    observations = filter_dated_sales(sales).withColumns(
        {
            "quarter": F.year("date_mutation") * 4 + F.quarter("date_mutation") - 1,
            "log_price": F.log("prix_m2"),
        }
    )
    links = fixed_effect_links(
        observations, ["type_bien"], "code_insee", "quarter", "log_price"
    )
    quarter_start = F.make_date(
        F.floor(F.col("period") / 4).cast("int"),
        F.pmod("period", F.lit(4)) * 3 + 1,
        F.lit(1),
    )
    return chain_index(links, ["type_bien"]).select(
        "type_bien",
        quarter_start.alias("quarter_start"),
        F.col("n").alias("nb_transactions"),
        "price_index",
    )


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Compute a yearly repeat-sales index per department, following Bailey, Muth and Nourse (1963)."""
    links = repeat_sales(sales).select(
        "departement",
        F.year(F.date_sub("date_mutation", "days_held")).alias("start"),
        F.year("date_mutation").alias("end"),
        F.lit(1.0).alias("weight"),
        F.log("price_ratio").alias("change"),
        F.lit(1).alias("n"),
    )
    return chain_index(
        links.filter(F.col("start") != F.col("end")), ["departement"]
    ).select(
        "departement",
        F.col("period").cast("smallint").alias("annee"),
        F.col("n").alias("n_pairs"),
        "price_index",
    )


def forecast_department_prices(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Extrapolate the trend of each department's monthly median price, with an 80% prediction interval."""
    keys = ("departement", "type_bien")
    medians = median_prices(
        filter_dated_sales(sales).withColumn("departement", line_department()),
        [*keys, "mois"],
    )
    series = medians.withColumnsRenamed({"mois": "ds", "prix_m2_median": "y"})
    return forecast_intervals(fit_trends(series, keys), horizon).select(
        *(*keys, "date_prediction", "n_months"),
        F.col("point").alias("prix_predit"),
        F.col("lower").alias("prix_lower"),
        F.col("upper").alias("prix_upper"),
    )
