"""Reports on the stored price table, which contains duplicate keys from repeated loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.operators.frames import top_k
from maisonry.operators.merge import deduplicate_batch
from maisonry.prices.statistics import COMMUNE_YEAR
from maisonry.schemas import PRICES


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the most recently loaded row per key, with the key's original row count in ``copies``."""
    return deduplicate_batch(prices, PRICES.key, order=("loaded_at", "id"))


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest annual median per commune, year and type.

    A key is dropped if its latest median is null or not positive; there is no fallback to older rows.
    """
    annual_rows = prices.filter(F.isnull("trimestre")).select(
        *PRICES.key, "prix_m2_median", "loaded_at", "id"
    )
    return (
        latest_prices(annual_rows)
        .filter(F.col("prix_m2_median") > 0)
        .select(*COMMUNE_YEAR, "prix_m2_median")
    )


def annual_prices(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Join every stored annual price to its commune's details."""
    return (
        prices.filter(F.isnull("trimestre"))
        .drop("trimestre")
        .join(communes, "code_insee")
    )


def split_orphan_prices(
    prices: DataFrame, communes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split prices into rows with a matching commune and orphan rows without one."""
    return prices.join(communes, "code_insee", "left_semi"), prices.join(
        communes, "code_insee", "left_anti"
    )


def price_growth(prices: DataFrame) -> DataFrame:
    """Compare each current price with the previous year's, if available, and with the first in its series."""
    series_window = Window.partitionBy("code_insee", "type_bien").orderBy("annee")
    median = F.col("prix_m2_median")
    previous_median = F.when(
        F.lag("annee").over(series_window) == F.col("annee") - 1,
        F.lag(median).over(series_window),
    )
    return current_prices(prices).select(
        *("code_insee", "type_bien", "annee", median),
        previous_median.alias("previous_median"),
        (median.cast("double") / previous_median).alias("yearly_ratio"),
        F.first("annee").over(series_window).alias("base_annee"),
        (100 * (median.cast("double") / F.first(median).over(series_window))).alias(
            "price_index"
        ),
    )


def commune_ranking(
    prices: DataFrame, communes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the most and least expensive communes per department, year and type, breaking ties by lowest code."""
    partition_keys = ("departement", "annee", "type_bien", "side")
    candidates = (
        current_prices(prices)
        .join(communes, "code_insee")
        .withColumn("side", F.explode(F.lit(["dearest", "cheapest"])))
    )
    median = F.col("prix_m2_median")
    sort_key = F.when(F.col("side") == "dearest", -median).otherwise(median)
    ranked = top_k(candidates, partition_keys, [sort_key, "code_insee"], top_n)
    return ranked.select(*partition_keys, "place", "code_insee", "nom", median)
