"""Price comparison, zoning and imputation across neighbouring communes.

Sales and stored prices are reduced to one row per commune, year and property type before the spatial join, so
the number of pairs is bounded by geography and does not grow with input volume.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.geo import has_valid_coordinates
from maisonry.functions.numbers import exact_mean
from maisonry.operators.components import connected_components
from maisonry.operators.frames import broadcast_if_small, null_safe_join
from maisonry.operators.radius import radius_join
from maisonry.places.lookup import commune_centres
from maisonry.prices.statistics import COMMUNE_YEAR, MIN_SALES, median_prices
from maisonry.prices.stored import current_prices
from maisonry.session import materialize

NEIGHBOURHOOD_KM = 15.0

_MARKET_KEYS = ("annee", "type_bien")


def neighbour_prices(
    prices_df: DataFrame, communes_df: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Compare each current price with its neighbours' mean for that year and type, and find the cheapest neighbour."""
    # The self-join matches each commune to itself, which keeps communes without neighbours in the result.
    is_neighbour = F.col("other_code") != F.col("code_insee")
    stats_df = (
        _join_neighbour_prices(_located_prices(prices_df, communes_df), radius_km)
        .groupBy(*COMMUNE_YEAR, "prix_m2_median")
        .agg(
            F.count_if(is_neighbour).alias("n_neighbours"),
            exact_mean(F.when(is_neighbour, F.col("other_median")))
            .cast("double")
            .alias("neighbour_mean"),
            F.min(F.when(is_neighbour, F.struct("other_median", "other_code")))[
                "other_code"
            ].alias("cheapest_code"),
        )
    )
    ratio = (F.col("prix_m2_median") / F.col("neighbour_mean")).alias("ratio")
    return stats_df.select(
        *COMMUNE_YEAR,
        "prix_m2_median",
        "n_neighbours",
        "neighbour_mean",
        ratio,
        "cheapest_code"
    )


def market_zones(
    prices_df: DataFrame,
    communes_df: DataFrame,
    radius_km: float = NEIGHBOURHOOD_KM,
    max_ratio: Decimal = Decimal("1.15"),
) -> DataFrame:
    """Build zones per year and type as connected components of neighbours priced within ``max_ratio`` of each other."""
    located_df = _located_prices(prices_df, communes_df)
    median_cols = ("prix_m2_median", "other_median")
    edges_df = _join_neighbour_prices(located_df, radius_km).filter(
        (F.col("code_insee") < F.col("other_code"))
        & (F.greatest(*median_cols) <= F.least(*median_cols) * max_ratio)
    )
    components_df = connected_components(
        edges_df.withColumnsRenamed({"code_insee": "a", "other_code": "b"}),
        _MARKET_KEYS,
    )

    members_df = located_df.join(
        components_df.withColumnRenamed("node", "code_insee"),
        list(COMMUNE_YEAR),
        "left",
    ).withColumn("component", F.coalesce("component", "code_insee"))
    zones_df = members_df.groupBy(*_MARKET_KEYS, "component").agg(
        F.min("code_insee").alias("zone_code"),
        F.count("*").alias("zone_size"),
        exact_mean("prix_m2_median").cast("double").alias("zone_prix_m2"),
    )
    joined_df = null_safe_join(members_df, zones_df, [*_MARKET_KEYS, "component"])
    return joined_df.select(*COMMUNE_YEAR, "zone_code", "zone_size", "zone_prix_m2")


def fill_missing_prices(
    sales_df: DataFrame,
    communes_df: DataFrame,
    iterations: int = 5,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Impute missing prices by propagating breadth-first from communes with enough sales (``wave`` 0).

    In each iteration, an unpriced commune takes the mean of its priced neighbours. Those must come from the previous
    iteration, or the commune would already have a price, so only that frontier is propagated.
    """
    centres_df = commune_centres(communes_df).filter(has_valid_coordinates())
    adjacency_df = radius_join(
        centres_df, centres_df.withColumnRenamed("code_insee", "other_code"), radius_km
    )
    adjacency_df = broadcast_if_small(adjacency_df.drop("distance_km"))
    prices_df = (
        median_prices(sales_df, COMMUNE_YEAR, MIN_SALES)
        .join(centres_df, "code_insee", "left_semi")
        .select(
            *COMMUNE_YEAR,
            F.col("prix_m2_median").alias("prix_m2"),
            F.lit(0).alias("wave")
        )
    )
    # Each commune is adjacent to itself, which carries assigned prices through later iterations.
    is_self = F.col("other_code") == F.col("code_insee")
    for iteration in range(1, iterations + 1):
        prices_df = (
            prices_df.join(adjacency_df, "code_insee")
            .filter(is_self | (F.col("wave") == iteration - 1))
            .groupBy("other_code", *_MARKET_KEYS)
            .agg(
                F.coalesce(
                    F.max(F.when(is_self, F.col("prix_m2"))), F.avg("prix_m2")
                ).alias("prix_m2"),
                F.min(F.when(is_self, F.col("wave")).otherwise(iteration)).alias(
                    "wave"
                ),
            )
            .withColumnRenamed("other_code", "code_insee")
        )
    return prices_df


def _located_prices(prices_df: DataFrame, communes_df: DataFrame) -> DataFrame:
    return materialize(
        current_prices(prices_df).join(
            commune_centres(communes_df).filter(has_valid_coordinates()), "code_insee"
        )
    )


def _join_neighbour_prices(located_df: DataFrame, radius_km: float) -> DataFrame:
    neighbours_df = located_df.withColumnsRenamed(
        {"code_insee": "other_code", "prix_m2_median": "other_median"}
    )
    return radius_join(located_df, neighbours_df, radius_km, _MARKET_KEYS)
