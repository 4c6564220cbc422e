"""Dwelling valuation using nearby comparable sales or a model trained on earlier years."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.functions.geo import has_valid_coordinates
from maisonry.functions.numbers import clamp
from maisonry.operators.frames import broadcast_if_small, null_safe_join
from maisonry.operators.nearest import MAX_BLOCK_ROWS, nearest_sites
from maisonry.prices.statistics import COMMUNE_YEAR, median_prices
from maisonry.session import materialize

# Weight of the prior, as a number of sales, when shrinking a commune's price level towards its department's.
_PRIOR_SALES = 0.5
# Log prices further than this from their commune's level mostly come from multi-dwelling deeds.
_MAX_DEVIATION = 0.6
_RIDGE_PENALTY = 1e-3
_TYPICAL_AREA = 70
_TYPICAL_ROOM = 22
_TYPICAL_LAND = 600


def comparable_sales(
    sales: DataFrame, k: int = 5, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Value each sale at the median of its ``k`` nearest previous-year sales of the same commune and type."""
    geocoded = sales.filter(has_valid_coordinates()).select(
        *COMMUNE_YEAR, "latitude", "longitude", "line_id", "prix_m2"
    )
    geocoded = materialize(geocoded).withColumn("annee", F.col("annee").cast("int"))
    matched = nearest_sites(
        geocoded, {"annee": F.col("annee") + 1}, k, COMMUNE_YEAR, max_block_rows
    )
    count = F.size("sites")
    sorted_prices = F.sort_array("sites.prix_m2")
    median_low, median_high = (
        F.get(sorted_prices, F.shiftright(position, 1))
        for position in (count - 1, count)
    )
    return matched.select(
        "line_id",
        "prix_m2",
        count.alias("n_comparables"),
        ((median_low + median_high) / 2).alias("comparable_prix_m2"),
        F.array_max("distances_km").alias("farthest_km"),
    )


def value_dwellings(sales: DataFrame, communes: DataFrame) -> DataFrame:
    """Estimate the price per square metre of the latest year's sales, training on earlier years only.

    The log price is modelled as a local level plus a linear adjustment. The level is the median for the commune
    and type, shrunk towards the department level when sales are few; an unseen commune falls back to the
    department or national level. The adjustment for size, rooms, land and date is fitted by ridge regression.
    """
    attribute_cols = (
        "surface",
        "nombre_pieces_principales",
        "surface_terrain",
        "date_mutation",
    )
    sales = materialize(
        sales.select("line_id", *COMMUNE_YEAR, "prix_m2", *attribute_cols)
    )
    first_year, last_year = sales.agg(F.min("annee"), F.max("annee")).first()
    output_cols = ("line_id", "code_insee", "type_bien", "prix_m2")
    if first_year == last_year:
        return sales.select(
            *output_cols, F.col("prix_m2").alias("prix_m2_estime")
        ).limit(0)

    sales = sales.join(
        communes.select("code_insee", "departement"), "code_insee", "left"
    )
    features = _feature_columns(last_year)
    sales = sales.withColumns(features)
    training_sales = sales.filter(F.col("annee") < last_year)
    latest_sales = sales.filter(F.col("annee") == last_year)
    medians = broadcast_if_small(
        median_prices(training_sales, ("departement", "code_insee", "type_bien"))
    )

    deviation = _clamp_deviation(F.log("prix_m2") - F.col("level"))
    weights = _fit_ridge_weights(
        _with_local_price_level(training_sales, medians).withColumn(
            "deviation", deviation
        ),
        list(features),
        "deviation",
    )
    adjustment = _clamp_deviation(
        sum(weight * F.col(name) for name, weight in weights.items())
    )
    estimate = F.round(F.exp(F.col("level") + adjustment), 2)
    return _with_local_price_level(latest_sales, medians).select(
        *output_cols, estimate.alias("prix_m2_estime")
    )


def _feature_columns(last_year: int) -> dict[str, Column]:
    """Build the regression features, centred on a typical dwelling so that missing values can be imputed as zero."""
    is_house = (F.col("type_bien") == "maison").cast("double")
    log_area = F.log(F.col("surface") / _TYPICAL_AREA)
    log_room_size = F.log(
        F.try_divide("surface", "nombre_pieces_principales") / _TYPICAL_ROOM
    )
    year_fraction = F.coalesce(F.dayofyear("date_mutation") / 366, F.lit(0.5))
    return {
        "intercept": F.lit(1.0),
        "is_house": is_house,
        "area": log_area,
        "house_area": is_house * log_area,
        "room_size": F.coalesce(log_room_size, F.lit(0.0)),
        "land": F.coalesce(F.log(F.col("surface_terrain") / _TYPICAL_LAND), F.lit(0.0)),
        "time": F.col("annee") + year_fraction - last_year,
    }


def _with_local_price_level(sales: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``level``, the expected log price for the sale's commune and type."""
    commune_level = F.log("prix_m2_median")
    weight = F.col("nb_transactions")
    department_levels = medians.groupBy("departement", "type_bien").agg(
        F.avg(commune_level).alias("around")
    )
    prior = F.coalesce("around", medians.select(F.avg(commune_level)).scalar())
    smoothed_level = (weight * commune_level + _PRIOR_SALES * prior) / (
        weight + _PRIOR_SALES
    )
    sales = sales.join(medians.drop("departement"), ["code_insee", "type_bien"], "left")
    sales = null_safe_join(
        sales, department_levels, ["departement", "type_bien"], "left"
    )
    return sales.withColumn("level", F.coalesce(smoothed_level, prior))


def _fit_ridge_weights(
    df: DataFrame, feature_cols: list[str], target_col: str
) -> dict[str, float]:
    """Fit a ridge regression by aggregating the normal equations in one pass and solving them on the driver."""
    equations = (
        F.array(*(F.avg(F.col(a) * F.col(b)) for b in (*feature_cols, target_col)))
        for a in feature_cols
    )
    moments = np.array(df.agg(*equations).first())
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(feature_cols)), moments[:, -1]
    )
    return dict(zip(feature_cols, weights.tolist(), strict=True))


def _clamp_deviation(deviation: Column) -> Column:
    return clamp(deviation, -_MAX_DEVIATION, _MAX_DEVIATION)
