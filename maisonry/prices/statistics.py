"""Price statistics over valid sales. Medians are exact and scale to communes of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start
from maisonry.functions.geo import has_valid_coordinates
from maisonry.functions.numbers import round_float
from maisonry.operators.frames import broadcast_if_small, null_safe_join
from maisonry.operators.quantiles import exact_quantiles, trailing_quantiles
from maisonry.prices.cleaning import line_department
from maisonry.session import materialize

# Statistics based on fewer sales are unreliable and could disclose an individual price.
MIN_SALES = 3
COMMUNE_YEAR = ("code_insee", "annee", "type_bien")

_MEDIAN = {"prix_m2_median": 0.5}
_TOWN_POPULATION, _CITY_POPULATION = 2_000, 20_000


def median_prices(
    sales: DataFrame,
    keys: Sequence[str],
    min_count: int = 1,
    groups: Column | None = None,
) -> DataFrame:
    """Compute ``nb_transactions`` and the unrounded ``prix_m2_median`` per key, or per entry in ``groups``."""
    medians = exact_quantiles(sales, keys, "prix_m2", _MEDIAN, min_count, groups)
    return medians.withColumnRenamed("n", "nb_transactions").drop("mean")


def price_stats(
    sales: DataFrame, keys: Sequence[str] = COMMUNE_YEAR, min_count: int = MIN_SALES
) -> DataFrame:
    """Compute the price table's metrics: mean and median rounded to the cent, and the sale count."""
    return exact_quantiles(sales, keys, "prix_m2", _MEDIAN, min_count).select(
        *keys,
        round_float("mean", 10, 2).alias("prix_m2_moyen"),
        round_float("prix_m2_median", 10, 2).alias("prix_m2_median"),
        F.col("n").alias("nb_transactions"),
    )


def yearly_prices(sales: DataFrame, min_count: int = MIN_SALES) -> DataFrame:
    """Compute commune prices per register year. A null ``trimestre`` marks an annual row in the price table."""
    return price_stats(sales, COMMUNE_YEAR, min_count).withColumn(
        "trimestre", F.lit(None).cast("smallint")
    )


def quarterly_prices(sales: DataFrame, min_count: int = MIN_SALES) -> DataFrame:
    """Compute commune prices per calendar quarter of the deed date, regardless of the source file's year."""
    sales_with_quarter = filter_dated_sales(sales).withColumns(
        {
            "annee": F.year("date_mutation").cast("smallint"),
            "trimestre": F.quarter("date_mutation").cast("smallint"),
        }
    )
    return price_stats(
        sales_with_quarter, ("code_insee", "annee", "trimestre", "type_bien"), min_count
    )


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a deed date, and add its month as ``mois``."""
    return sales.filter(F.isnotnull("date_mutation")).withColumn(
        "mois", month_start("date_mutation")
    )


def price_rollup(sales: DataFrame, communes: DataFrame) -> DataFrame:
    """Roll up statistics by department, region and country from individual sales, not commune aggregates."""

    def build_grouping_set(geo_level: str, *group_cols: str) -> Column:
        geo_cols = (
            (F.col(c) if c in group_cols else F.lit(None).cast("string")).alias(c)
            for c in ("region", "departement")
        )
        return F.struct(
            F.lit(geo_level).alias("geo_level"), *geo_cols, "annee", "type_bien"
        )

    grouping_sets = F.array(
        build_grouping_set("departement", "region", "departement"),
        build_grouping_set("region", "region"),
        build_grouping_set("country"),
    )
    keys = ["region", "departement", "annee", "type_bien"]
    geo_lookup = communes.select("code_insee", "region", "departement")
    sales_with_geo = materialize(
        sales.select(*COMMUNE_YEAR, "prix_m2").join(geo_lookup, "code_insee")
    )

    stats = exact_quantiles(
        sales_with_geo, keys, "prix_m2", _MEDIAN, groups=grouping_sets
    )
    commune_counts = (
        sales_with_geo.drop("prix_m2")
        .distinct()
        .select(F.inline(grouping_sets))
        .groupBy("geo_level", *keys)
        .count()
    )
    return null_safe_join(stats, commune_counts, ["geo_level", *keys]).selectExpr(
        "geo_level",
        *keys,
        "n AS nb_transactions",
        "count AS nb_communes",
        "mean AS prix_m2_moyen",
        "prix_m2_median",
    )


def rolling_median_prices(
    sales: DataFrame, months: int = 12, min_count: int = MIN_SALES
) -> DataFrame:
    """Compute each commune's median price over the trailing ``months``, up to the register's last month."""
    keys = ("code_insee", "type_bien")
    medians = trailing_quantiles(
        filter_dated_sales(sales),
        keys,
        "mois",
        "prix_m2",
        _MEDIAN,
        months,
        stop_at_last=True,
    )
    return medians.filter(F.col("n") >= min_count).withColumnRenamed(
        "n", "nb_transactions"
    )


def price_map_cells(
    sales: DataFrame,
    zoom_levels: Sequence[int] = (4, 32, 256),
    min_count: int = MIN_SALES,
) -> DataFrame:
    """Compute median prices per grid cell. Zoom levels are in cells per degree and must divide the largest."""
    max_zoom = max(zoom_levels)
    if any(max_zoom % zoom for zoom in zoom_levels):
        raise ValueError(f"every zoom level must divide {max_zoom}, got {zoom_levels}")

    def build_cell_key(zoom: int) -> Column:
        x, y = (
            F.floor(F.col(axis) / (max_zoom // zoom)).cast("int").alias(f"cell_{axis}")
            for axis in "xy"
        )
        return F.struct(
            F.lit(zoom).alias("cells_per_degree"), x, y, "annee", "type_bien"
        )

    gridded_sales = sales.filter(has_valid_coordinates()).withColumns(
        {
            "x": F.floor(F.col("longitude") * max_zoom),
            "y": F.floor(F.col("latitude") * max_zoom),
        }
    )
    return median_prices(
        gridded_sales,
        ("x", "y", "annee", "type_bien"),
        min_count,
        F.array(*map(build_cell_key, zoom_levels)),
    )


def price_histogram(sales: DataFrame, band_width: int = 500) -> DataFrame:
    """Compute the sale count and cumulative share per price band, by department, year and type."""
    keys = ("departement", "annee", "type_bien")
    band_start = (F.col("prix_m2") - F.col("prix_m2") % band_width).cast("int")
    counts = (
        sales.withColumns({"departement": line_department(), "band_start": band_start})
        .groupBy(*keys, "band_start")
        .agg(F.count("*").alias("nb_transactions"))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("band_start")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sale_count = F.sum("nb_transactions")
    return counts.withColumn(
        "cumulative_share",
        sale_count.over(cumulative_window) / sale_count.over(total_window),
    )


def price_outliers(
    sales: DataFrame, min_count: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return sales more than ``iqr_multiplier`` IQRs outside the quartiles of their commune, year and type."""
    quartiles = exact_quantiles(
        sales, COMMUNE_YEAR, "prix_m2", {"q1": 0.25, "q3": 0.75}, min_count
    ).drop("n", "mean")
    price = F.col("prix_m2")
    q1 = F.col("q1")
    q3 = F.col("q3")
    side = F.when(price < q1 - iqr_multiplier * (q3 - q1), "low").when(
        price > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    return (
        sales.join(broadcast_if_small(quartiles), list(COMMUNE_YEAR))
        .select("line_id", *COMMUNE_YEAR, "prix_m2", "q1", "q3", side.alias("side"))
        .filter(F.isnotnull("side"))
    )


def market_turnover(sales: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute yearly sales per thousand inhabitants in each department's villages, towns and cities.

    Communes with no sales still count towards the population, and a group with no sales in a year reports zero.
    """
    population = F.col("population")
    size_band = (
        F.when(population < _TOWN_POPULATION, "village")
        .when(population < _CITY_POPULATION, "town")
        .otherwise("city")
    )
    populated_communes = communes.filter(population > 0).select(
        "code_insee", "departement", size_band.alias("size_band"), population
    )
    keys = ["departement", "size_band", "annee"]

    sales_stats = materialize(
        median_prices(sales.join(populated_communes, "code_insee"), keys)
    )
    population_by_year = (
        populated_communes.groupBy("departement", "size_band")
        .agg(F.sum(population).alias("population"))
        .withColumn("years", sales_stats.select(F.collect_set("annee")).scalar())
        .withColumn("annee", F.explode("years"))
    )
    sale_count = F.coalesce("nb_transactions", F.lit(0))
    return null_safe_join(population_by_year, sales_stats, keys, "left").select(
        *keys,
        population,
        sale_count.alias("nb_transactions"),
        (1000 * sale_count / population).alias("sales_per_1000"),
        "prix_m2_median",
    )
