"""Market segmentation of communes using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.prices.statistics import MIN_SALES, median_prices
from maisonry.session import materialize

_MAX_ATTEMPTS = 20
_MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.01


def commune_segments(
    sales_df: DataFrame, communes_df: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster inhabited communes by price level, population and share of flats; ``segment`` 1 is the cheapest.

    Returns fewer than ``n_segments`` segments only if there are fewer distinct feature vectors.
    """
    profiles_df = _standardise_features(
        materialize(_build_commune_profiles(sales_df, communes_df))
    )
    k = profiles_df.select("point").distinct().limit(n_segments).count()
    clustered_df = (
        _assign_clusters(profiles_df, k, seed)
        if k > 1
        else profiles_df.withColumn("cluster", F.lit(0))
    )

    cluster_prices_df = clustered_df.groupBy("cluster").agg(
        F.avg("prix_m2_median").alias("level"), F.min("code_insee").alias("first")
    )
    cluster_order_df = cluster_prices_df.select(
        F.sort_array(F.collect_list(F.struct("level", "first", "cluster")))["cluster"]
    )
    segment = F.array_position(cluster_order_df.scalar(), F.col("cluster")).cast("int")
    return clustered_df.select(
        "code_insee",
        "population",
        "prix_m2_median",
        "flat_share",
        segment.alias("segment"),
    )


def _build_commune_profiles(sales_df: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Build one feature row per commune. Flats are also grouped separately to compute their share in the same pass."""
    all_group, flats_group = (
        F.struct("code_insee", F.lit(flag).alias("flats_only"))
        for flag in (False, True)
    )
    groups = F.when(
        F.col("type_bien") == "appartement", F.array(all_group, flats_group)
    ).otherwise(F.array(all_group))
    is_flats_group = F.col("flats_only")
    sale_count = F.col("nb_transactions")
    return (
        median_prices(sales_df, ("code_insee", "type_bien"), groups=groups)
        .groupBy("code_insee")
        .agg(
            F.max(sale_count).alias("sales"),
            F.max(F.when(~is_flats_group, F.col("prix_m2_median"))).alias(
                "prix_m2_median"
            ),
            (
                F.max(F.when(is_flats_group, sale_count).otherwise(0))
                / F.max(sale_count)
            ).alias("flat_share"),
        )
        .filter(F.col("sales") >= MIN_SALES)
        .join(
            communes_df.select("code_insee", "population").filter(
                F.col("population") > 0
            ),
            "code_insee",
        )
    )


def _standardise_features(profiles_df: DataFrame) -> DataFrame:
    """Add a ``point`` column with the z-scores of the three features."""
    features = (F.log("prix_m2_median"), F.log("population"), F.col("flat_share"))
    stats = profiles_df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    z_scores = (
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(features, stats)
    )
    return profiles_df.withColumn("point", F.array(*z_scores))


def _assign_clusters(profiles_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column, retrying with a new seed if k-means produces an empty cluster."""
    profiles_df = profiles_df.withColumn("features", array_to_vector("point"))
    # Initial centroids are sampled by position within each partition, so fix the layout for reproducible results.
    training_df = profiles_df.repartition(k, "code_insee").sortWithinPartitions(
        "code_insee"
    )
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            predictionCol="cluster",
        )
        model = kmeans.fit(training_df)
        if all(model.summary.clusterSizes):
            return model.transform(profiles_df)
    raise RuntimeError(
        f"k-means found fewer than {k} clusters in {_MAX_ATTEMPTS} attempts"
    )
