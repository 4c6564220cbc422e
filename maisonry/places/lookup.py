"""Commune lookups by fuzzy name match or by coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.text import strip_to_null
from maisonry.operators.nearest import nearest_sites
from maisonry.operators.radius import radius_join
from maisonry.operators.similarity import similar_texts


def search_places(
    communes_df: DataFrame, texts_df: DataFrame, min_similarity: float = 0.3
) -> DataFrame:
    """Rank communes by name similarity to each distinct value in the single-column DataFrame ``texts_df``.

    Similarity is the fraction of shared trigrams, which ignores case and word order and tolerates typos.
    """
    queries_df = texts_df.toDF("text").distinct().select(strip_to_null("text"))
    matches_df = (
        similar_texts(queries_df, communes_df.select("nom"), min_similarity)
        .withColumnsRenamed({"query": "query_text", "name": "nom"})
        .join(communes_df, "nom")
    )
    rank_window = Window.partitionBy("query_text").orderBy(
        F.desc("similarity"), "code_insee"
    )
    return matches_df.select(
        "query_text",
        "code_insee",
        "nom",
        "similarity",
        F.row_number().over(rank_window).alias("place"),
    )


def places_within(
    communes_df: DataFrame, points_df: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Join each point to every commune whose centre is within ``radius_km``."""
    return radius_join(points_df, commune_centres(communes_df), radius_km)


def nearest_commune(communes_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Find the nearest commune centre to each register line and flag whether it matches the line's commune code."""
    points_df = lines_df.select(
        "line_id", strip_to_null("code_commune").alias("named"), "latitude", "longitude"
    )
    nearest_code = F.col("sites")[0]["code_insee"]
    return nearest_sites(points_df, commune_centres(communes_df), k=1).select(
        "line_id",
        nearest_code.alias("nearest_code"),
        F.col("distances_km")[0].alias("distance_km"),
        (nearest_code == F.col("named")).alias("agrees"),
    )


def commune_centres(communes_df: DataFrame) -> DataFrame:
    """Select the code and coordinates of each commune."""
    return communes_df.select("code_insee", "latitude", "longitude")
