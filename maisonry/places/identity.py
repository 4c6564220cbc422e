"""Commune attributes and history derived from the sales register and the gazetteer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.text import strip_text, strip_to_null
from maisonry.operators.constraints import constraint_violation
from maisonry.operators.history import slice_history, with_neighbours
from maisonry.operators.merge import deduplicate_batch
from maisonry.schemas import COMMUNES
from maisonry.session import materialize

GAZETTEER_ORDER = ("updated_at", "payload_id", "entry_no")
# A null in one of these columns does not overwrite the existing value.
OPTIONAL_DETAILS = ("population", "latitude", "longitude", "geom")


def place_identity(
    lines_df: DataFrame, order: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return each commune's code, name and department from the first register line that references it.

    All lines are considered, so a commune appears even if it has no valid sale yet. A missing name falls back
    to the commune code.
    """
    *batch_cols, position_col = order
    variants_df = lines_df.groupBy(
        "code_commune", "nom_commune", "code_departement", *batch_cols
    ).agg(F.min(position_col).alias(position_col))
    code = strip_to_null("code_commune")
    cleaned_df = variants_df.filter(code.isNotNull()).select(
        code.alias("code_insee"),
        F.coalesce(strip_to_null("nom_commune"), code).alias("nom"),
        F.coalesce(strip_text("code_departement"), F.lit("")).alias("departement"),
        *order,
    )
    return deduplicate_batch(cleaned_df, ["code_insee"], order, keep="first").select(
        "code_insee", "nom", "departement"
    )


def latest_details(entries_df: DataFrame) -> DataFrame:
    """Aggregate gazetteer entries to one row per commune, equivalent to upserting them in order."""
    sort_key = F.struct(*GAZETTEER_ORDER)
    return entries_df.groupBy("code_insee").agg(
        F.max_by("nom", sort_key).alias("nom"),
        F.min_by("departement", sort_key).alias("departement"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
            for name in OPTIONAL_DETAILS
        ),
        F.max("updated_at").alias("updated_at"),
    )


def commune_history(entries_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each commune's name and population, with a validity range per version.

    Null populations are forward-filled, and a commune missing from a payload keeps its current version.
    """
    keys, order = ["code_insee"], ["updated_at"]
    valid_df = entries_df.filter(
        constraint_violation(entries_df, COMMUNES).isNull()
    ).select("code_insee", *GAZETTEER_ORDER, "nom", F.col("population").cast("int"))
    snapshots_df = deduplicate_batch(valid_df, [*keys, *order], GAZETTEER_ORDER).select(
        *keys, *order, "nom", "population"
    )

    lagged_df = with_neighbours(
        slice_history(snapshots_df, keys, order),
        keys,
        order,
        previous=["nom", "population"],
    )
    changes_df = lagged_df.withColumn(
        "population", F.coalesce("population", "previous_population")
    ).filter(
        ~(
            F.col("nom").eqNullSafe(F.col("previous_nom"))
            & F.col("population").eqNullSafe(F.col("previous_population"))
        )
    )
    return with_neighbours(
        materialize(changes_df), keys, order, following=order
    ).select(
        "code_insee",
        F.col("position").cast("int").alias("version_no"),
        "nom",
        "population",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
    )
