"""Parsers for gazetteer responses, which hold one JSON array of places per department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.geo import make_point
from maisonry.functions.json import (
    variant_to_number,
    variant_to_string,
    parse_json_objects,
)
from maisonry.functions.text import pad_department
from maisonry.operators.frames import with_columns_no_inline

# Read fields as variants so that a type mismatch nulls only that field.
_ENTRY_SCHEMA = "code variant, nom variant, population variant, centre variant"


def parse_places(payloads: DataFrame) -> DataFrame:
    """Explode each payload's array into one unvalidated row per object, with its position in ``entry_no``.

    ``population`` is an integer stored as a string, so that an overflowing value can be distinguished from a null.
    """
    entries = payloads.select(
        "payload_id",
        "fetched_at",
        pad_department("departement").alias("departement"),
        F.posexplode(parse_json_objects("payload", _ENTRY_SCHEMA)).alias(
            "offset", "entry"
        ),
    ).filter(F.isnotnull("entry"))

    population = variant_to_number("entry.population")
    is_integer = (population % 1 == 0) | (F.abs(population) == float("inf"))
    population_str = F.coalesce(
        variant_to_number("entry.population", "decimal(38,0)").cast("string"),
        population.cast("string"),
    )
    fields = {
        "code": variant_to_string("entry.code"),
        "nom": variant_to_string("entry.nom"),
        "population": F.when(is_integer, population_str),
        "longitude": variant_to_number(
            F.try_variant_get("entry.centre", "$.coordinates[0]", "variant")
        ),
        "latitude": variant_to_number(
            F.try_variant_get("entry.centre", "$.coordinates[1]", "variant")
        ),
    }
    return with_columns_no_inline(entries, fields).select(
        "payload_id",
        "fetched_at",
        (F.col("offset") + 1).alias("entry_no"),
        "departement",
        *fields,
        make_point("longitude", "latitude").alias("geom"),
    )


def incoming_communes(payloads: DataFrame) -> DataFrame:
    """Parse places and rename their columns to match the communes table."""
    return parse_places(payloads).withColumnsRenamed(
        {"code": "code_insee", "fetched_at": "updated_at"}
    )
