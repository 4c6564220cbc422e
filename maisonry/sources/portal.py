"""Parsers for the register portal's directory listings and catalogue responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.json import variant_to_string, parse_json_document
from maisonry.functions.text import pad_department, strip_text
from maisonry.market import DEFAULT_YEAR
from maisonry.operators.frames import with_columns_no_inline

# Release year assumed when a catalogue response has no ``last_modified`` field.
_UNDATED_CATALOGUE_YEAR = 2025


def listing_codes(pages: DataFrame) -> DataFrame:
    """Extract commune codes from the directory listings, one row per link.

    A code is the link text before ``.csv``: five digits, or five characters starting with 2 for Corsica.
    """
    fragments = pages.filter(F.col("kind") == "index").select(
        "page_id",
        "annee",
        pad_department("departement").alias("departement"),
        F.posexplode(F.split("body", r"\.csv")).alias("offset", "piece"),
    )
    link_text = strip_text(F.substring_index("piece", ">", -1))
    links = with_columns_no_inline(
        fragments.filter(F.col("piece").contains(">")), {"code": link_text}
    )
    return links.filter(F.col("code").rlike(r"(?s)\A(?:[0-9]{5}|2.{4})\z")).select(
        "page_id",
        (F.col("offset") + 1).alias("piece_no"),
        "annee",
        "departement",
        "code",
    )


def target_year(pages: DataFrame, default: int = DEFAULT_YEAR) -> DataFrame:
    """Return the sales year to load for each catalogue response: the year before its ``last_modified`` date.

    ``basis`` is ``catalog`` if the year was derived from that date, ``missing`` if the field is absent, or ``default``
    if the response or its date could not be parsed.
    """
    responses = with_columns_no_inline(
        pages.filter(F.col("kind") == "catalog"),
        {"answer": parse_json_document("body", "struct<last_modified: variant>")},
    )
    last_modified = F.col("answer.last_modified")
    catalog_year = (
        F.regexp_extract(variant_to_string(last_modified), r"\A[0-9]{4}", 0).try_cast(
            "int"
        )
        - 1
    )
    is_undated = F.isnotnull("answer") & ~F.array_contains(
        F.json_object_keys("body"), "last_modified"
    )
    year = F.coalesce(
        catalog_year, F.when(is_undated, _UNDATED_CATALOGUE_YEAR), F.lit(default)
    )
    basis = (
        F.when(catalog_year.isNotNull(), "catalog")
        .when(is_undated, "missing")
        .otherwise("default")
    )
    return responses.select(
        "page_id",
        "fetched_at",
        year.cast("smallint").alias("annee"),
        basis.alias("basis"),
    )
