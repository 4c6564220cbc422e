"""Strict parsing of JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_document(text: ColumnOrName, schema: str) -> Column:
    """Parse a complete JSON document with ``schema``, returning null if it is truncated or has trailing content.

    ``from_json`` stops after the first value and returns partial results on error, so the document is wrapped in an
    envelope with a trailing sentinel. Reaching the sentinel proves that the whole document parsed. The sentinel is
    the document's own hash, so the document cannot forge it. Trailing content that parses as extra fields is
    detected by counting the envelope's keys.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"document":'),
        text,
        F.lit(',"marker":'),
        sentinel.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<document: {schema}, marker: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    no_extra_keys = F.size(F.json_object_keys(wrapped)) == 2
    return F.get(
        F.filter(
            parsed, lambda envelope: (envelope["marker"] == sentinel) & no_extra_keys
        ),
        0,
    )["document"]


def parse_json_objects(
    text: ColumnOrName, fields: str, under: str | None = None
) -> Column:
    """Parse a JSON array, either top-level or at the key ``under``, into structs. Non-object elements become null.

    A single non-object element fails the whole array, in which case it is reparsed element by element.
    """

    def parse_array(element_type: str) -> Column:
        if under is None:
            return parse_json_document(text, f"array<{element_type}>")
        return parse_json_document(text, f"struct<{under}: array<{element_type}>>")[
            under
        ]

    fallback = F.transform(
        parse_array("string"),
        lambda raw: F.when(raw.startswith("{"), F.from_json(raw, fields)),
    )
    return F.coalesce(parse_array(f"struct<{fields}>"), fallback)


def variant_to_string(value: ColumnOrName) -> Column:
    """Extract a variant's string value, or null if it is not a JSON string."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def variant_to_number(value: ColumnOrName, data_type: str = "double") -> Column:
    """Extract a variant's numeric value as ``data_type``, or null if it is not a JSON number or overflows the type."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"),
        F.try_variant_get(value, "$", data_type),
    )
