"""Jobs that maintain the communes table."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.market import EXCLUDED_DEPARTMENTS, normalise_departments
from maisonry.operators.constraints import (
    split_by_validity,
    constraint_violation,
    validate_rows,
)
from maisonry.places.identity import latest_details, place_identity
from maisonry.plans.upserts import insert_missing, upsert_places
from maisonry.schemas import COMMUNES, PRICES, Table
from maisonry.session import materialize, scratch_scope
from maisonry.sources.gazetteer import incoming_communes
from maisonry.store import Store

VALID_PLACES = replace(COMMUNES, name="valid_places", key=())
REJECTED_PLACES = Table(
    "rejected_places",
    {
        "payload_id": "bigint",
        "entry_no": "int",
        "departement": "string",
        "code_insee": "string",
        "nom": "string",
        "population": "string",
        "longitude": "double",
        "latitude": "double",
        "verdict": "string",
    },
)


@scratch_scope()
def load_places(
    store: Store, place_payloads: DataFrame, departments: Iterable[str] | None = None
) -> None:
    """Upsert gazetteer payloads into the communes table, oldest first, for ``departments`` (all by default).

    Entries that violate the table's constraints are written to ``rejected_places`` with the rejection reason.
    """
    entries_df = incoming_communes(place_payloads)
    if departments is not None:
        entries_df = entries_df.filter(
            F.col("departement").isin(normalise_departments(departments))
        )
    entries_df = materialize(
        entries_df.withColumn("verdict", constraint_violation(entries_df, COMMUNES))
    )
    store.replace(REJECTED_PLACES, entries_df.filter(F.isnotnull("verdict")))
    store.merge(
        COMMUNES, latest_details(entries_df.filter(F.isnull("verdict"))), upsert_places
    )


def validate_places(store: Store, place_payloads: DataFrame) -> DataFrame:
    """Split gazetteer entries into ``valid_places`` and ``rejected_places``, and return each with its verdict."""
    entries_df = materialize(incoming_communes(place_payloads))
    validated_df = validate_rows(
        entries_df, COMMUNES, order="entry_no", batch="payload_id"
    )
    valid_df, rejected_df = split_by_validity(validated_df, COMMUNES)
    store.replace(VALID_PLACES, valid_df)
    store.replace(REJECTED_PLACES, rejected_df)
    return validated_df


def register_communes(
    store: Store, lines: DataFrame, order: Sequence[str] = ("line_id",)
) -> None:
    """Insert missing communes referenced by register lines, so that their prices are not orphaned."""
    referenced_df = place_identity(lines, order)
    insert_missing(
        store,
        COMMUNES,
        referenced_df.filter(constraint_violation(referenced_df, COMMUNES).isNull()),
    )


def delete_communes(
    store: Store, departments: Iterable[str] = EXCLUDED_DEPARTMENTS
) -> None:
    """Delete the communes in ``departments`` and cascade the delete to their prices.

    Prices are deleted first, so an interruption between the two writes leaves no orphaned prices.
    """
    should_delete = F.coalesce(
        F.col("departement").isin(list(departments)), F.lit(False)
    )
    store.rewrite(
        PRICES,
        lambda prices_df: prices_df.join(
            store.read(COMMUNES).filter(should_delete), "code_insee", "left_anti"
        ),
    )
    store.rewrite(COMMUNES, lambda communes_df: communes_df.filter(~should_delete))
