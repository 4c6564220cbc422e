"""Job that migrates the tables of an existing database into a store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.constraints import constraint_violation
from maisonry.operators.frames import broadcast_if_small, null_safe_join, union_all
from maisonry.plans.upserts import insert_missing
from maisonry.schemas import COMMUNES, PRICES, STORED_TABLES, Table
from maisonry.session import materialize
from maisonry.store import Store

IMPORTED = "imported"

# Columns that order rows by recency during deduplication. Each table uses the ones it has.
_RECENCY_COLUMNS = ("loaded_at", "scraped_at", "updated_at", "run_date", "ran_at", "id")


def import_store(store: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Import the six stored tables as is, quarantining rows that violate a constraint.

    Returns the ``table_name``, ``row_key`` and ``verdict`` of every source row: ``null_value``, ``too_long``,
    ``out_of_range``, ``orphan`` for a price without an imported commune, ``duplicate`` if a newer valid row has the
    same key, otherwise ``imported``. Rejected rows are written to ``unimported_NAME`` with their values and verdict.

    Communes are written before prices, and only missing keys are inserted, so the job is safe to interrupt and
    rerun at any point.
    """
    verdict_dfs = []
    for table in STORED_TABLES:
        validated_df = materialize(_validate_import(store, table, tables[table.name]))
        store.replace(
            build_rejects_table(table, validated_df),
            validated_df.filter(F.col("verdict") != IMPORTED),
        )
        insert_missing(store, table, validated_df.filter(F.col("verdict") == IMPORTED))
        row_key = F.concat_ws(
            "|", *(["id"] if "id" in table.columns else table.key)
        ).alias("row_key")
        verdict_dfs.append(
            validated_df.select(
                F.lit(table.name).alias("table_name"), row_key, "verdict"
            )
        )
    return union_all(verdict_dfs)


def build_rejects_table(table: Table, source_df: DataFrame) -> Table:
    """Define the quarantine table for ``table``. It uses the source column types so that no value is truncated."""
    return Table(
        f"unimported_{table.name}", {**dict(source_df.dtypes), "verdict": "string"}
    )


def _validate_import(store: Store, table: Table, source_df: DataFrame) -> DataFrame:
    checked_df = source_df.withColumn("verdict", constraint_violation(source_df, table))
    if table is PRICES:
        commune_keys_df = broadcast_if_small(
            store.read(COMMUNES).select("code_insee", F.lit(True).alias("_owned"))
        )
        verdict = F.coalesce("verdict", F.when(F.isnull("_owned"), "orphan"))
        checked_df = checked_df.join(commune_keys_df, "code_insee", "left").withColumn(
            "verdict", verdict
        )

    # Break recency ties on column values, and ties between identical rows on a unique row ID.
    checked_df = materialize(
        checked_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    order_cols = dict.fromkeys(
        [
            *(name for name in _RECENCY_COLUMNS if name in source_df.columns),
            *source_df.columns,
            "_serial",
        ]
    )
    latest_row_id = F.max(F.struct(*order_cols))["_serial"].alias("_winner")
    latest_df = (
        checked_df.filter(F.isnull("verdict")).groupBy(*table.key).agg(latest_row_id)
    )
    dedup_verdict = F.when(F.col("_serial") == F.col("_winner"), IMPORTED).otherwise(
        "duplicate"
    )
    joined_df = null_safe_join(checked_df, latest_df, table.key, "left")
    return joined_df.select(
        *source_df.columns, F.coalesce("verdict", dedup_verdict).alias("verdict")
    )
