"""Set-based deduplication and upserts, equivalent to writing a batch into a table row by row."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.frames import null_safe_join


def deduplicate_batch(
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Literal["first", "last"] = "last",
) -> DataFrame:
    """Keep the last (or first) row per key, sorted by ``order`` with nulls first.

    ``copies`` is the number of input rows with that key. Partial aggregation keeps one row per key in each task
    before the shuffle, so heavily duplicated keys do not cause skew.
    """
    agg_func = {"first": F.min_by, "last": F.max_by}[keep]
    value_cols = [name for name in batch.columns if name not in keys]
    deduplicated = batch.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_winner"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select(*keys, "_winner.*", "copies")


def missing_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``target``."""
    return null_safe_join(batch, target.select(*keys), keys, "left_anti")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str] = (),
    patch: Collection[str] = (),
) -> DataFrame:
    """Merge ``batch`` into ``target`` on null-safe keys; both must have the same columns and one row per key.

    Rows with a new key are inserted as is. On a match, ``overwrite`` columns take the batch value even if it is
    null, ``patch`` columns take it only if it is not null, and all other columns are unchanged.
    """

    def build_merge_expr(name: str) -> str:
        if name in overwrite:
            return f"if(new IS NULL, old.{name}, new.{name})"
        if name in patch:
            return f"coalesce(new.{name}, old.{name})"
        return f"if(old IS NULL, new.{name}, old.{name})"

    join_condition = F.expr(" AND ".join(f"old.{key} <=> new.{key}" for key in keys))
    joined = target.selectExpr("struct(*) AS old").join(
        batch.selectExpr("struct(*) AS new"), join_condition, "full"
    )
    return joined.selectExpr(
        *(f"{build_merge_expr(name)} AS {name}" for name in target.columns)
    )
