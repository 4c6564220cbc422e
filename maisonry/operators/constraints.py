"""Enforce a table's schema and constraints, which Parquet cannot do by itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.functions.columns import any_of
from maisonry.operators.frames import null_safe_join
from maisonry.schemas import Table

VALID = "valid"


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast exactly the table's columns. A column missing from ``df`` takes its default, or null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_columns else table.defaults.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def constraint_violation(df: DataFrame, table: Table) -> Column:
    """Return the first row-level constraint violation: ``null_value``, ``too_long`` or ``out_of_range``.

    The result is null for a valid row. Values are never truncated or allowed to overflow to make them fit.
    """
    input_types = dict(df.dtypes)
    checks_by_reason = {
        "null_value": [
            F.isnull(name) if name in input_types else F.lit(True)
            for name in table.required
        ],
        "too_long": [
            F.length(name) > limit
            for name, limit in table.max_lengths.items()
            if name in input_types
        ],
        "out_of_range": [
            F.isnotnull(name) & F.col(name).try_cast(data_type).isNull()
            for name, data_type in table.columns.items()
            if input_types.get(name, data_type) != data_type
        ],
    }
    reasons = [
        F.when(any_of(checks), reason)
        for reason, checks in checks_by_reason.items()
        if checks
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def validate_rows(
    df: DataFrame, table: Table, order: str, batch: str | None = None
) -> DataFrame:
    """Add a ``verdict`` column: the row's :func:`constraint_violation`, otherwise ``duplicate`` or ``valid``.

    Among rows with no violation, a row is a duplicate if a later one, by ``order``, has the same key. If ``batch``
    is given, duplicates are only detected among rows with the same value in that column.
    """
    keys = [batch, *table.key] if batch else list(table.key)
    checked_df = df.withColumn("verdict", constraint_violation(df, table))
    passing_df = checked_df.filter(F.isnull("verdict"))
    duplicate_keys = (
        passing_df.groupBy(*keys)
        .agg(F.when(F.count("*") > 1, F.max(order)).alias("_last"))
        .dropna(subset="_last")
    )
    uniqueness_verdict = F.when(F.col(order) < F.col("_last"), "duplicate").otherwise(
        VALID
    )
    joined_df = null_safe_join(checked_df, duplicate_keys, keys, "left")
    return joined_df.withColumn(
        "verdict", F.coalesce("verdict", uniqueness_verdict)
    ).drop("_last")


def split_by_validity(
    validated_df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split on ``verdict`` into valid rows, cast to the table's schema, and rejected rows, left unchanged."""
    is_valid = F.col("verdict") == VALID
    return cast_to_schema(validated_df.filter(is_valid), table), validated_df.filter(
        ~is_valid
    )
