"""Skew-resistant ``lag``, ``lead`` and ``row_number`` for key histories too large for a single task.

A regular window shuffles all rows of a key to one task. Here the ordered rows are range-partitioned into
evenly sized slices, the window is evaluated within each slice, and one summary row per key and slice
propagates values across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.operators.frames import null_safe_join
from maisonry.session import materialize

_SLICE = "_slice"


def slice_history(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a slice ID for :func:`with_neighbours`; ``order_by`` must be unique per key.

    Range boundaries come from sampling, so the result is materialized to keep them stable for every consumer.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


def with_neighbours(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add lag, lead and row number columns per key; ``sliced_df`` may have been filtered after slicing.

    ``position`` is the 1-based row number. ``previous_X`` is the last preceding non-null value of each ``previous``
    column, and ``next_X`` is the next value of each ``following`` column, which must not contain nulls.
    """
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_rows, preceding_slices = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (slice_window, key_window)
    )
    sort_key = F.struct(*order_by)

    slice_summaries = sliced_df.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("_rows"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(f"_last_{name}")
            for name in previous
        ),
        *(F.min_by(name, sort_key).alias(f"_first_{name}") for name in following),
    )
    in_slice_cols, carry_cols = {}, {}
    for name in previous:
        in_slice_cols[f"previous_{name}"] = F.last(name, ignorenulls=True).over(
            preceding_rows
        )
        carry_cols[f"previous_{name}"] = F.last(f"_last_{name}", ignorenulls=True).over(
            preceding_slices
        )
    for name in following:
        in_slice_cols[f"next_{name}"] = F.lead(name).over(slice_window)
        carry_cols[f"next_{name}"] = F.lead(f"_first_{name}").over(key_window)
    offset = F.coalesce(F.sum("_rows").over(preceding_slices), F.lit(0)).alias("offset")
    carry_df = slice_summaries.select(
        *keys,
        _SLICE,
        F.struct(
            offset, *(value.alias(name) for name, value in carry_cols.items())
        ).alias("_carry"),
    )

    carry = F.col("_carry")
    output_cols = {
        name: F.coalesce(value, carry[name]) for name, value in in_slice_cols.items()
    }
    output_cols["position"] = carry["offset"] + F.row_number().over(slice_window)
    return (
        null_safe_join(sliced_df, carry_df, [*keys, _SLICE])
        .withColumns(output_cols)
        .drop("_carry")
    )
