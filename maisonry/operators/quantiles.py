"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. To avoid that, each target rank is
first assigned a *bracket*, a value range known to contain it, which is repeatedly binned and narrowed until it holds
few values. Values outside their group's brackets are then snapped to a bracket bound. This preserves the value at
every target rank and bounds the number of distinct values per group, however densely they are clustered.

Narrowing shuffles only counts. The values are shuffled once, after partial aggregation within each task.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from maisonry.functions.numbers import split_for_exact_sum
from maisonry.operators.frames import (
    MAX_BROADCAST_ROWS,
    Counted,
    broadcast_if_small,
    null_safe_join,
    union_all,
)
from maisonry.session import materialize

MAX_BRACKET_VALUES = 4096
_BINS = 1024
# Counts per period and bin are re-aggregated for every later period, so expanding quantiles use fewer bins.
_EXPANDING_BINS = 128
_BIN_EXTENT = {"low": F.min, "high": F.max, "n": F.sum}
# Target number of rows that each sliding-window task sorts (about 10 MB).
_SORTED_ROWS = 100_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    min_count: int = 1,
    groups: Column | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean`` and each named quantile for groups with at least ``min_count`` non-null values.

    Values must be finite. Quantiles are linearly interpolated between the two closest ranks.

    Rows are grouped by ``keys`` unless ``groups`` is given: an array of structs, derived from the keys, that lists
    the groups each key contributes to, as in rollups and sliding windows.
    """
    percentiles = _validate_fractions(fractions)
    values = _materialize_values(df, keys, value)
    if groups is not None:
        values = values.select(F.inline(groups), "value")
    group_cols = values.columns[:-1]

    coarse, fine = split_for_exact_sum("value")
    summary = (
        compress_values(values, group_cols, percentiles)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            ((F.sum(coarse) + F.sum(fine)) / F.count("*")).alias("mean"),
            F.percentile("moved", percentiles).alias("found"),
        )
    )
    return summary.filter(F.col("n") >= min_count).selectExpr(
        *group_cols, "n", "mean", *_quantile_select_exprs(fractions)
    )


def trailing_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    month: str,
    value: str,
    fractions: Mapping[str, float],
    window_months: int,
    stop_at_last: bool = False,
) -> DataFrame:
    """Compute ``n`` and the named quantiles per key and ``month`` over a trailing window of ``window_months`` months.

    Months are represented by their first day, and each window includes the month it ends in. Values must be finite;
    nulls are ignored. The values of an oversized month are snapped to the brackets of every window containing it and
    aggregated into counts, so the row count per key is bounded by the number of months rather than the data volume.
    The rows are sorted once for a sliding window, so the sort size per task does not grow with the window length.

    With ``stop_at_last``, no window ends after the last month in which any key has a value.
    """
    if window_months < 1:
        raise ValueError(f"a span must have one month or more, got {window_months}")
    group_cols = [*keys, month]
    percentiles = _validate_fractions(fractions)
    values = _materialize_values(df, group_cols, value)
    month_index = 12 * F.year(month) + F.month(month)
    observation = Observation()
    metrics = F.sum(F.least("n", F.lit(MAX_BRACKET_VALUES)) + 1).alias(
        "to_sort"
    ), F.max(month_index).alias("last")
    extents = (
        values.groupBy(*group_cols)
        .agg(*_extent_aggregates())
        .observe(observation, *metrics)
    )
    month_sizes = materialize(
        extents.select(*group_cols, "n", _needs_refinement().alias("is_wide"))
    )

    entry_rows = values.withColumn("count", F.lit(1))
    if (
        oversized := Counted.of(month_sizes.filter(F.col("n") > MAX_BRACKET_VALUES))
    ).count:
        oversized_values = null_safe_join(
            values, oversized.as_lookup(), group_cols, "left_semi"
        )
        snapped = _snap_to_window_brackets(
            oversized_values,
            values,
            oversized.rows.filter("is_wide"),
            keys,
            month,
            percentiles,
            window_months,
        )
        regular_rows = null_safe_join(
            entry_rows, oversized.as_lookup(), group_cols, "left_anti"
        )
        entry_rows = union_all(
            [regular_rows, snapped.groupBy(*group_cols, "value").count()]
        )

    # The window changes only when a month enters or exits it. A null-valued marker row records each exit.
    exit_markers = month_sizes.select(
        *keys, F.add_months(month, window_months).alias(month)
    )
    events = union_all([entry_rows, exit_markers]).withColumn(month, month_index)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        1 + (observation.get["to_sort"] or 0) // _SORTED_ROWS,
    )
    key_window = Window.partitionBy(*keys).orderBy(month)
    trailing_window = key_window.rangeBetween(1 - window_months, Window.currentRow)
    window_stats = events.repartition(num_partitions, *keys).select(
        *group_cols,
        F.lead(month).over(key_window).alias("next_change"),
        F.sum("count").over(trailing_window).alias("n"),
        F.percentile("value", percentiles, F.col("count"))
        .over(trailing_window)
        .alias("found"),
    )
    intervals = window_stats.filter(
        (F.col("n") > 0) & (F.col(month) < F.col("next_change"))
    )
    monthly_stats = intervals.withColumn(
        month, F.explode(F.sequence(month, F.col("next_change") - 1))
    )
    if stop_at_last:
        monthly_stats = monthly_stats.filter(
            F.col(month) <= F.lit(observation.get["last"])
        )
    month_start_expr = (
        f"add_months(DATE '2000-01-01', {month} - (12 * 2000 + 1)) AS {month}"
    )
    return monthly_stats.selectExpr(
        *keys, month_start_expr, "n", *_quantile_select_exprs(fractions)
    )


def expanding_quantile(
    df: DataFrame,
    cutoffs: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    fraction: float,
) -> DataFrame:
    """Compute the count ``n`` and ``quantile`` of all values up to and including each ``period`` per key in ``cutoffs``.

    The quantile is the value at ascending rank ``ceil(fraction * n)``. Values must be finite; nulls are ignored.
    A key and period with no values is omitted from the result.

    Values are never replicated to the later periods they contribute to. All periods of a key refine the same bin
    hierarchy, so a value falls into at most one unresolved bin, and only counts per bin and period are combined.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"need a fraction above 0 and up to 1, got {fraction}")
    ratio = Fraction(str(fraction))
    bracket_keys = [*keys, "low", "high"]
    values = _materialize_values(df, [*keys, period], value)
    cutoffs = cutoffs.select(*keys, F.col(period).alias("until")).distinct()
    extents = materialize(values.groupBy(*keys, period).agg(*_extent_aggregates()))
    cutoff_stats = (
        null_safe_join(cutoffs, extents, keys)
        .groupBy(*keys, "until")
        .agg(
            F.sum(F.when(F.col(period) <= F.col("until"), F.col("n"))).alias("known"),
            *(
                F.sum("n").alias("n"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            ),
        )
    )
    rank = F.expr(
        f"(known * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    targets = materialize(cutoff_stats.withColumn("rank", rank).filter("known > 0"))
    resolved = []
    while True:
        resolved.append(targets.filter("low = high"))
        unresolved = Counted.of(
            targets.filter("low < high").select(*bracket_keys, "n").distinct()
        )
        if not unresolved.count:
            return union_all(resolved).selectExpr(
                *keys, f"until AS {period}", "known AS n", "low AS quantile"
            )
        bracket_values = null_safe_join(values, unresolved.as_lookup(), keys).filter(
            "value BETWEEN low AND high"
        )
        equal_width_bin = f"if(value = high, {_EXPANDING_BINS + 1}, floor((value - low) / (high - low) * {_EXPANDING_BINS}))"
        grouped = bracket_values.groupBy(
            *bracket_keys,
            F.expr(f"if(n > {MAX_BRACKET_VALUES}, {equal_width_bin}, value) AS bin"),
            period,
        )
        bin_window = Window.partitionBy(*bracket_keys, "bin")
        bins = grouped.agg(F.struct(*_extent_aggregates()).alias("own")).select(
            *(*bracket_keys, period, F.col("own.n").alias("count")),
            F.struct(
                *(
                    agg_func(f"own.{name}").over(bin_window).alias(name)
                    for name, agg_func in _BIN_EXTENT.items()
                )
            ).alias("bin"),
        )
        bins_to_date = null_safe_join(
            bins, broadcast_if_small(targets), bracket_keys
        ).filter(F.col(period) <= F.col("until"))
        bin_totals = bins_to_date.groupBy(*keys, "until", "known", "rank", "bin").agg(
            F.sum("count").alias("count")
        )
        count_below = F.sum("count").over(
            Window.partitionBy(*keys, "until").orderBy("bin")
        ) - F.col("count")
        target_bins = bin_totals.withColumn("rank", F.col("rank") - count_below).filter(
            "rank BETWEEN 1 AND count"
        )
        targets = materialize(
            target_bins.select(*keys, "until", "known", "rank", "bin.*")
        )


def compress_values(
    values: DataFrame, group: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Add ``moved``, a low-cardinality version of ``value`` with the same quantiles at the given fractions."""
    brackets = _find_brackets(values, group, fractions)
    if brackets is None:
        return values.withColumn("moved", F.col("value"))

    slots = range(2 * len(fractions))
    bound_aggs = (
        F.expr(f"max(if(slot = {slot}, {bound}, NULL)) AS _{bound}{slot}")
        for slot in slots
        for bound in ("low", "high")
    )
    with_bounds = null_safe_join(
        values,
        broadcast_if_small(brackets.groupBy(*group).agg(*bound_aggs)),
        group,
        "left",
    )
    clamped_exprs = ", ".join(
        f"if(value >= _low{slot}, least(value, _high{slot}), NULL)" for slot in slots
    )
    lower_bounds = ", ".join(f"_low{slot}" for slot in slots)
    return with_bounds.selectExpr(
        *values.columns,
        f"coalesce(greatest({clamped_exprs}), least({lower_bounds}), value) AS moved",
    )


def _snap_to_window_brackets(
    oversized_values: DataFrame,
    values: DataFrame,
    wide_months: DataFrame,
    keys: Sequence[str],
    month: str,
    fractions: Sequence[float],
    window_months: int,
) -> DataFrame:
    """Snap the ``oversized_values`` in ``wide_months`` to their windows' brackets, computed from all ``values``."""
    group_cols = [*keys, month]
    window_end = F.explode(
        F.array(*(F.add_months(month, offset) for offset in range(window_months)))
    )
    windows = Counted.of(
        wide_months.select(
            *keys, F.col(month).alias("_crowded"), window_end.alias(month)
        )
    )
    if not windows.count:
        return oversized_values
    window_values = null_safe_join(
        values.withColumn(month, window_end),
        windows.as_lookup(),
        group_cols,
        "left_semi",
    )
    brackets = null_safe_join(
        _find_brackets(window_values, group_cols, fractions),
        windows.as_lookup(),
        group_cols,
    )
    bounds = brackets.groupBy(*keys, F.col("_crowded").alias(month)).agg(
        F.collect_set(F.struct("low", "high")).alias("_bounds")
    )
    snap_down_expr = "array_max(transform(_bounds, b -> if(value >= b.low, least(value, b.high), NULL)))"
    with_bounds = null_safe_join(
        oversized_values,
        broadcast_if_small(bounds, MAX_BROADCAST_ROWS // window_months),
        group_cols,
        "left",
    )
    return with_bounds.selectExpr(
        *group_cols,
        f"coalesce({snap_down_expr}, array_min(_bounds.low), value) AS value",
    )


def _validate_fractions(fractions: Mapping[str, float]) -> list[float]:
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"need one or more fractions from 0 to 1, got {fractions}")
    return list(map(float, fractions.values()))


def _quantile_select_exprs(fractions: Mapping[str, float]) -> list[str]:
    return [f"found[{index}] AS {name}" for index, name in enumerate(fractions)]


def _materialize_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return materialize(
        df.selectExpr(*keys, f"CAST({value} AS double) AS value").filter(
            "value IS NOT NULL"
        )
    )


def _find_brackets(
    values: DataFrame, group: Sequence[str], fractions: Sequence[float]
) -> DataFrame | None:
    """Find narrow brackets for the two ranks around each fraction, or return ``None`` if no group needs refinement."""
    rank_exprs = [
        f"{round_func}((n - 1) * {fraction}D)"
        for fraction in fractions
        for round_func in ("floor", "ceil")
    ]
    extents = (
        values.groupBy(*group).agg(*_extent_aggregates()).filter(_needs_refinement())
    )
    unresolved = Counted.of(
        extents.selectExpr(
            "*", f"posexplode(array({', '.join(rank_exprs)})) AS (slot, rank)"
        )
    )
    resolved = []
    while unresolved.count:
        brackets = Counted.of(
            _refine_brackets(values, unresolved.as_lookup(), group)
        ).rows
        resolved.append(brackets.filter(~_needs_refinement()))
        unresolved = Counted.of(brackets.filter(_needs_refinement()))
    return union_all(resolved) if resolved else None


def _extent_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _needs_refinement() -> Column:
    return F.expr(f"n > {MAX_BRACKET_VALUES} AND low < high")


def _refine_brackets(
    values: DataFrame, brackets: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Narrow each bracket to the bin containing its target rank, a 0-based offset from the bracket's first value."""
    bracket_values = null_safe_join(values, brackets, group).filter(
        "value BETWEEN low AND high"
    )
    bin_index = F.expr(
        f"if(value = high, {_BINS + 1}, floor((value - low) / (high - low) * {_BINS})) AS bin"
    )
    bins = bracket_values.groupBy(*group, "slot", "rank", bin_index).agg(
        *_extent_aggregates()
    )
    count_below = F.sum("n").over(
        Window.partitionBy(*group, "slot").orderBy("bin")
    ) - F.col("n")
    return bins.withColumn("rank", F.col("rank") - count_below).filter(
        "rank >= 0 AND rank < n"
    )
