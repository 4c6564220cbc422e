"""Least-squares price indices.

Both common index types reduce to *links* between periods: an observed log price change of ``change / weight``
from ``start`` to ``end``, weighted by ``weight``. Spark aggregates the links over the full dataset. The
remaining linear system has one unknown per period, regardless of the number of sales.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def chain_index(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a least-squares price index per ``period`` to the links, with base 100 in each key's first period.

    The index is null for periods not connected to the first by any chain of links. ``n`` sums the ``n`` of the
    links that start or end in the period; a self-link is counted once and does not affect the fit.
    """

    def fit_index(pdf: pd.DataFrame) -> pd.DataFrame:
        periods, endpoint_idx = np.unique(
            pdf[["start", "end"]].to_numpy(), return_inverse=True
        )
        weight, change, counts = np.zeros((3, len(periods), len(periods)))
        link_idx = tuple(endpoint_idx.reshape(-1, 2).T)
        weight[link_idx], change[link_idx], counts[link_idx] = (
            pdf["weight"],
            pdf["change"],
            pdf["n"],
        )
        n = counts.sum(axis=0) + counts.sum(axis=1) - counts.diagonal()
        effects = _solve_period_effects(
            weight + weight.T, change.sum(axis=0) - change.sum(axis=1)
        )
        result = {
            "period": periods,
            "n": n.astype(np.int64),
            "price_index": 100 * np.exp(effects),
        }
        return _to_keyed_pandas(result, pdf, keys)

    totals = links.groupBy(*keys, "start", "end").agg(
        *(F.sum(c).alias(c) for c in ("weight", "change", "n"))
    )
    return totals.groupBy(*keys).applyInPandas(
        fit_index,
        _build_keyed_schema(links, keys, "period int, n bigint, price_index double"),
    )


def fixed_effect_links(
    df: DataFrame, keys: Sequence[str], unit_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Compute the links for the model ``value = unit effect + period effect``, eliminating the unit effects.

    Rows are first aggregated by unit and period. Units are then hash-partitioned into shards, and each shard's
    contribution to the normal equations is computed as a product of two unit-by-period matrices.
    """

    def compute_shard_links(pdf: pd.DataFrame) -> pd.DataFrame:
        unit_idx, units = pd.factorize(pdf[unit_col], use_na_sentinel=False)
        periods, period_idx = np.unique(pdf[period_col].to_numpy(), return_inverse=True)
        counts, sums = np.zeros((2, len(units), len(periods)))
        counts[unit_idx, period_idx], sums[unit_idx, period_idx] = (
            pdf["n"],
            pdf["total"],
        )
        shares = counts / counts.sum(axis=1, keepdims=True)
        weight = shares.T @ counts
        weighted_sums = shares.T @ sums
        start, end = np.nonzero(np.triu(weight))
        result = {
            "start": periods[start],
            "end": periods[end],
            "weight": weight[start, end],
            "change": weighted_sums[start, end] - weighted_sums[end, start],
            "n": np.where(start == end, counts.sum(axis=0)[start], 0).astype(np.int64),
        }
        return _to_keyed_pandas(result, pdf, keys)

    num_shards = df.sparkSession.sparkContext.defaultParallelism
    totals = df.groupBy(*keys, unit_col, period_col).agg(
        F.count("*").alias("n"), F.sum(value_col).alias("total")
    )
    return (
        totals.withColumn("_shard", F.pmod(F.xxhash64(unit_col), F.lit(num_shards)))
        .groupBy(*keys, "_shard")
        .applyInPandas(
            compute_shard_links,
            _build_keyed_schema(
                df, keys, "start int, end int, weight double, change double, n bigint"
            ),
        )
    )


def _solve_period_effects(weight: np.ndarray, net_change: np.ndarray) -> np.ndarray:
    """Solve the normal equations (a graph Laplacian) for periods connected to the first, whose effect is fixed at 0."""
    connected = np.arange(len(weight)) == 0
    while (
        reachable := connected | (weight[connected] > 0).any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(weight.sum(axis=1)) - weight
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_change[free_idx]
    )
    return effects


def _to_keyed_pandas(
    columns: dict[str, np.ndarray], group_pdf: pd.DataFrame, keys: Sequence[str]
) -> pd.DataFrame:
    return pd.DataFrame({**{key: group_pdf[key].iloc[0] for key in keys}, **columns})


def _build_keyed_schema(
    df: DataFrame, keys: Sequence[str], columns_ddl: str
) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns_ddl)]
    )
