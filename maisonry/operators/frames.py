"""Common DataFrame helpers for joins, top-k, partitioning and query plan control."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, all_of
from maisonry.session import materialize

# For rows of a few short columns, this keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
# Target partition size for narrow rows; smaller partitions are not worth the task overhead.
_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Counted:
    """A materialized narrow DataFrame and its row count, so each iteration can be planned for the remaining data."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> "Counted":
        """Materialize ``df`` and count its rows in the same pass."""
        observation = Observation()
        materialized_df = materialize(
            df.observe(observation, F.count("*").alias("rows"))
        )
        count = observation.get["rows"]
        return cls(materialized_df.coalesce(1 + count // _ROWS_PER_TASK), count)

    def as_lookup(self, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
        """Return the DataFrame for use in a join, with a broadcast hint if it has at most ``max_rows`` rows."""
        return F.broadcast(self.rows) if self.count <= max_rows else self.rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join rows to an aggregate of their own groups. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution from splitting a skewed key; this join does not.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows."""
    return Counted.of(df).as_lookup(max_rows)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters read them instead of recomputing them.

    The optimizer inlines a projected expression into every filter that references it, but not a generator's output.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def task_count(df: DataFrame) -> int:
    """Return the task count for expensive stages: the session's shuffle partitions, and at least one per core."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing. A large scan is not shuffled.

    Spark splits files by bytes, but a Parquet row group cannot be split, so a scan with about one partition
    per core may still have all its rows in one of them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > 2 * cores else df.repartition(cores)
