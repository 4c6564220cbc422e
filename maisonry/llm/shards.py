"""Split a corpus into balanced shards and compute global counts of their keys.

Some operators need a global count for nearly every word position. Shuffling one row per key would move several times
the size of the text. Instead, each shard pre-aggregates its keys and sends one compressed, sorted run to each hash
partition. The partition merges its runs into its slice of the count table, joins the runs to that table, and returns
the totals in request order, without the keys. Each sender sends a key to a partition at most once, regardless of the
key's frequency.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from maisonry.llm.batches import lengths_to_offsets, run_start_mask
from maisonry.operators.frames import Counted

KEY_BITS = 56
# Above this many partitions, runs become too short to compress, so counts are aggregated in multiple levels instead.
MAX_FAN_OUT = 8192

# Duplicate rows are distributed round-robin if they would fill more than this fraction of a shard.
_SKEW_THRESHOLD = 0.25
_COPIES_AT_ONCE = 100_000
_RUNS_SCHEMA = "shard int, sender int, keys binary, counts binary"
_TOTALS_SCHEMA = "shard int, sender int, totals binary"

KeyCounts = tuple[np.ndarray, np.ndarray]


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Return the leading ``KEY_BITS`` bits of well-mixed 64-bit hashes."""
    return hashes >> np.uint64(64 - KEY_BITS)


def tally(keys: np.ndarray) -> KeyCounts:
    """Return the distinct keys in ascending order, and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


@dataclass(frozen=True)
class Shards:
    """Rows with a ``shard`` ID in ``[0, count)``. All steps of a query reuse a single shuffle of these rows."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts_df: DataFrame, shard_bytes: int) -> "Shards":
        """Create shards of about ``shard_bytes`` of ``text`` each, with at least one shard per core."""
        num_cores = texts_df.sparkSession.sparkContext.defaultParallelism
        return cls.deal(texts_df, F.octet_length("text") + 8, shard_bytes, num_cores)

    @classmethod
    def deal(
        cls, df: DataFrame, weight: Column, capacity: int, min_shards: int = 1
    ) -> "Shards":
        """Partition rows into at least ``min_shards`` shards, each with a total ``weight`` up to about ``capacity``.

        Rows are assigned by hash, so shards are deterministic when Spark recomputes them. Duplicate rows share a
        hash; when they would cause skew, they are counted and their copies are distributed round-robin.
        """
        hashed_df, observation = (
            df.withColumn("draw", F.xxhash64(*df.columns)),
            Observation(),
        )
        weights_df = hashed_df.groupBy("draw").agg(
            F.count("*").alias("copies"), F.sum(weight).alias("load")
        )
        weights_df = weights_df.observe(observation, F.sum("load").alias("total"))
        skewed_hashes = Counted.of(
            weights_df.filter(
                (F.col("copies") > 1) & (F.col("load") > _SKEW_THRESHOLD * capacity)
            ).select("draw")
        )
        num_shards = max(
            min_shards, math.ceil((observation.get.get("total") or 0) / capacity)
        )
        if skewed_hashes.count:
            unskewed_df, skewed_df = (
                hashed_df.join(skewed_hashes.as_lookup(), "draw", how)
                for how in ("left_anti", "left_semi")
            )
            hashed_df = unskewed_df.unionByName(
                _salt_duplicate_rows(skewed_df, num_shards)
            )
        return cls(
            hashed_df.select(
                *df.columns,
                F.pmod("draw", F.lit(num_shards)).cast("int").alias("shard"),
            ),
            num_shards,
        )

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group any DataFrame by its ``shard`` column, assigning shards to partitions round-robin."""
        return df.repartitionById(
            min(_get_num_partitions(df), self.count), "shard"
        ).groupBy("shard")

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` by ``shard``, and call ``func`` with each shard's rows from both sides."""
        return (
            self.grouped(self.rows)
            .cogroup(self.grouped(other))
            .applyInArrow(func, schema)
        )

    def apply_with_totals(
        self,
        count_keys: Callable[[pa.Table], KeyCounts],
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> DataFrame:
        """Call ``func`` with each shard's rows and the global count of each of its keys.

        ``count_keys`` must return a shard's distinct keys in ascending order, with their local counts. Totals are
        passed in the same order.
        """
        num_levels = max(1, math.ceil(math.log(self.count, max_fan_out)))
        route = _Route(math.ceil(self.count ** (1 / num_levels)), num_levels)
        runs_df = self.grouped(self.rows).applyInArrow(
            lambda rows: route.split(rows, *count_keys(rows)), _RUNS_SCHEMA
        )
        return self.apply_with(
            self._totals(runs_df, route),
            lambda rows, responses: func(rows, _concat_totals(responses)),
            schema,
        )

    def _totals(self, runs_df: DataFrame, route: "_Route") -> DataFrame:
        """Return global totals for each run. Intermediate levels forward their partial sums to the next level."""
        partitions = self.grouped(runs_df)
        if route.level == route.levels:
            return partitions.applyInArrow(
                lambda runs: _lookup_sender_totals(runs, None), _TOTALS_SCHEMA
            )
        next_route = _Route(route.fan_out, route.levels, route.level + 1)
        partial_sums_df = partitions.applyInArrow(
            lambda runs: next_route.split(runs, *_build_count_table(runs)[:2]),
            _RUNS_SCHEMA,
        )
        grouped_responses = self.grouped(self._totals(partial_sums_df, next_route))
        return partitions.cogroup(grouped_responses).applyInArrow(
            lambda runs, responses: _lookup_sender_totals(
                runs, _concat_totals(responses)
            ),
            _TOTALS_SCHEMA,
        )


def _get_num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _salt_duplicate_rows(crowded: DataFrame, num_shards: int) -> DataFrame:
    """Salt duplicate rows with consecutive ``draw`` values. Copies are generated in blocks, spread across tasks."""
    blocks_df = crowded.groupBy(*crowded.columns).agg(F.count("*").alias("copies"))
    blocks_df = blocks_df.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_AT_ONCE}L)) AS first_turn"
    )
    salt_expr = f"explode(sequence(first_turn, least(first_turn + {_COPIES_AT_ONCE}, copies) - 1)) AS turn"
    copies_df = blocks_df.repartition(
        _get_num_partitions(blocks_df), "draw", "first_turn"
    ).selectExpr("*", salt_expr)
    return copies_df.withColumn(
        "draw", F.col("draw") % num_shards + F.col("turn")
    ).select(*crowded.columns)


@dataclass(frozen=True)
class _Route:
    """Routes keys to partitions. Each level replaces one base-``fan_out`` digit of the shard ID with a key digit."""

    fan_out: int
    levels: int
    level: int = 1

    def split(self, rows: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Split the keys and counts of the shard holding ``rows`` into one compressed run per target partition."""
        sender = rows["shard"][0].as_py()
        place_value = self.fan_out ** (self.levels - self.level)
        range_width = (2**KEY_BITS // self.fan_out**self.levels + 1) * place_value
        run_starts = np.flatnonzero(
            run_start_mask(keys // np.uint64(range_width))
        ).tolist()
        runs = [
            slice(start, stop)
            for start, stop in zip(run_starts, [*run_starts[1:], len(keys)])
        ]
        digits = [
            int(keys[start]) // range_width % self.fan_out for start in run_starts
        ]
        targets = [
            sender + (digit - sender // place_value % self.fan_out) * place_value
            for digit in digits
        ]
        return pa.table(
            {
                "shard": pa.array(targets, pa.int32()),
                "sender": pa.array([sender] * len(runs), pa.int32()),
                "keys": _compress_arrays(
                    np.diff(keys[run], prepend=np.uint64(0)) for run in runs
                ),
                "counts": _compress_arrays(counts[run] for run in runs),
            }
        )


def _build_count_table(
    runs: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys across runs, their summed counts, and each run's row indices into that table."""
    keys = [np.cumsum(deltas) for deltas in _decompress_arrays(runs["keys"])]
    run_offsets = lengths_to_offsets([len(run) for run in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    is_first = run_start_mask(keys)
    row_indices = np.empty(len(order), np.int32)
    row_indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
    counts = np.concatenate(_decompress_arrays(runs["counts"]))[order]
    return (
        keys[is_first],
        np.add.reduceat(counts, np.flatnonzero(is_first)),
        np.split(row_indices, run_offsets[1:-1]),
    )


def _lookup_sender_totals(runs: pa.Table, totals: np.ndarray | None) -> pa.Table:
    """Look up each sender's keys in the next level's ``totals``, or in this partition's sums if it is None."""
    _, local_sums, indices_by_run = _build_count_table(runs)
    totals = local_sums if totals is None else totals
    compressed = _compress_arrays(totals[row_indices] for row_indices in indices_by_run)
    return pa.table(
        {"shard": runs["sender"], "sender": runs["shard"], "totals": compressed}
    )


def _concat_totals(responses: pa.Table) -> np.ndarray:
    """Decompress the returned totals and concatenate them in key order."""
    parts = _decompress_arrays(responses.sort_by("sender")["totals"])
    return np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)


def _compress_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Compress integer arrays one byte plane at a time, so that unused high bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    blobs = []
    for values in arrays:
        planes = np.ascontiguousarray(
            values.astype("<u8").view(np.uint8).reshape(-1, 8).T
        )
        stream = compressor.compressobj(size=planes.size)
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        blobs.append(b"".join([*blocks, stream.flush()]))
    return pa.array(blobs, pa.binary())


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(blob), np.uint8).reshape(8, -1)
        for blob in column.to_pylist()
    )
    return [np.ascontiguousarray(plane.T).view("<u8").ravel() for plane in planes]
