"""SHA-256 checksums of texts that are split across rows and may be too large for a single row."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 10_000


def sha256_by_key(
    pieces_df: DataFrame, key_col: str, order_col: str, separator: str
) -> DataFrame:
    """Compute each key's lowercase hex ``sha256`` over its non-null ``piece`` values, joined in ``order_col`` order.

    SHA-256 cannot be partially aggregated, so each key's pieces stream through one task, after a sort that can spill.
    """
    schema = pieces_df.selectExpr(key_col, "piece AS sha256").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key_col].to_pylist(), batch["piece"])
        )
        for key, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, piece) in enumerate(group):
                digest.update(separator.encode() if i else b"")
                digest.update(piece.as_buffer())
            yield key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(hash_groups(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    sorted_df = (
        pieces_df.select(key_col, order_col, "piece")
        .repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
    )
    return sorted_df.mapInArrow(hash_partition, schema)
