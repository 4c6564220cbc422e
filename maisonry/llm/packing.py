"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-length windows.

The first pass tokenises each partition in place and assigns partition-local token offsets. A prefix sum over the
partition totals then gives each document its global offset in the corpus-wide token stream. The second pass splits
documents at window boundaries. The corpus is never sorted, and tokens are not shuffled until sequences are assembled.
"""

from collections.abc import Iterator
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import (
    split_batches_by_bytes,
    array_from_bytes,
    flatten_to_bytes,
    select_id_and_text,
    lengths_to_offsets,
    concat_ranges,
)
from maisonry.llm.encoder import Encoder
from maisonry.operators.frames import MAX_BROADCAST_ROWS
from maisonry.session import changed_settings, materialize

_ID_BYTES = 4
_BATCH_BYTES = 4 << 20


def pack_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Split the token stream of ``docs`` into windows of ``length`` tokens; only the last window can be shorter.

    Each document is encoded with the given ``tokenizers`` file, without special tokens, and ``end_id`` is appended.
    The result has one boundary record per *piece*, the slice of one document within one window: ``doc_id``, ``start``
    (in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the window) and ``ids``, encoded as
    little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``. Duplicate rows are packed separately, a null ``doc_id`` is preserved,
    and other columns are ignored. Token order follows the input partitioning; the stream is materialized once, so it
    is stable across actions. Empty input returns no rows. Each text, however long, is tokenised by a single task, and
    its token IDs must fit in one row.
    """
    if length < 1:
        raise ValueError(f"length must be positive, got {length}")
    spark = docs.sparkSession
    # Workers cache broadcast values, so the encoder and its word cache are reused across tasks.
    broadcast_state = spark.sparkContext.broadcast(
        SimpleNamespace(file=Path(tokenizer_file).read_text("utf-8"), encoder=None)
    )
    tokenised = select_id_and_text(docs).mapInArrow(
        lambda batches: _tokenise_batches(batches, broadcast_state.value, end_id),
        "doc_id long, part int, local_offset long, doc_tokens long, ids binary",
    )
    with changed_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        tokenised = materialize(tokenised)

    with_offsets = tokenised.join(
        _compute_partition_offsets(tokenised), "part"
    ).selectExpr("*", "part_offset + local_offset AS first")
    sequence_id_expr = f"explode(sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length})) AS sequence_id"
    pieces = with_offsets.selectExpr("*", sequence_id_expr).selectExpr(
        "*",
        f"greatest(sequence_id * {length} - first, 0) AS start",
        f"least((sequence_id + 1) * {length} - first, doc_tokens) AS stop",
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "stop - start AS length",
        "doc_tokens",
        "sequence_id",
        f"(first + start) % {length} AS offset",
        f"substring(ids, int(start * {_ID_BYTES} + 1), int((stop - start) * {_ID_BYTES})) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_pieces` into one row per window.

    Returns ``sequence_id``, ``boundaries``, ``n_tokens`` and ``input_ids``. A short window is padded with ``pad_id``
    unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_to_bytes(sequences)
        token_counts = np.diff(byte_offsets) // _ID_BYTES
        padded_offsets = lengths_to_offsets(
            np.where(np.bitwise_count(token_counts) == 1, token_counts, length)
        )
        ids = np.full(padded_offsets[-1], pad_id, np.int32)
        ids[concat_ranges(padded_offsets[:-1], token_counts)] = data.view("<u4")
        return pa.ListArray.from_arrays(padded_offsets, ids)

    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
            "n_tokens",
            pad_sequences(
                F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
            ).alias("input_ids"),
        )
    )


def _compute_partition_offsets(tokenised: DataFrame) -> DataFrame:
    """Return each partition's starting token offset. Collects one total per first-pass task, not per document."""
    totals = (
        tokenised.groupBy("part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": totals["part"],
            "part_offset": lengths_to_offsets(totals["tokens"].to_numpy())[:-1],
        }
    )
    offsets_df = tokenised.sparkSession.createDataFrame(offsets)
    return F.broadcast(offsets_df) if len(offsets) <= MAX_BROADCAST_ROWS else offsets_df


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], worker_state: SimpleNamespace, end_id: int
) -> Iterator[pa.RecordBatch]:
    batch_offset = 0
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        worker_state.encoder = worker_state.encoder or Encoder(worker_state.file)
        ids, offsets = worker_state.encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(
                    batch.num_rows, TaskContext.get().partitionId(), np.int32
                ),
                "local_offset": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": array_from_bytes(ids.view(np.uint8), offsets * _ID_BYTES).cast(
                    pa.binary()
                ),
            }
        )
        batch_offset += offsets[-1]
