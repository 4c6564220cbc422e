"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter with two bit planes: bits set at least once, and bits set at least twice. Each
task builds a partial filter of the 64-bit words that its rows hash to. These are merged per slice, so the full filter
is never held on one node. Only the second plane is needed afterwards. It is sparse, so it is folded to a bounded size
and broadcast. In the second pass, a row whose bits are not all set in that plane is guaranteed unique and skips the
shuffle. The remaining rows are grouped by SHA-256, so a false positive costs a shuffled row but never changes the result.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import (
    array_from_bytes,
    flatten_to_bytes,
    run_start_mask,
    mix64,
)
from maisonry.operators.frames import broadcast_if_small, null_safe_join
from maisonry.session import materialize

# Each hash sets one bit in each 16-bit quarter of a single 64-bit word.
_BITS_PER_HASH = 4
_WORDS_PER_SLICE = 1 << 20
_HASHES_PER_CHUNK = 1 << 20
_MAX_BROADCAST_GROUPS = 250_000
_FILTER_WORD_DTYPE = np.dtype([("index", "<u8"), ("once", "<u8"), ("twice", "<u8")])
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["first", "last"] = "last",
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row, replacing any such existing columns.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the row with the largest
    ``doc_id``, or the smallest with ``keep="first"``. Non-null ids take priority over null ids. Exactly one row per
    group is kept, even when rows are identical. Texts are hashed in full. Empty input produces empty output.

    ``max_filter_bytes`` caps the size of the broadcast filter. Allow about two bytes per duplicated text; with less,
    the false positive rate rises and more unique rows are shuffled.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', got {keep!r}")
    docs = docs.drop(*_DEDUP_COLUMNS)
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256).alias("text_sha256")
    is_candidate = _build_duplicate_filter(docs, F.xxhash64(text), max_filter_bytes)

    singleton_cols = (
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    unique_df = docs.filter(~is_candidate).select("*", *singleton_cols, digest)

    row_id = F.monotonically_increasing_id().alias("serial")
    candidates_df = materialize(
        docs.filter(is_candidate).select(
            F.struct("*").alias("row"), "doc_id", row_id, digest
        )
    )
    agg_func, null_sort_key = (
        (F.max, F.isnotnull("doc_id"))
        if keep == "last"
        else (F.min, F.isnull("doc_id"))
    )
    survivor = agg_func(F.struct(null_sort_key, "doc_id", "serial")).alias("winner")
    groups_df = candidates_df.groupBy("text_sha256").agg(
        survivor, F.count("*").alias("group_size")
    )
    groups_df = broadcast_if_small(groups_df, _MAX_BROADCAST_GROUPS)
    dedup_cols = (
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        F.expr("serial = winner.serial").alias("kept"),
    )
    marked_df = null_safe_join(
        candidates_df, groups_df, ["text_sha256"], "left"
    ).select("row.*", *dedup_cols, "text_sha256")
    return unique_df.union(marked_df)


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["first", "last"] = "last"
) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, with the input columns unchanged."""
    # Temporarily rename the other columns by position to avoid collisions with the added dedup columns.
    aliases = [f"_{i}" for i in range(len(docs.columns))]
    temp_names = [
        name if name.lower() in ("doc_id", "text") else alias
        for name, alias in zip(docs.columns, aliases)
    ]
    return (
        mark_exact_duplicates(docs.toDF(*temp_names), keep)
        .filter("kept")
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def _build_duplicate_filter(
    df: DataFrame, fingerprint: Column, max_bytes: int
) -> Column:
    """Build a predicate that is true for every duplicated fingerprint in ``df``, with few false positives."""
    num_words = 1 << max(df.count(), 1).bit_length()
    partials_df = df.select(fingerprint).mapInArrow(
        lambda batches: _build_partial_filter(batches, num_words),
        "slice long, words binary",
    )
    merged_df = materialize(
        partials_df.groupBy("slice").applyInArrow(
            _merge_filter_slice, "index long, twice long"
        )
    )

    # Both sizes are powers of two, so after folding each hash still maps to the word that holds its bits.
    folded_size = min(
        num_words,
        1 << merged_df.count().bit_length(),
        1 << max(max_bytes // 8, 1).bit_length() - 1,
    )
    folded_words = (
        merged_df.groupBy((F.col("index") % folded_size).alias("index"))
        .agg(F.bit_or("twice").alias("twice"))
        .toArrow()
    )
    bit_plane = np.zeros(folded_size, np.uint64)
    bit_plane[folded_words["index"].to_numpy()] = (
        folded_words["twice"].to_numpy().view(np.uint64)
    )
    broadcast_filter = df.sparkSession.sparkContext.broadcast(bit_plane)

    @F.arrow_udf("boolean")
    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        word_indices, masks = _locate_filter_bits(hashes.to_numpy(), folded_size)
        return pa.array(broadcast_filter.value[word_indices] & masks == masks)

    return might_be_duplicate(fingerprint)


def _locate_filter_bits(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and bit mask for each hash."""
    hashes = hashes.view(np.uint64)
    mixed = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for bit_offset in np.arange(0, 64, 64 // _BITS_PER_HASH, dtype=np.uint64):
        masks |= np.uint64(1) << bit_offset + (mixed >> bit_offset) % np.uint64(
            64 // _BITS_PER_HASH
        )
    return hashes % np.uint64(num_words), masks


def _build_partial_filter(
    batches: Iterator[pa.RecordBatch], num_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the filter words set by a partition, one row per slice and chunk. Duplicates are combined map-side."""
    pending = []
    for batch in batches:
        words = np.zeros(batch.num_rows, _FILTER_WORD_DTYPE)
        words["index"], words["once"] = _locate_filter_bits(
            batch[0].to_numpy(), num_words
        )
        pending.append(words)
        if sum(map(len, pending)) >= _HASHES_PER_CHUNK:
            yield _pack_filter_slices(_merge_filter_words(pending))
            pending = []
    yield _pack_filter_slices(_merge_filter_words(pending))


def _merge_filter_words(parts: list[np.ndarray]) -> np.ndarray:
    """Merge words by index. A ``twice`` bit is set if any input has it, or if two inputs share that ``once`` bit."""
    words = np.concatenate([np.zeros(0, _FILTER_WORD_DTYPE), *parts])
    words = words[np.argsort(words["index"])]
    while not (is_run_start := run_start_mask(words["index"])).all():
        position = np.arange(len(words))
        is_right = (position - np.maximum.accumulate(position * is_run_start)) % 2 == 1
        right_words = words[is_right]
        left_indices = np.flatnonzero(is_right) - 1
        words["twice"][left_indices] |= (
            right_words["twice"] | words["once"][left_indices] & right_words["once"]
        )
        words["once"][left_indices] |= right_words["once"]
        words = words[~is_right]
    return words


def _pack_filter_slices(words: np.ndarray) -> pa.RecordBatch:
    slice_ids = (words["index"] // np.uint64(_WORDS_PER_SLICE)).astype(np.int64)
    slice_starts = np.flatnonzero(run_start_mask(slice_ids))
    packed = array_from_bytes(
        words.view(np.uint8),
        np.append(slice_starts, len(words)) * _FILTER_WORD_DTYPE.itemsize,
    )
    return pa.record_batch(
        {"slice": slice_ids[slice_starts], "words": packed.cast(pa.binary())}
    )


def _merge_filter_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a slice's partial filters, keeping only words with enough ``twice`` bits to match a duplicate hash."""
    parts = []
    for batch in batches:
        parts.append(flatten_to_bytes(batch["words"])[0].view(_FILTER_WORD_DTYPE))
        if sum(map(len, parts)) >= 2 * _WORDS_PER_SLICE:
            parts = [_merge_filter_words(parts)]
    words = _merge_filter_words(parts)
    words = words[np.bitwise_count(words["twice"]) >= _BITS_PER_HASH]
    yield pa.record_batch(
        {name: words[name].astype(np.int64) for name in ("index", "twice")}
    )
