"""Remove passages that already appear in an earlier document, using suffix arrays over string collections.

A suffix array of the whole corpus is too large for one task, so the corpus is partitioned into collections that can be
indexed independently.

1. A *window* is any ``width`` consecutive bytes of a document. Its *anchor* (minimizer) is the minimum hash of its
   half-width substrings, so identical windows have identical anchors. Consecutive windows with the same anchor form a
   short *segment*.
2. Anchors are counted across the corpus. A segment whose anchor occurs in no other document cannot be a duplicate and
   is kept.
3. The remaining segments are partitioned by anchor and deduplicated. Distinct strings that still share an anchor are
   indexed column by column (see :mod:`maisonry.llm.collection_bwt`). Identical windows appear as runs of suffixes with
   a sufficiently long common prefix.
4. The spans to remove are shuffled back to their source documents.

Hashes are used only for partitioning. Matching always compares the actual bytes.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import (
    GOLDEN_GAMMA,
    array_from_bytes,
    flatten_to_bytes,
    select_id_and_text,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
)
from maisonry.llm.collection_bwt import build_suffix_index
from maisonry.llm.exact_dedup import mark_exact_duplicates
from maisonry.llm.shards import Shards, hashes_to_keys, tally
from maisonry.session import scratch_uri

_SEGMENTS_SCHEMA = "shard int, segment binary, length int, doc_id long, home int, row int, starts array<int>"
_SPANS_SCHEMA = "shard int, row int, start int, end int"
_SPAN_LIST_TYPE = "array<struct<start:long,end:long>>"
_HASH_CHUNK_BYTES = 1 << 14


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    shard_bytes: int = 4 << 20,
    crowded: int = 20_000,
    scratch: str | None = None,
) -> DataFrame:
    """Remove every window of ``width`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are computed against the original input and never span document boundaries. Repeats within a single document
    are kept. To limit skew, an anchor with more than ``crowded`` segments has its windows hash-partitioned across all
    collections, which loses no matches. Temporary index files are written under the ``scratch`` URI, which must be
    writable by PyArrow and defaults to the session's shared scratch space.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (end exclusive) and the ``kept``
    bytes, which may end mid-character. Null text is treated as empty. Rows with a null ``doc_id`` cannot be ordered and
    are dropped. Rows with the same id are not deduplicated against each other. Other columns are ignored, and empty
    input returns no rows. Each text, however long, is segmented by a single task and indexed by many.
    """
    if width < 1:
        raise ValueError(f"width must be positive, got {width}")
    scratch = scratch or scratch_uri(docs.sparkSession, "collections")
    # A later exact duplicate is matched in full and never contains a first occurrence, so it can skip indexing.
    marked_df = mark_exact_duplicates(
        select_id_and_text(docs).filter("doc_id IS NOT NULL"), keep="first"
    )
    is_duplicate = F.col("doc_id") != F.col("keep_id")

    shards = Shards.of(
        marked_df.filter(~is_duplicate).select("doc_id", "text"), shard_bytes
    )
    num_shards = shards.count
    segments_df = shards.apply_with_totals(
        lambda shard: tally(_Segments(shard, width).anchor),
        lambda shard, global_counts: _Segments(shard, width).shared(
            global_counts, crowded, num_shards
        ),
        _SEGMENTS_SCHEMA,
    )
    spans_df = shards.grouped(segments_df).applyInArrow(
        lambda collection: _find_repeated_spans(collection, width, scratch),
        _SPANS_SCHEMA,
    )
    deduped_df = shards.apply_with(
        spans_df,
        _remove_spans,
        f"doc_id long, n_bytes long, removed {_SPAN_LIST_TYPE}, kept binary",
    )
    return deduped_df.unionByName(
        _mark_fully_duplicated(marked_df.filter(is_duplicate), width)
    )


def _mark_fully_duplicated(duplicates_df: DataFrame, width: int) -> DataFrame:
    n_bytes = F.octet_length("text").cast("long")
    removed_spans = F.when(
        n_bytes >= width,
        F.array(F.struct(F.lit(0).alias("start"), n_bytes.alias("end"))),
    ).otherwise(F.array())
    kept_bytes = F.when(n_bytes >= width, "").otherwise(F.col("text")).cast("binary")
    return duplicates_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        removed_spans.cast(_SPAN_LIST_TYPE).alias("removed"),
        kept_bytes.alias("kept"),
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard deterministically so that row indices are stable across steps."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class _Segments:
    """The segments of a shard, each with a ``start`` byte offset, a count of ``windows`` and an ``anchor``."""

    def __init__(self, shard: pa.Table, width: int):
        self.shard, self.width = _sort_shard(shard), width
        self.data, self.offsets = flatten_to_bytes(self.shard["text"])
        change_points, anchors = _find_anchor_changes(self.data, width)
        past_last_window = np.maximum(self.offsets[1:] - width + 1, self.offsets[:-1])
        boundaries = np.sort(
            np.concatenate([change_points, self.offsets, past_last_window])
        )
        boundaries = boundaries[run_start_mask(boundaries)]
        in_bounds = boundaries[:-1] < past_last_window[self.row_at(boundaries[:-1])]
        starts = boundaries[:-1][in_bounds]
        # Only periodic text keeps the same anchor after the anchor's substring has slid out of the window.
        run_idx, self.start, self.windows = _split_runs(
            starts, np.diff(boundaries)[in_bounds], width // 2 + 1
        )
        self.anchor = anchors[np.searchsorted(change_points, starts, "right") - 1][
            run_idx
        ]

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def shared(
        self, global_counts: np.ndarray, crowded: int, num_collections: int
    ) -> pa.Table:
        """Return the segments that may also occur in another row, keyed by target collection.

        The bytes of identical segments are emitted only for the shard's first document that contains them. Occurrences
        in its later documents are known duplicates, so they are shuffled without their bytes.
        """
        _, anchor_idx, local_counts = np.unique(
            self.anchor, return_inverse=True, return_counts=True
        )
        row_idx = self.row_at(self.start)
        representative_row = np.empty(len(local_counts), np.int64)
        representative_row[anchor_idx] = row_idx
        in_multiple_rows = (global_counts > local_counts) | (
            np.bincount(
                anchor_idx, row_idx != representative_row[anchor_idx], len(local_counts)
            )
            > 0
        )
        is_candidate = in_multiple_rows[anchor_idx]
        target = np.where(
            global_counts[anchor_idx] > crowded,
            -1,
            (self.anchor % np.uint64(num_collections)).astype(np.int64),
        )

        raw_bytes = self.data.tobytes()
        doc_ids = self.shard["doc_id"].to_pylist()
        offsets = self.offsets.tolist()
        source_shard = self.shard["shard"][0].as_py()
        first_doc_ids, starts_by_key = {}, {}
        columns = (
            values[is_candidate].tolist()
            for values in (self.start, self.windows, row_idx, target)
        )
        for start, num_windows, row_idx, target in zip(*columns):
            length = self.width if target < 0 else self.width + num_windows - 1
            for pos in range(start, start + num_windows) if target < 0 else (start,):
                segment = raw_bytes[pos : pos + length]
                if (
                    first_doc_ids.setdefault(segment, doc_ids[row_idx])
                    < doc_ids[row_idx]
                ):
                    key = source_shard, None, length, row_idx
                else:
                    key = (
                        zlib.crc32(segment) % num_collections if target < 0 else target,
                        segment,
                        length,
                        row_idx,
                    )
                starts_by_key.setdefault(key, []).append(pos - offsets[row_idx])

        targets, segments, lengths, row_indices = (
            zip(*starts_by_key) if starts_by_key else ((),) * 4
        )
        row_indices = pa.array(row_indices, pa.int32())
        return pa.table(
            {
                "shard": pa.array(targets, pa.int32()),
                "segment": pa.array(segments, pa.binary()),
                "length": pa.array(lengths, pa.int32()),
                "doc_id": self.shard["doc_id"].take(row_indices),
                "home": self.shard["shard"].take(row_indices),
                "row": row_indices,
                "starts": pa.array(list(starts_by_key.values()), pa.list_(pa.int32())),
            }
        )


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows whose anchor differs from the previous window's."""
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)
    ngram_size = (width + 1) // 2
    chunk_results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for chunk_start in range(0, len(data) - width + 1, _HASH_CHUNK_BYTES):
        hashes = byte_hashes[
            data[chunk_start : chunk_start + _HASH_CHUNK_BYTES + width - 1]
        ]
        for level, step in enumerate(_doubling_steps(ngram_size)):
            hashes = (
                hashes[:-step] * (byte_hashes[level] | np.uint64(1)) + hashes[step:]
            )
        for step in _doubling_steps(width - ngram_size + 1):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        change_points = np.flatnonzero(run_start_mask(hashes))
        chunk_results.append((change_points + chunk_start, hashes[change_points]))
    change_points, hashes = map(np.concatenate, zip(*chunk_results))
    is_change = run_start_mask(hashes)
    return change_points[is_change], hashes_to_keys(mix64(hashes[is_change]))


def _doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that grow a sliding window from 1 to ``window_size``, at most doubling it at each step."""
    return [
        min(1 << level, window_size - (1 << level))
        for level in range((window_size - 1).bit_length())
    ]


def _split_runs(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_length`` and return each chunk's run index, start and length."""
    num_chunks = (lengths + max_length - 1) // max_length
    run_idx = np.repeat(np.arange(len(starts)), num_chunks)
    chunk_offsets = concat_ranges(np.zeros_like(num_chunks), num_chunks) * max_length
    return (
        run_idx,
        starts[run_idx] + chunk_offsets,
        np.minimum(lengths[run_idx] - chunk_offsets, max_length),
    )


def _find_repeated_spans(collection: pa.Table, width: int, scratch: str) -> pa.Table:
    """Return the spans to remove for a collection.

    Segments are short enough that the repeated windows of each always form a single span.
    """
    lengths = collection["length"].to_numpy().astype(np.int64)
    span_starts = np.zeros_like(lengths)
    span_ends = lengths.copy()
    is_unresolved = collection["segment"].is_valid().to_numpy()
    if is_unresolved.any():
        encoded = collection["segment"].drop_null().combine_chunks().dictionary_encode()
        segment_idx = encoded.indices.to_numpy()
        doc_ids = collection["doc_id"].to_numpy()[is_unresolved]
        first_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
        np.minimum.at(first_doc_ids, segment_idx, doc_ids)
        min_doc_ids, window_offsets = _find_min_doc_ids(
            encoded.dictionary, first_doc_ids, width, scratch
        )

        num_windows = lengths[is_unresolved] - width + 1
        is_duplicate = min_doc_ids[
            concat_ranges(window_offsets[segment_idx], num_windows)
        ] < np.repeat(doc_ids, num_windows)
        window_pos = concat_ranges(np.zeros_like(num_windows), num_windows)
        group_starts = lengths_to_offsets(num_windows)[:-1]
        span_starts[is_unresolved] = np.minimum.reduceat(
            np.where(is_duplicate, window_pos, lengths.max()), group_starts
        )
        span_ends[is_unresolved] = np.maximum.reduceat(
            np.where(is_duplicate, window_pos + width, 0), group_starts
        )

    start_lists = collection["starts"].combine_chunks()
    parent_idx = start_lists.value_parent_indices().to_numpy()
    segment_starts = start_lists.flatten().to_numpy()
    spans = {
        "shard": collection["home"].take(parent_idx),
        "row": collection["row"].take(parent_idx),
        "start": (segment_starts + span_starts[parent_idx]).astype(np.int32),
        "end": (segment_starts + span_ends[parent_idx]).astype(np.int32),
    }
    return pa.table(spans).filter((span_starts < span_ends)[parent_idx])


def _find_min_doc_ids(
    segments: pa.Array, first_doc_ids: np.ndarray, width: int, scratch: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest ``doc_id`` containing each window, and the offset of each segment's first window."""
    data, offsets = flatten_to_bytes(segments)
    num_windows = np.diff(offsets) - width + 1
    min_doc_ids = np.repeat(first_doc_ids, num_windows)
    window_offsets = lengths_to_offsets(num_windows)
    candidates = _find_shared_anchor_segments(data, offsets, width)
    index = build_suffix_index(*flatten_to_bytes(segments.take(candidates)), scratch)
    is_window = index.length >= width
    segment_idx = candidates[index.string[is_window]]
    is_run_start = index.lcp[is_window] < width
    run_min_ids = np.minimum.reduceat(
        first_doc_ids[segment_idx], np.flatnonzero(is_run_start)
    )
    min_doc_ids[
        window_offsets[segment_idx + 1] - 1 - (index.length[is_window] - width)
    ] = run_min_ids[np.cumsum(is_run_start) - 1]
    return min_doc_ids, window_offsets


def _find_shared_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of segments that share an anchor. Only these can have a window in common with another."""
    change_points, anchors = _find_anchor_changes(data, width)
    segment_anchors = anchors[np.searchsorted(change_points, offsets[:-1], "right") - 1]
    _, anchor_idx, counts = np.unique(
        segment_anchors, return_inverse=True, return_counts=True
    )
    return np.flatnonzero(counts[anchor_idx] > 1)


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    shard = _sort_shard(shard)
    data, offsets = flatten_to_bytes(shard["text"])
    # Pad each document by one position so that spans from adjacent documents are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(spans[name].to_numpy() + padded_offsets[spans["row"].to_numpy()])
        for name in ("start", "end")
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    row_idx = np.searchsorted(padded_offsets, starts, "right") - 1

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts - row_idx, ends - starts)] = False
    span_offsets = np.searchsorted(starts, padded_offsets)
    removed_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
            "kept": array_from_bytes(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ).cast(pa.binary()),
        }
    )
