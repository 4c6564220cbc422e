"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of a collection of short strings.

The arrays are built column by column, following Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets" (2012). Passes run from the last column to the first, and each inserts the
suffixes that start in its column, adding one symbol per string. Short strings therefore enter in later passes, which
avoids copying their records through passes that add nothing to them. Each pass streams the partial arrays from one
file, merges in the new symbols, and streams the result to the next file. Apart from the strings themselves, it keeps
only one chunk and a few integers per string in memory.
"""

import uuid
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs

from maisonry.llm.batches import lengths_to_offsets

# Sentinel that precedes the first symbol of each string. This byte never occurs in UTF-8.
START_SYMBOL = 0xFF
# Records are sorted by a packed 32-bit key: symbol, row within the chunk, and a low bit that flags new records.
_ROW_BITS = 23


@dataclass(frozen=True)
class SuffixIndex:
    """Arrays with one entry per suffix, including empty suffixes, in sorted order. Ties are broken by string index."""

    bwt: np.ndarray
    lcp: np.ndarray
    string: np.ndarray
    length: np.ndarray


def build_suffix_index(
    data: np.ndarray, offsets: np.ndarray, scratch_uri: str, chunk_rows: int = 1 << 18
) -> SuffixIndex:
    """Index the strings ``data[offsets[i]:offsets[i + 1]]``, which must not contain the byte ``START_SYMBOL``.

    Intermediate files are written to a temporary directory under ``scratch_uri``, which is deleted afterwards.
    """
    if not 0 < chunk_rows <= 1 << _ROW_BITS:
        raise ValueError(
            f"a chunk must have from 1 to {1 << _ROW_BITS} rows, got {chunk_rows}"
        )
    fs, root = pyarrow.fs.FileSystem.from_uri(scratch_uri)
    temp_dir = f"{root}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        records = _insert_columns(data, offsets, fs, temp_dir, chunk_rows)
    finally:
        fs.delete_dir(temp_dir)
    bwt = records.astype(np.uint8)
    return SuffixIndex(bwt, records >> 8, *_build_suffix_array(bwt, len(offsets) - 1))


def _insert_columns(
    data: np.ndarray,
    offsets: np.ndarray,
    fs: pyarrow.fs.FileSystem,
    temp_dir: str,
    chunk_rows: int,
) -> np.ndarray:
    """Run all insertion passes and return one record per suffix, packed as ``lcp << 8 | bwt_symbol``."""
    lengths = np.diff(offsets)
    max_length = int(lengths.max(initial=0))
    record_dtype = np.dtype(np.uint16 if max_length < 255 else np.uint32)
    string_ids = np.zeros(0, np.int64)
    updates = _PassUpdates(string_ids, string_ids, string_ids)
    symbol_counts = np.zeros(256, np.int64)
    num_rows = 0
    fs.open_output_stream(f"{temp_dir}/{max_length + 1}").close()
    for column in range(max_length, -1, -1):
        # Insert the empty suffixes of the strings that end at this column. They sort before all non-empty suffixes.
        string_ids = np.append(np.flatnonzero(lengths == column), string_ids)
        empty_suffix_rows = np.flatnonzero(lengths[lengths >= column] == column)
        updates = replace(
            updates, new_rows=np.append(empty_suffix_rows, updates.new_rows)
        )
        symbols = (
            data[offsets[string_ids] + column - 1]
            if column
            else np.full(len(string_ids), START_SYMBOL, np.uint8)
        )
        symbol_counts += np.bincount(symbols, minlength=256)
        num_rows += len(string_ids)
        scanner = _PassScanner(
            np.count_nonzero(lengths >= column - 1)
            + lengths_to_offsets(symbol_counts)[:-1]
        )
        with fs.open_input_stream(f"{temp_dir}/{column + 1}") as source:
            with fs.open_output_stream(f"{temp_dir}/{column}") as sink:
                for start in range(0, num_rows, chunk_rows):
                    records, is_new = updates.merged(
                        source,
                        record_dtype,
                        symbols,
                        start,
                        min(num_rows, start + chunk_rows),
                    )
                    sink.write(records.view(np.uint8))
                    if column:
                        scanner.advance(records, is_new)
        fs.delete_file(f"{temp_dir}/{column + 1}")
        string_ids = string_ids[np.argsort(symbols, kind="stable")]
        updates = scanner.changes()
    with fs.open_input_stream(f"{temp_dir}/0") as source:
        return np.frombuffer(source.read(), record_dtype)


@dataclass(frozen=True)
class _PassUpdates:
    """Updates for one pass: the rows of the new suffixes and the LCP values to set. Rows are in ascending order."""

    new_rows: np.ndarray
    lcp_rows: np.ndarray
    lcp_values: np.ndarray

    def merged(
        self,
        source: pa.NativeFile,
        record_dtype: np.dtype,
        symbols: np.ndarray,
        start: int,
        end: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the updates with the next records in ``source``. Return rows ``[start, end)`` and a new-row mask."""
        inserted = slice(*np.searchsorted(self.new_rows, [start, end]))
        is_new = np.zeros(end - start, bool)
        is_new[self.new_rows[inserted] - start] = True
        records = np.empty(end - start, record_dtype)
        num_existing = end - start - (inserted.stop - inserted.start)
        records[~is_new] = np.frombuffer(
            source.read(num_existing * record_dtype.itemsize), record_dtype
        )
        records[self.new_rows[inserted] - start] = symbols[inserted]
        updated = slice(*np.searchsorted(self.lcp_rows, [start, end]))
        rows = self.lcp_rows[updated] - start
        records[rows] = self.lcp_values[updated] << 8 | records[rows] & 0xFF
        return records, is_new


class _PassScanner:
    """Computes the updates for the next pass while streaming the records of the current one.

    By the LF mapping, the k-th occurrence of a symbol maps to the k-th suffix that starts with it. Two consecutive
    occurrences map to adjacent suffixes, whose LCP is one more than the minimum LCP between the two occurrences.
    """

    def __init__(self, first_rows: np.ndarray):
        self.next_row = first_rows
        self.least_since = np.full(256, -1)
        self.found = [[np.zeros(0, np.int64)] * 3]

    def advance(self, records: np.ndarray, is_new: np.ndarray) -> None:
        keys = records.astype(np.uint32) << _ROW_BITS + 1
        keys |= np.arange(0, 2 * len(records), 2, np.uint32)
        keys |= is_new
        keys.sort()
        bounds = keys.searchsorted(np.arange(256, dtype=np.uint32) << _ROW_BITS + 1)
        present_symbols = np.flatnonzero(np.diff(bounds))

        def get_next_rows(key_indices: np.ndarray) -> np.ndarray:
            return (keys[key_indices] >> 1 & (1 << _ROW_BITS) - 1).astype(np.int64) + 1

        is_new = (keys[: bounds[START_SYMBOL]].astype(np.uint8) & 1).view(bool)
        changed = is_new.copy()
        changed[1:] |= is_new[:-1]
        changed[bounds[present_symbols]] = True
        changed = np.flatnonzero(changed)
        symbol_starts = changed.searchsorted(bounds[present_symbols])
        range_starts = get_next_rows(changed - 1)
        range_starts[symbol_starts] = 0
        lcp_table = _RangeMinSparseTable(
            (records >> 8).astype(np.uint8 if records.dtype == np.uint16 else np.uint32)
        )
        min_lcp = lcp_table.least(range_starts, get_next_rows(changed))
        min_lcp[symbol_starts] = np.minimum(
            min_lcp[symbol_starts], self.least_since[present_symbols]
        )
        rows = (
            np.repeat(
                (self.next_row - bounds)[present_symbols],
                np.diff(symbol_starts, append=len(changed)),
            )
            + changed
        )
        self.found.append([rows[is_new[changed]], rows, min_lcp + 1])

        self.least_since = np.minimum(self.least_since, records.min() >> 8)
        self.least_since[present_symbols] = lcp_table.least(
            get_next_rows(bounds[present_symbols + 1] - 1), len(records) + 1
        )
        self.next_row[:START_SYMBOL] += np.diff(bounds)

    def changes(self) -> _PassUpdates:
        new_rows, lcp_rows, lcp_values = map(np.concatenate, zip(*self.found))
        packed = np.sort(lcp_rows << 24 | lcp_values)
        return _PassUpdates(np.sort(new_rows), packed >> 24, packed & 0xFFFFFF)


class _RangeMinSparseTable:
    """Sparse table for range minimum queries. Level ``k`` stores the minimum of each window of ``2**k`` values.

    Any range is covered by two such windows. The dtype's maximum is appended as a sentinel, so that the range after
    the last value is not empty.
    """

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        self.table = np.empty((size.bit_length(), size), values.dtype)
        self.table[0, :-1], self.table[0, -1] = values, np.iinfo(values.dtype).max
        for level, (current_level, next_level) in enumerate(pairwise(self.table)):
            step = 1 << level
            size -= step
            np.minimum(
                current_level[:size],
                current_level[step : step + size],
                out=next_level[:size],
            )

    def least(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Return the minimum of each half-open range ``[start, end)``."""
        levels = np.frexp((ends - starts).astype(np.float32))[1].astype(np.int64) - 1
        level_offsets = levels * self.table.shape[1]
        flat = self.table.ravel()
        return np.minimum(
            flat[level_offsets + starts], flat[level_offsets + ends - (1 << levels)]
        ).astype(np.int64)


def _build_suffix_array(
    bwt: np.ndarray, num_strings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and length of every suffix by following the LF mapping from the empty suffixes."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        num_strings, num_strings + len(bwt), dtype=np.int32
    )
    suffix_string_ids = np.empty(len(bwt), np.int32)
    suffix_lengths = np.empty(len(bwt), np.int32)
    rows = string_ids = np.arange(num_strings)
    length = 0
    while len(rows):
        suffix_string_ids[rows], suffix_lengths[rows] = string_ids, length
        has_more = bwt[rows] != START_SYMBOL
        rows = lf_mapping[rows[has_more]]
        string_ids = string_ids[has_more]
        length = length + 1
    return suffix_string_ids, suffix_lengths
