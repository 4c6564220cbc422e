"""Small Arrow and NumPy helpers for working on a batch of texts inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Odd, with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """A text column as tasks want it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the whole ``text``, so that no other column can clash with an operator's own."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text besides its first row.

    Memory that Arrow has freed goes back to the system after each incoming batch, since workers outlive their tasks.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).to_numpy() + 1
            bounds = [
                *np.flatnonzero(run_start_mask(np.cumsum(sizes) // limit)),
                batch.num_rows,
            ]
            yield from (
                batch.slice(low, high - low) for low, high in zip(bounds, bounds[1:])
            )
        pa.default_memory_pool().release_unused()


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text followed by the total."""
    array = texts.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between successive byte offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, end to end, and the offset of each text's first word.

    Words are separated by ASCII white space, and only A to Z are lower-cased.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pieces.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return (
        distinct[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def extend_ngram_hashes(ngrams: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of n-grams, each extended by the word that follows it."""
    return mix64(ngrams * GOLDEN_GAMMA + following)
