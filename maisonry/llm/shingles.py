"""Compute word shingle sets and their MinHash values for batches of texts. Each shingle is a 64-bit hash."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from maisonry.llm.batches import (
    GOLDEN_GAMMA,
    extend_ngram_hashes,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    hash_words,
)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text.

    A text with fewer than ``shingle_size`` words has one shingle, and a blank text has none.
    """
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += padded[shift : shift + len(shingles)]
    shingles = mix64(shingles)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(word_counts))
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint of each shingle set."""
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH with ``collections`` half keys of ``hashes`` MinHash values each.

    Each pair of half keys forms the key of one hash table. The defaults give 276 tables of 6 values from only 72
    MinHash values, whereas independent bands would need 1,656.
    """

    collections: int = 24
    hashes: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the false negative rate at this Jaccard similarity: the probability of under two half-key matches."""
        match_prob = similarity**self.hashes
        return (1 - match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * match_prob
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> pa.ListArray:
        """Return the half keys of each set, or none for an empty set. Keys are salted by collection."""
        sizes = np.array(list(map(len, shingle_sets)))
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, (self.collections, self.hashes), np.uint32
        )
        keys = np.tile(
            np.arange(1, self.collections + 1, dtype=np.uint64), (len(starts), 1)
        )
        for (collection, _), multiplier in np.ndenumerate(multipliers | 1):
            min_hashes = np.minimum.reduceat(values * multiplier, starts)
            keys[:, collection] = extend_ngram_hashes(keys[:, collection], min_hashes)
        return pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * self.collections),
            keys.ravel().view(np.int64),
        )
