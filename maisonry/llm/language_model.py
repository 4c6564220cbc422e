"""Document scoring with Stupid Backoff (Brants et al., "Large language models in machine translation", 2007).

Documents are exploded into n-grams, which are aggregated into hash-partitioned count tables. The exploded n-grams are
joined to those tables, and word scores are summed per document. :mod:`maisonry.llm.ngram_tables` does this with
plain rows. This module shuffles compressed runs instead (see :mod:`maisonry.llm.shards`) and aggregates and joins them
inside tasks, which gives the same scores with far less shuffle data. No counts are pruned, and no table is broadcast.

N-grams are keyed by a 56-bit hash. With ten trillion distinct n-grams, about one in 7,000 collides with another and
shares its count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import (
    select_id_and_text,
    extend_ngram_hashes,
    lengths_to_offsets,
    run_start_mask,
    hash_words,
)
from maisonry.llm.shards import MAX_FAN_OUT, KeyCounts, Shards, hashes_to_keys, tally

_SCORES_SCHEMA = "doc_id long, n_words long, mean_score double, log10_score double, perplexity double, matches array<long>"


def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    shard_bytes: int = 6 << 20,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Score every row of ``docs`` with a Stupid Backoff n-gram language model.

    A word's score is the relative frequency of the longest known n-gram ending at that word, times ``backoff`` for
    each context word dropped. Out-of-vocabulary words get a count of 1. N-grams do not cross document boundaries.
    Counts come from all of ``training``. If it is omitted, leave-one-out counts from ``docs`` are used, so no row
    contributes to its own score; duplicate texts and repeated rows do contribute to each other's scores.

    Returns ``doc_id`` (nulls preserved), ``n_words``, the per-word ``mean_score``, the summed ``log10_score``, the
    ``perplexity``, and ``matches``: the number of words whose longest known n-gram has length 0, 1, ... ``order``.
    A null or blank text has a sum of 0 and a null mean and perplexity. Other columns are ignored, and empty input
    produces empty output. Each text is scored in full by a single task, regardless of length.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            f"need an order of 1 or more and a backoff in (0, 1], got {order} and {backoff}"
        )
    texts_df = select_id_and_text(docs).withColumns(
        {"scored": F.lit(True), "counted": F.lit(training is None)}
    )
    if training is not None:
        texts_df = texts_df.unionByName(
            select_id_and_text(training).withColumns(
                {"scored": F.lit(False), "counted": F.lit(True)}
            )
        )
    return Shards.of(texts_df, shard_bytes).apply_with_totals(
        lambda shard: _ShardNgrams(shard, order).counts(),
        lambda shard, totals: _score_shard(
            shard, _ShardNgrams(shard, order), totals, backoff
        ),
        _SCORES_SCHEMA,
        max_fan_out,
    )


class _ShardNgrams:
    """A shard exploded into n-grams. ``keys[n - 1]`` has one n-gram per word with at least ``n - 1`` preceding words."""

    def __init__(self, shard: pa.Table, order: int):
        word_hashes, offsets = hash_words(shard["text"])
        self.lengths = np.diff(offsets)
        self.counted = shard["counted"].to_numpy()
        self.row = np.repeat(np.arange(len(shard), dtype=np.int32), self.lengths)
        self.history = np.minimum(
            np.arange(len(word_hashes)) - offsets[self.row], order - 1
        ).astype(np.int16)
        self.keys, ngram_hashes = [], word_hashes
        for context_len in range(order):
            ngram_hashes = (
                extend_ngram_hashes(np.roll(ngram_hashes, 1), word_hashes)
                if context_len
                else word_hashes
            )
            self.keys.append(
                np.maximum(
                    hashes_to_keys(ngram_hashes[self.history >= context_len]),
                    np.uint64(1),
                )
            )

    def rows_of(self, context_len: int) -> np.ndarray:
        """Return the document row index of each n-gram in ``keys[context_len]``."""
        return self.row[self.history >= context_len]

    def counts(self) -> KeyCounts:
        """Return this shard's partial n-gram counts. Key 0 is the empty n-gram, which occurs once per word."""
        keys, counts = tally(np.concatenate([np.zeros(1, np.uint64), *self.keys]))
        counts[0] = self.lengths[self.counted].sum()
        for context_len, ngram_keys in enumerate(self.keys):
            excluded_keys, excluded_counts = tally(
                ngram_keys[~self.counted[self.rows_of(context_len)]]
            )
            counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
        return keys, counts

    def joined(
        self, context_len: int, keys: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """For each word, return the count of the n-gram ending at it, excluding occurrences in the same document."""
        ngram_keys = self.keys[context_len]
        rows = self.rows_of(context_len)
        sort_order = np.argsort(ngram_keys)
        key_indices = np.searchsorted(keys, ngram_keys[sort_order])
        # Sort by (key index, position) so that occurrences of an n-gram within one document are adjacent.
        sort_order = np.sort(key_indices << 32 | sort_order) & 0xFFFFFFFF
        rows = rows[sort_order]
        run_lengths = np.diff(
            np.flatnonzero(run_start_mask(key_indices) | run_start_mask(rows)),
            append=len(rows),
        )
        counts = np.zeros(len(self.row), np.int64)
        in_doc_counts = np.repeat(run_lengths, run_lengths) * self.counted[rows]
        counts[np.flatnonzero(self.history >= context_len)[sort_order]] = (
            totals[key_indices] - in_doc_counts
        )
        return counts


def _score_shard(
    shard: pa.Table, ngrams: _ShardNgrams, totals: np.ndarray, backoff: float
) -> pa.Table:
    """Compute each word's backoff score, from unigrams up to the highest order, and aggregate per document."""
    keys, order = ngrams.counts()[0], len(ngrams.keys)
    corpus_sizes = np.maximum(totals[0] - ngrams.lengths * ngrams.counted, 1)
    counts = ngrams.joined(0, keys, totals)
    scores = np.maximum(counts, 1) / corpus_sizes[ngrams.row]
    match_lengths = (counts > 0).astype(np.int64)
    for context_len in range(1, order):
        context_counts = np.roll(counts, 1)
        counts = ngrams.joined(context_len, keys, totals)
        is_known = (counts > 0) & (context_counts >= counts)
        scores[ngrams.history >= context_len] *= backoff
        scores[is_known] = counts[is_known] / context_counts[is_known]
        match_lengths[is_known] = context_len + 1

    log10_scores = np.bincount(ngrams.row, np.log10(scores), len(shard)).astype(
        np.float64
    )
    match_counts = np.bincount(
        ngrams.row * np.int64(order + 1) + match_lengths,
        minlength=len(shard) * (order + 1),
    )
    mean_scores = log10_scores / np.maximum(ngrams.lengths, 1)
    is_blank = ngrams.lengths == 0
    columns = {
        "doc_id": shard["doc_id"],
        "n_words": ngrams.lengths,
        "mean_score": pa.array(mean_scores, mask=is_blank),
        "log10_score": log10_scores,
        "perplexity": pa.array(10**-mean_scores, mask=is_blank),
        "matches": pa.ListArray.from_arrays(
            lengths_to_offsets(np.full(len(shard), order + 1)), match_counts
        ),
    }
    return pa.table(columns).filter(shard["scored"])
