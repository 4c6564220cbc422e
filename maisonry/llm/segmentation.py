"""Sample multiple distinct SentencePiece segmentations per text, and decode piece IDs back to text.

Adding independent Gumbel noise to the log-probability of every segmentation and taking the top ``k`` is equivalent to
sampling without replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019). A* search
finds the top ``k`` without enumerating all segmentations (Maddison, Tarlow and Minka, "A* sampling", 2014). Its agenda
is a priority queue of path sets, each ranked by its maximum perturbed score, which can be sampled from the set's
probability alone. Because this ranking is exact, the best set expands to a complete path without backtracking, and
the alternative branches along that path are pushed onto the agenda.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import (
    split_batches_by_bytes,
    flatten_to_bytes,
    select_id_and_text,
    lengths_to_offsets,
)
from maisonry.llm.lattice import Lattice, Trie, Vocabulary, decode

_SAMPLES_SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"
_BATCH_BYTES = 3 << 20


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``.
    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so task retries and duplicate rows produce
    identical results.

    Returns ``doc_id``, ``sample`` (1-based, in sampling order), the piece ``ids``, their ``log_prob``, and
    ``log_inclusion``: the log-probability of being sampled, given the perturbed score of the best unsampled
    segmentation. Weighting by ``exp(log_prob - log_inclusion)`` gives unbiased estimates. ``round_trip`` indicates
    whether the IDs decode to the original text; texts are not normalised, so it should always be true.

    Empty input returns no rows. Runtime is linear in text length, but long runs without a word boundary are about
    twenty times slower than prose.

    A null or empty text has a single, empty segmentation. A null ``doc_id`` is treated as a regular key. Other
    columns are ignored.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError(
            f"need one sample or more and an alpha of 0 or more, got {num_samples} and {alpha}"
        )
    vocabulary = Vocabulary.load(model_file)
    prefixed_text = F.when(
        F.col("text") != "", F.concat(F.lit(vocabulary.prefix), "text")
    ).otherwise("")
    keyed_df = select_id_and_text(docs).withColumns(
        {"text": prefixed_text, "key": F.xxhash64(F.lit(seed), "doc_id")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            trie = trie or Trie(vocabulary)
            yield from _sample_batch(batch, trie, num_samples, alpha)

    return keyed_df.mapInArrow(encode, _SAMPLES_SCHEMA)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of piece IDs to text. Null arrays are treated as empty, and invalid UTF-8 becomes U+FFFD."""
    vocabulary = Vocabulary.load(model_file)

    @F.arrow_udf("binary")
    def piece_bytes(id_lists: pa.Array) -> pa.Array:
        return decode(vocabulary, id_lists).cast(pa.binary())

    return F.regexp_replace(
        F.make_valid_utf8(piece_bytes(ids).cast("string")),
        rf"\A{vocabulary.prefix}",
        "",
    )


def _sample_batch(
    batch: pa.RecordBatch, trie: Trie, num_samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    """Run a batch's searches in lockstep, so that each round needs only one vectorised lattice walk."""
    data, offsets = flatten_to_bytes(batch["text"])
    lattice = Lattice(trie, data, offsets, alpha)
    rows = zip(
        batch["key"].to_numpy().view(np.uint64).tolist(),
        offsets[:-1].tolist(),
        offsets[1:].tolist(),
    )
    searches = [_AStarSearch(lattice, key, start, stop) for key, start, stop in rows]
    uniform_draws = np.empty(len(data), np.float32)
    for num_remaining in range(num_samples, 0, -1):
        active_searches = [search for search in searches if search.agenda]
        if not active_searches:
            break
        starts = np.array(
            [search.take_best(uniform_draws) for search in active_searches]
        )
        for search, suffix in zip(
            active_searches,
            lattice.walk(
                starts,
                np.array([search.stop for search in active_searches]),
                uniform_draws,
            ),
        ):
            search.complete(suffix, num_remaining)

    for sample_index in range(num_samples):
        rows = [
            row
            for row, search in enumerate(searches)
            if len(search.paths) > sample_index
        ]
        if not rows:
            break
        paths, log_probs = zip(*(searches[row].paths[sample_index] for row in rows))
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, paths))),
            lattice.piece[np.concatenate(paths)],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "sample": np.full(len(rows), sample_index + 1, np.int32),
                "ids": ids,
                "log_prob": np.array(log_probs),
                "log_inclusion": np.array(
                    [searches[row].log_inclusion(p) for row, p in zip(rows, log_probs)]
                ),
                "round_trip": pc.equal(
                    decode(trie.vocabulary, ids),
                    batch["text"].take(rows).cast(pa.large_binary()),
                ),
            }
        )


@dataclass(order=True)
class _Branch:
    """The set of paths that start with ``prefix`` and continue from ``position`` via an edge not in ``closed``."""

    negative_score: float
    prefix: np.ndarray = field(compare=False)
    position: int = field(compare=False)
    closed: tuple[int, ...] = field(compare=False)


class _AStarSearch:
    """Gumbel-perturbed A* search over one text's lattice."""

    def __init__(self, lattice: Lattice, key: int, start: int, stop: int):
        self.lattice = lattice
        self.start = start
        self.stop = stop
        self.random = np.random.default_rng(key)
        self.agenda = [_Branch(-self.random.gumbel(), np.zeros(0, np.int32), start, ())]
        self.paths: list[tuple[np.ndarray, float]] = []

    def take_best(self, uniform_draws: np.ndarray) -> int:
        """Pop the best branch and sample one of its open edges.

        Fills ``uniform_draws`` in place for the rest of the path, and returns the position where that suffix starts.
        """
        self.branch = branch = heapq.heappop(self.agenda)
        if branch.position == self.stop:
            return self.stop
        open_edges = [
            edge
            for edge in self.lattice.edges_at(branch.position).tolist()
            if edge not in branch.closed
        ]
        log_probs = self.lattice.log_prob[open_edges]
        best_index = self.random.gumbel(log_probs).argmax()
        log_probs[best_index] = -np.inf
        self.edge, self.log_left_open = open_edges[best_index], np.logaddexp.reduce(
            log_probs
        )
        position = branch.position + int(self.lattice.length[self.edge])
        self.random.random(dtype=np.float32, out=uniform_draws[position : self.stop])
        return position

    def complete(self, suffix: np.ndarray, num_remaining: int) -> None:
        """Record the completed path, and push up to ``num_remaining`` of its best alternatives onto the agenda."""
        branch, lattice = self.branch, self.lattice
        if branch.position == self.stop:
            self.paths.append((branch.prefix, 0.0))
            return
        path = np.concatenate([branch.prefix, [self.edge], suffix], dtype=np.int32)
        prefix_len = len(branch.prefix)
        edge_log_probs = lattice.log_prob[path]
        cum_log_probs = edge_log_probs.cumsum()
        self.paths.append((path, float(cum_log_probs[-1])))

        with np.errstate(divide="ignore"):
            alt_log_probs = np.log(
                -np.expm1(np.minimum(edge_log_probs[prefix_len:], 0))
            )
            alt_log_probs[0] = self.log_left_open
            scores = (
                cum_log_probs[prefix_len:]
                - edge_log_probs[prefix_len:]
                + alt_log_probs
                - np.log(self.random.standard_exponential(len(alt_log_probs)))
            )
        for _ in range(num_remaining):
            step = int(scores.argmax())
            if scores[step] == -np.inf:
                break
            # A child branch cannot outscore its parent's best path, so truncate its Gumbel score at the parent's.
            negative_score = np.logaddexp(branch.negative_score, -scores[step])
            prefix = path[: prefix_len + step]
            closed_edges = (
                *(() if step else branch.closed),
                int(path[prefix_len + step]),
            )
            position = self.start + int(lattice.length[prefix].sum())
            heapq.heappush(
                self.agenda, _Branch(negative_score, prefix, position, closed_edges)
            )
            scores[step] = -np.inf

    def log_inclusion(self, log_prob: float) -> float:
        """Return the log-probability that a path's perturbed score exceeds the best score left on the agenda."""
        if not self.agenda:
            return 0.0
        margin = log_prob + self.agenda[0].negative_score
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )
