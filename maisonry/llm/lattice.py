"""Batched segmentation lattices over a SentencePiece vocabulary.

Nodes are byte positions and edges are pieces. If two bytes are never adjacent in any piece, no edge can span them, so a
text's lattice splits into small independent lattices, roughly one per word. These are built once per distinct word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from maisonry.llm.batches import (
    array_from_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    run_start_mask,
)

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each piece, indexed by id. Control pieces have no bytes."""

    pieces: list[bytes]
    log_probs: np.ndarray
    byte_ids: np.ndarray
    prefix: str

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model, which must have byte fallback enabled.

        Unigram scores are already log-probabilities. BPE scores are integer merge ranks, so probabilities are
        approximated with Zipf's law: a piece's probability is inversely proportional to its rank in the vocabulary.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        pieces = [
            model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode() for id_ in ids
        ]
        for id_ in ids:
            if model.is_control(id_) or model.is_unknown(id_) or model.is_unused(id_):
                pieces[id_] = b""
        for byte, id_ in enumerate(byte_ids):
            pieces[id_] = bytes([byte])
        scores = np.array([model.get_score(id_) for id_ in ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            pieces,
            scores,
            np.array(byte_ids),
            " " if model.normalize("a").startswith(_SPACE_MARK) else "",
        )


class Trie:
    """A byte-level trie of the vocabulary, stored as a transition table. State 0 is dead and state 1 is the root."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        fallback_ids = set(vocabulary.byte_ids.tolist())
        piece_ids = {
            piece: id_
            for id_, piece in enumerate(vocabulary.pieces)
            if piece and id_ not in fallback_ids
        }
        prefixes = sorted(
            {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        self.piece = np.array(
            [-1, *(piece_ids.get(prefix, -1) for prefix in prefixes)], np.int32
        )
        self.next = np.zeros(len(self.piece) * 256, np.min_scalar_type(len(self.piece)))
        self.next[
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        ] = range(2, len(self.piece))
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        self.joins.ravel()[
            [prefix[-2] * 256 + prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True


class Lattice:
    """Segmentation lattices for a batch of texts. Positions are offsets into the batch's concatenated bytes.

    The outgoing edges of node ``n`` range from ``first[n]`` to ``first[n + 1]``. Each has a ``piece``, a ``length``
    and a ``log_prob`` conditional on its source node. The probability of a full path is proportional to the product of
    its pieces' probabilities raised to ``alpha``.
    """

    def __init__(self, trie: Trie, data: np.ndarray, offsets: np.ndarray, alpha: float):
        self.size = len(data)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = ~trie.joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[offsets] = True
        self.word_starts = np.flatnonzero(is_word_start)
        words = array_from_bytes(data, self.word_starts).dictionary_encode()
        word_bytes, word_offsets = flatten_to_bytes(words.dictionary)
        self.word_nodes = word_offsets[words.indices.to_numpy()]

        bytes_left = (
            np.repeat(word_offsets[1:], np.diff(word_offsets))
            - np.arange(len(word_bytes))
        ).astype(np.int32)
        self._find_edges(trie, word_bytes, bytes_left)
        self._weigh_edges(alpha * trie.vocabulary.log_probs, bytes_left)

    def _find_edges(
        self, trie: Trie, word_bytes: np.ndarray, bytes_left: np.ndarray
    ) -> None:
        """Traverse the trie from all nodes at once. Out-of-vocabulary characters get one fallback edge per byte."""
        char_length = (
            np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right").astype(
                np.int8
            )[word_bytes]
            + 1
        )
        is_piece = np.zeros(len(word_bytes), bool)
        degree = np.zeros(len(word_bytes), np.int32)
        nodes = np.arange(len(word_bytes))
        states = np.ones(len(word_bytes), np.int64)
        matches = []
        while len(nodes):
            length = len(matches) + 1
            states = trie.next[states * 256 + word_bytes[nodes + length - 1]].astype(
                np.int64
            )
            pieces = trie.piece[states]
            match_indices = np.flatnonzero(pieces >= 0)
            sources = nodes[match_indices]
            matches.append((sources, length, pieces[match_indices]))
            is_piece[sources[char_length[sources] == length]] = True
            active = np.flatnonzero((states > 0) & (bytes_left[nodes] > length))
            nodes, states = nodes[active], states[active]
        matches.insert(
            0,
            (
                np.flatnonzero(~is_piece),
                1,
                trie.vocabulary.byte_ids[word_bytes[~is_piece]],
            ),
        )

        for sources, _, _ in matches:
            degree[sources] += 1
        self.first = lengths_to_offsets(degree)
        self.piece, self.length = np.empty(self.first[-1], np.int32), np.empty(
            self.first[-1], np.int16
        )
        next_slot = self.first[:-1].copy()
        for sources, length, pieces in reversed(matches):
            edges = next_slot[sources]
            self.piece[edges], self.length[edges], next_slot[sources] = (
                pieces,
                length,
                edges + 1,
            )

    def _weigh_edges(self, weights: np.ndarray, bytes_left: np.ndarray) -> None:
        """Run the backward algorithm from each word's end and normalize edge weights to conditional probabilities."""
        self.log_prob = np.empty(len(self.piece))
        self._below = np.empty(len(self.piece), np.float32)
        self._onward = np.empty(len(self.piece), np.int32)
        log_beta = np.zeros(len(bytes_left) + 1)
        by_distance = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        for nodes in np.split(
            by_distance, np.flatnonzero(run_start_mask(bytes_left[by_distance]))
        )[1:]:
            degree = self.first[nodes + 1] - self.first[nodes]
            edge_offsets = lengths_to_offsets(degree)
            source_idx = np.repeat(np.arange(len(nodes)), degree)
            edges = (self.first[nodes] - edge_offsets[:-1])[source_idx] + np.arange(
                len(source_idx)
            )
            lengths = self.length[edges]
            ends_word = lengths == bytes_left[nodes[0]]
            targets = np.where(ends_word, len(bytes_left), nodes[source_idx] + lengths)
            scores = weights[self.piece[edges]] + log_beta[targets]
            max_scores = np.maximum.reduceat(scores, edge_offsets[:-1])
            log_beta[nodes] = max_scores + np.log(
                np.bincount(source_idx, np.exp(scores - max_scores[source_idx]))
            )
            self.log_prob[edges] = log_prob = scores - log_beta[nodes][source_idx]
            cdf = np.cumsum(np.exp(log_prob))
            cdf -= np.append(0, cdf)[edge_offsets[:-1]][source_idx]
            cdf[edge_offsets[1:] - 1] = 1
            self._below[edges], self._onward[edges] = cdf, np.where(
                ends_word, -1, self.first[targets]
            )

    def edges_at(self, position: int) -> np.ndarray:
        """Return the indices of the outgoing edges at a byte position."""
        node = self._nodes_at(position)
        return np.arange(self.first[node], self.first[node + 1])

    def _nodes_at(self, positions: np.ndarray | int) -> np.ndarray:
        word_idx = self.word_starts.searchsorted(positions, "right") - 1
        return self.word_nodes[word_idx] + positions - self.word_starts[word_idx]

    def walk(
        self, starts: np.ndarray, stops: np.ndarray, draws: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path of edges from each start to the end of its text, using one uniform draw per position."""
        word_ranges = zip(
            self.word_starts.searchsorted(starts, "right"),
            self.word_starts.searchsorted(stops),
        )
        word_indices = np.concatenate(
            [np.arange(low, high) for low, high in word_ranges]
        )
        active_starts = starts[starts < stops]
        positions = np.concatenate([active_starts, self.word_starts[word_indices]])
        edges = self.first[
            np.concatenate(
                [self._nodes_at(active_starts), self.word_nodes[word_indices]]
            )
        ]
        sampled_edges = np.full(self.size, -1, np.int32)
        while len(positions):
            draw = draws[positions]
            advancing = np.flatnonzero(draw >= self._below[edges])
            while len(advancing):
                edges[advancing] = next_candidates = edges[advancing] + 1
                advancing = advancing[draw[advancing] >= self._below[next_candidates]]
            sampled_edges[positions] = edges
            successors = self._onward[edges]
            active = np.flatnonzero(successors >= 0)
            positions = positions[active] + self.length[edges[active]]
            edges = successors[active]
        visited = np.flatnonzero(sampled_edges >= 0)
        return np.split(sampled_edges[visited], visited.searchsorted(stops[:-1]))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to bytes. Null, control and unknown ids are skipped."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.pieces)),
        flat_ids,
        len(vocabulary.pieces),
    )
    data, offsets = flatten_to_bytes(
        pa.array([*vocabulary.pieces, b""], pa.large_binary()).take(lookup_ids)
    )
    return array_from_bytes(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
