"""Wrapper induction: infer union-free regular expressions over page tags and text by aligning pages incrementally.

The approach follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A page is itself an expression with no
quantifiers. Aligning two expressions produces one that covers both. Text that differs becomes a *slot* (data field).
Tags present on only one side become a *repeated* group if they repeat their neighbours, and are *optional* otherwise.
Because tags nest, an expression is stored as a tree and aligned level by level.

Pages can nest deeper than Python's recursion limit, so alignment runs on a trampoline: each step is a generator that
yields the terms it needs generalised and is sent the result.
"""

import json
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, takewhile
from typing import TypeVar

import numpy as np

TEXT, PROSE = "#text", "(prose)"

# Maximum number of alignment table cells held in memory. The rest are recomputed, which does not affect the result.
_CELLS_IN_MEMORY = 1 << 21
# Terms are compared by their tag paths down to this depth, and count as repeats from this Jaccard similarity up.
_SHAPE_DEPTH = 4
_COPY_OVERLAP = 0.6
# A child that occurs less often than this per occurrence of its parent is noise, and is excluded from the tag paths.
_RARE_RATIO = 0.1
# This vote margin means that at least 90% of the occurrences are identical.
_LITERAL_VOTE_MARGIN = 0.8


@dataclass(slots=True)
class Term:
    """A node of the expression tree: an element, a text node, or a repeated group, whose label is in parentheses.

    ``seen`` counts the occurrences merged into the term, and ``chars`` and ``link_chars`` their characters. ``literal``
    is the checksum of the text that leads the majority vote, and ``lead`` is its margin. ``blocks`` are the numbered
    text blocks that the term matches in the current page, and ``is_fixed`` marks them as known template text based on
    host-wide counts. These last two fields are not serialised.
    """

    label: str
    parts: Sequence["Term"] = ()
    optional: bool = False
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    lead: int = 1
    blocks: Sequence[tuple[int, str]] = ()
    is_fixed: bool = False

    @property
    def is_repeated(self) -> bool:
        return self.label.startswith("(")

    @property
    def is_literal(self) -> bool:
        """Whether this is near-constant text rather than a slot."""
        return (
            self.literal is not None and self.lead >= _LITERAL_VOTE_MARGIN * self.seen
        )

    def __str__(self) -> str:
        rendered = {}
        for term in reversed(breadth_first(self)):
            inner = "".join(rendered[id(part)] for part in term.parts)
            if term.label == TEXT:
                inner = "#literal" if term.is_literal else "#slot"
            elif term.label and not term.is_repeated:
                inner = f"<{term.label}>{inner}</>"
            quantifier = ("+*" if term.is_repeated else ("", "?"))[term.optional]
            rendered[id(term)] = f"({inner}){quantifier}" if quantifier else inner
        return rendered[id(self)]


_Result = TypeVar("_Result")
_Steps = Generator[Sequence[Term], Term, _Result]


def dumps(wrapper: Term) -> str:
    """Serialise a wrapper to JSON as a flat list of terms, each with its child count. Blocks are omitted."""

    def to_record(term: Term) -> tuple:
        stats = term.seen, term.chars, term.link_chars, term.literal, term.lead
        return term.label, len(term.parts), term.optional, *stats

    return json.dumps(
        list(map(to_record, breadth_first(wrapper))), separators=(",", ":")
    )


def loads(text: str) -> Term:
    """Deserialise a wrapper written by :func:`dumps`."""
    records, offset = json.loads(text), 1
    terms = [Term(label, (), *rest) for label, _, *rest in records]
    for term, (_, num_parts, *_) in zip(terms, records):
        term.parts, offset = terms[offset : offset + num_parts], offset + num_parts
    return terms[0]


def generalise(terms: Sequence[Term]) -> Term:
    """Merge terms that share a label into one expression covering them all, combining their counts and blocks."""
    return _run_trampoline(_generalise_each([terms]))[0]


def make_unordered_group(terms: Iterable[Term]) -> Term:
    """Build the group ``(a? b? ...)+``, which matches terms in any order without using a union."""
    return _run_trampoline(_unordered_group_steps(terms))


def breadth_first(term: Term) -> list[Term]:
    """Return a term and all its descendants in breadth-first order."""
    terms = [term]
    for parent in terms:
        terms += parent.parts
    return terms


def _run_trampoline(steps: _Steps[_Result]) -> _Result:
    """Run a generator to completion, generalising the terms it yields on an explicit stack instead of recursing."""
    stack, result = [steps], None
    while stack:
        try:
            terms = stack[-1].send(result)
        except StopIteration as stop:
            stack.pop()
            result = stop.value
        else:
            result = (
                terms[0]
                if len(terms) == 1
                else _merge_text_terms(terms) if terms[0].label == TEXT else None
            )
            if result is None:
                stack.append(_generalise_steps(terms))
    return result


def _generalise_each(groups: Iterable[Sequence[Term]]) -> _Steps[list[Term]]:
    merged = []
    for terms in groups:
        merged.append((yield terms))
    return merged


def _make_covering_term(terms: Sequence[Term], parts: Sequence[Term] = ()) -> Term:
    return Term(
        terms[0].label,
        parts,
        any(term.optional for term in terms),
        sum(term.seen for term in terms),
    )


def _merge_text_terms(texts: Sequence[Term]) -> Term:
    merged = _make_covering_term(texts)
    merged.chars, merged.link_chars = sum(text.chars for text in texts), sum(
        text.link_chars for text in texts
    )
    merged.literal, merged.lead = _majority_vote(texts)
    merged.blocks = [block for text in texts for block in text.blocks]
    return merged


def _generalise_steps(terms: Sequence[Term]) -> _Steps[Term]:
    if terms[0].label == PROSE:
        parts = (
            yield from _unordered_group_steps(
                chain.from_iterable(term.parts for term in terms)
            )
        ).parts
    elif all(_labels(term.parts) == _labels(terms[0].parts) for term in terms):
        parts = yield from _generalise_each(zip(*(term.parts for term in terms)))
    else:
        left, right = yield from _generalise_each(
            [terms[: len(terms) // 2], terms[len(terms) // 2 :]]
        )
        parts = yield from _align(left.parts, right.parts)
    return _make_covering_term(terms, parts)


def _unordered_group_steps(terms: Iterable[Term]) -> _Steps[Term]:
    by_label, terms = {}, list(terms)
    for term in terms:
        if term.is_repeated:
            terms += term.parts
        else:
            by_label.setdefault(term.label, []).append(term)
    parts = yield from _generalise_each(by_label.values())
    return Term(PROSE, parts if len(parts) == 1 else list(map(_make_optional, parts)))


def _majority_vote(texts: Sequence[Term]) -> tuple[int | None, int]:
    """Return the leading literal and its margin from a Boyer-Moore majority vote, where differing texts cancel out."""
    literal, margin = None, 0
    for text in texts:
        margin += text.lead if text.literal == literal else -text.lead
        if margin < 0:
            literal, margin = text.literal, -margin
    return literal, margin


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _make_optional(term: Term) -> Term:
    return term if term.optional else replace(term, optional=True)


def _align(left: Sequence[Term], right: Sequence[Term]) -> _Steps[list[Term]]:
    """Align two sequences, resolving each mismatch into a repeated or an optional group."""
    left, right = (yield from _fold_matching_groups(left, right)), (
        yield from _fold_matching_groups(right, left)
    )
    merged, left_pos, right_pos = [], 0, 0
    for i, j in [*_find_best_alignment(left, right), (len(left), len(right))]:
        for unmatched in filter(None, (left[left_pos:i], right[right_pos:j])):
            yield from _append_unmatched_terms(merged, unmatched)
        if i < len(left):
            pair = [left[i], right[j]]
            for side, term in enumerate(
                pair if left[i].label != right[j].label else ()
            ):
                pair[side] = (
                    term
                    if term.is_repeated
                    else (yield from _build_repeat_group([[term]]))
                )
            merged.append((yield pair))
        left_pos, right_pos = i + 1, j + 1
    return merged


def _find_best_alignment(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[int, int]]:
    """Find the highest-scoring common subsequence. Ties go to the earliest, so that unmatched terms come last."""
    matches, j = [], 0
    rows = _iter_alignment_rows(
        _make_match_scorer(left, right), range(len(left)), np.zeros(len(right) + 1)
    )
    for i, (best_scores, match_scores, next_row) in enumerate(rows):
        while (
            j < len(right)
            and best_scores[j] != match_scores[j]
            and best_scores[j] != next_row[j]
        ):
            j += 1
        if j == len(right):
            break
        if best_scores[j] == match_scores[j]:
            matches.append((i, j))
            j += 1
    return matches


def _make_match_scorer(
    left: Sequence[Term], right: Sequence[Term]
) -> Callable[[int], np.ndarray]:
    """Return a function that scores one term of ``left`` against every term of ``right``."""
    left_features, right_features = (
        [(body.label, _term_features(body)) for body in map(_unwrap_group, side)]
        for side in (left, right)
    )
    label_codes, inverted_index = {}, {}
    for j, (label, features) in enumerate(right_features):
        label_codes.setdefault(label, j)
        for feature in features:
            inverted_index.setdefault(feature, []).append(j)
    inverted_index = {
        feature: np.array(positions) for feature, positions in inverted_index.items()
    }
    labels = np.array([label_codes[label] for label, _ in right_features])
    sizes = np.array([len(feature_set) for _, feature_set in right_features])

    def score_row(i: int) -> np.ndarray:
        label, features = left_features[i]
        if label not in label_codes:
            return np.full(len(right), -1.0)
        overlap = np.zeros(len(right))
        for feature in inverted_index.keys() & features:
            overlap[inverted_index[feature]] += 1
        return np.where(
            labels == label_codes[label],
            1 + overlap / (len(features) + sizes - overlap),
            -1.0,
        )

    return score_row


def _iter_alignment_rows(
    score_row: Callable[[int], np.ndarray], rows: range, next_row: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the dynamic programming rows top down: the best score from each cell, its score if matched, the next row.

    Each row is computed from the one below it. To bound memory, a large table is split in half recursively, keeping
    only one row per split.
    """

    def compute_row(i: int, next_row: np.ndarray) -> tuple[np.ndarray, ...]:
        best_scores = np.zeros(len(next_row))
        match_scores = next_row[1:] + score_row(i)
        best_scores[:-1] = np.maximum.accumulate(
            np.maximum(match_scores, next_row[:-1])[::-1]
        )[::-1]
        return best_scores, match_scores, next_row

    if len(rows) > 1 and len(rows) * len(next_row) > _CELLS_IN_MEMORY:
        upper = rows[: len(rows) // 2]
        lower = rows[len(rows) // 2 :]
        middle_row = next_row
        for i in reversed(lower):
            middle_row = compute_row(i, middle_row)[0]
        yield from _iter_alignment_rows(score_row, upper, middle_row)
        yield from _iter_alignment_rows(score_row, lower, next_row)
    else:
        buffer = []
        for i in reversed(rows):
            buffer.append(compute_row(i, buffer[-1][0] if buffer else next_row))
        yield from reversed(buffer)


def _unwrap_group(term: Term) -> Term:
    """Return the only child of a repeated group, so a single occurrence can match it. Other terms are unchanged."""
    return (
        term.parts[0]
        if term.is_repeated and term.label != PROSE and len(term.parts) == 1
        else term
    )


def _tag_paths(term: Term, depth: int = _SHAPE_DEPTH) -> set[str]:
    """Return the tag paths from a term to its text nodes, flattening groups and distinguishing links from text."""
    parts = [part for part in term.parts if part.seen >= _RARE_RATIO * term.seen]
    if not parts or not depth:
        return {"#link" if 2 * term.link_chars > term.chars else term.label}
    if term.is_repeated:
        return {path for part in parts for path in _tag_paths(part, depth)}
    return {
        f"{term.label}/{path}" for part in parts for path in _tag_paths(part, depth - 1)
    }


def _term_features(term: Term) -> set[str | int]:
    """Return a term's tag paths and the checksums of its literal children."""
    return _tag_paths(term) | {part.literal for part in term.parts if part.is_literal}


def _jaccard_similarity(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def _find_consecutive_repeats(
    body: Sequence[Term], terms: Sequence[Term], start: int
) -> list[Sequence[Term]]:
    """Return the consecutive repeats of ``body`` in ``terms``, beginning at index ``start``."""
    repeats = []
    while len(window := terms[start : start + len(body)]) == len(body):
        if not all(
            a.label == b.label
            and _jaccard_similarity(_tag_paths(a), _tag_paths(b)) >= _COPY_OVERLAP
            for a, b in zip(body, window)
        ):
            break
        repeats.append(window)
        start += len(body)
    return repeats


def _build_repeat_group(copies: Sequence[Sequence[Term]]) -> _Steps[Term]:
    parts = yield from _generalise_each(zip(*copies))
    if len(parts) == 1 and parts[0].is_repeated:
        return parts[0]
    return Term(f"({' '.join(_labels(parts))})", parts, seen=copies[0][0].seen)


def _fold_matching_groups(
    terms: Sequence[Term], other: Sequence[Term]
) -> _Steps[list[Term]]:
    """Collapse each run of ``terms`` that matches a repeated group already present in ``other``."""
    bodies = [term.parts for term in other if term.is_repeated and term.label != PROSE]
    folded, pos = [], 0
    while pos < len(terms):
        repeats = next(
            filter(
                None, (_find_consecutive_repeats(body, terms, pos) for body in bodies)
            ),
            [],
        )
        run_length = sum(map(len, repeats))
        folded.append(
            (yield from _build_repeat_group(repeats)) if run_length > 1 else terms[pos]
        )
        pos += max(run_length, 1)
    return folded


def _append_unmatched_terms(
    merged: list[Term], unmatched: Sequence[Term]
) -> _Steps[None]:
    """Append terms present on only one side. If they repeat the preceding terms, both collapse into a repeated group.

    A group's body can be of any length. It starts at an earlier term with the same label as the first unmatched one.
    """
    indices_by_label, pos = {}, 0
    for idx in range(max(len(merged) - len(unmatched), 0), len(merged)):
        indices_by_label.setdefault(merged[idx].label, []).append(idx)
    while pos < len(unmatched):
        same_label_indices = reversed(indices_by_label.get(unmatched[pos].label, ()))
        starts = takewhile(
            lambda start: len(merged) - start <= len(unmatched) - pos,
            same_label_indices,
        )
        if repeats := next(
            filter(
                None,
                (
                    _find_consecutive_repeats(merged[start:], unmatched, pos)
                    for start in starts
                ),
            ),
            None,
        ):
            body = merged[-len(repeats[0]) :]
            for term in body:
                indices_by_label[term.label].pop()
            merged[-len(body) :] = [(yield from _build_repeat_group([body, *repeats]))]
            pos += len(body) * len(repeats)
        else:
            merged.append(_make_optional(unmatched[pos]))
            pos += 1
        indices_by_label.setdefault(merged[-1].label, []).append(len(merged) - 1)
