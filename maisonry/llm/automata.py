"""Probabilistic automata for string formats, inferred from examples by state merging.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method", 1994). The examples form a prefix tree with counts. Candidate (blue) states are visited breadth first, and
each is merged into the first finalized (red) state that is compatible with it under a Hoeffding test.

Random credentials share no long prefixes, so transitions are keyed by character *class*. Each state also counts the
individual characters it emits, which allows fixed prefixes to be learned.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

# Any character not listed here forms its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions (character to next state and log-probability) and termination log-probabilities."""

    moves: list[dict[str, tuple[int, float]]]
    log_ends: list[float]

    def log_likelihood(self, text: str) -> float:
        """Return the log-probability of ``text``, or ``-inf`` if the automaton cannot generate it."""
        state, log_prob = 0, 0.0
        for char in text:
            if (transition := self.moves[state].get(char)) is None:
                return -math.inf
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob + self.log_ends[state]

    def log_likelihood_at_length(self, text: str) -> float:
        """Return the log-probability of ``text`` at a fixed length, conditioning each step on not terminating."""
        state, log_prob = 0, 0.0
        for char in text:
            if (transition := self.moves[state].get(char)) is None:
                return -math.inf
            state, log_prob = transition[0], log_prob + transition[1] - math.log1p(
                -math.exp(self.log_ends[state])
            )
        return log_prob


class _State:
    """Prefix tree node reached by ``examples`` after ``depth`` characters. Children are built lazily to save memory."""

    def __init__(self, examples: list[str], horizon: int | None, depth: int = 0):
        examples = [] if depth == horizon else examples
        self.visits = len(examples)
        self.horizon = horizon
        self.depth = depth
        self.emitted = Counter(
            example[depth] for example in examples if len(example) > depth
        )
        self.ends = self.visits - self.emitted.total()
        self.onward: dict[str, list[str]] = {}
        for example in examples:
            if len(example) > depth:
                self.onward.setdefault(
                    _CHAR_TO_CLASS.get(example[depth], example[depth]), []
                ).append(example)
        self.leaving = Counter(
            {char_class: len(group) for char_class, group in self.onward.items()}
        )

    @cached_property
    def children(self) -> dict[str, "_State"]:
        return {
            char_class: _State(group, self.horizon, self.depth + 1)
            for char_class, group in self.onward.items()
        }


def infer_automaton(
    examples: Iterable[str], significance: float = 0.001, horizon: int | None = None
) -> Automaton:
    """Infer an automaton from ``examples``. A smaller ``significance`` merges more states.

    An example that reaches ``horizon`` characters is treated as truncated: it is unknown whether it ends there or
    how it continues. With no examples, the automaton rejects every string.
    """
    red_states = [_State(list(examples), horizon)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while blue_edge := _find_first_blue_edge(red_states):
        parent, char_class = blue_edge
        blue_state = parent.children[char_class]
        compatible_states = (
            state
            for state in red_states
            if _are_compatible(state, blue_state, tolerance)
        )
        # Past the horizon, assume that strings continue with the distribution of the preceding state.
        if merge_target := (
            next(compatible_states, None) if blue_state.visits else parent
        ):
            parent.children[char_class] = merge_target
            _fold_subtree(merge_target, blue_state)
        else:
            red_states.append(blue_state)
    return _estimate_probabilities(red_states)


def _find_first_blue_edge(red_states: list[_State]) -> tuple[_State, str] | None:
    red_set = set(red_states)
    edges = (
        (state, char_class)
        for state in red_states
        for char_class in sorted(state.children)
    )
    return next(
        (
            (state, char_class)
            for state, char_class in edges
            if state.children[char_class] not in red_set
        ),
        None,
    )


def _are_compatible(red_state: _State, blue_state: _State, tolerance: float) -> bool:
    """Check that two states and their successor pairs have similar termination and transition frequencies."""
    stack = [(red_state, blue_state)]
    while stack:
        a, b = stack.pop()
        if not a.visits or not b.visits:
            continue
        hoeffding_bound = tolerance * (
            1 / math.sqrt(a.visits) + 1 / math.sqrt(b.visits)
        )
        counts = [
            (a.ends, b.ends),
            *((a.leaving[label], b.leaving[label]) for label in a.leaving | b.leaving),
        ]
        if any(
            abs(count_a / a.visits - count_b / b.visits) > hoeffding_bound
            for count_a, count_b in counts
        ):
            return False
        if b.visits > tolerance**2:
            stack += [
                (a.children[label], child)
                for label, child in b.children.items()
                if label in a.children
            ]
    return True


def _fold_subtree(target: _State, source: _State) -> None:
    """Merge the subtree rooted at ``source`` into the states that the same strings reach from ``target``."""
    stack = [(target, source)]
    while stack:
        a, b = stack.pop()
        a.visits += b.visits
        a.ends += b.ends
        a.leaving.update(b.leaving)
        a.emitted.update(b.emitted)
        for char_class, child in b.children.items():
            if char_class in a.children:
                stack.append((a.children[char_class], child))
            else:
                a.children[char_class] = child
        b.children.clear()


def _estimate_probabilities(states: list[_State]) -> Automaton:
    """Convert counts to log-probabilities, with Witten-Bell smoothing for unseen characters within a class."""
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    transitions = [{} for _ in states]
    for state, state_transitions in zip(states, transitions):
        for char_class, count in state.leaving.items():
            num_seen = sum(char in state.emitted for char in char_class)
            for char in char_class:
                prob = (state.emitted[char] + num_seen / len(char_class)) / (
                    count + num_seen
                )
                state_transitions[char] = state_ids[
                    state.children[char_class]
                ], math.log(prob * count / state.visits)
    return Automaton(
        transitions,
        [
            math.log(state.ends / state.visits) if state.ends else -math.inf
            for state in states
        ],
    )
