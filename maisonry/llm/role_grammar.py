"""A generalised LR parser (Tomita, 1985) that finds the minimum-cost edits to fit a sequence of roles to a grammar.

All parses run in parallel on a graph-structured stack. A turn can be shifted unchanged (Keep), shifted as another role
(Rerole) or skipped (Delete), and a missing role can be shifted at any time (Insert). Stacks that end in the same LR
state share one top node, which has an edge to each distinct parent stack. When two parses reach the same edge, the
lower-cost one is kept. Ties are broken by the lexicographic order of the audit string (the initials of the edits).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# An optional system turn, followed by alternating user and assistant turns. Terminals are role initials.
CHAT_GRAMMAR = (
    ("Chat", ""),
    ("Chat", "Exchanges"),
    ("Exchanges", "Exchange"),
    ("Exchanges", "s Exchange"),
    ("Exchanges", "Exchanges Exchange"),
    ("Exchange", "u a"),
)
# Roles that an edit may assign to a turn.
CHAT_ROLES = ("user", "assistant")

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
# Stack IDs before a conversation's first turn and after its last turn.
START, ACCEPTED = 0, -1

_MAX_STACKS = 256


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for a truncated turn that is not deleted. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"every edit must cost something, got {self}")


class Repair(NamedTuple):
    """An accumulated edit sequence. ``symbols`` holds the role shifted by each edit, or a space for a deletion."""

    cost: int = 0
    audit: str = ""
    symbols: str = ""

    def then(self, cost: int, edit: str, symbol: str) -> "Repair":
        return Repair(self.cost + cost, self.audit + edit, self.symbols + symbol)


# A stack is a linked list of (top state, parent stack) pairs, terminated by the ID of its entry stack.
_Stack = tuple[int, "_Stack | int"]
_Item = tuple[int, int]


class _StackLevel(dict[int, dict["_Stack | int", Repair]]):
    """One level of the graph-structured stack, mapping top state -> parent stack -> best repair on that edge."""

    def merge(self, state: int, parent: "_Stack | int", repair: Repair) -> bool:
        edges = self.setdefault(state, {})
        is_better = parent not in edges or repair < edges[parent]
        if is_better:
            edges[parent] = repair
        return is_better

    def stacks(self) -> Iterator[tuple[_Stack, Repair]]:
        return (
            ((state, parent), repair)
            for state, edges in self.items()
            for parent, repair in edges.items()
        )


class RoleParser:
    """The LR(0) automaton of a grammar, with conflicts left unresolved. The first rule defines the start symbol.

    Only left recursion is allowed. This keeps the set of possible stacks between turns small enough to enumerate, so
    a chunk from the middle of a conversation can be parsed from all of them at once.
    """

    def __init__(
        self,
        grammar: Sequence[tuple[str, str]] = CHAT_GRAMMAR,
        roles: Sequence[str] = CHAT_ROLES,
        costs: EditCosts = EditCosts(),
    ):
        self.roles = {role[0]: role for role in roles}
        self.costs = costs
        self._rules = [
            ("", (grammar[0][0],)),
            *((name, tuple(body.split())) for name, body in grammar),
        ]
        self.terminals = sorted(
            {symbol for _, body in self._rules for symbol in body}
            - dict(grammar).keys()
        )
        self._moves, self._reductions = self._automaton()
        self._accepting = self._moves[0][grammar[0][0]]
        self._resting = {self._accepting} | {
            state
            for state, transitions in enumerate(self._moves)
            if transitions.keys() & set(self.terminals)
        }

        self._numbered = [(0,)]
        for stack_id, _ in enumerate(self._numbered):
            for symbol in self.terminals:
                reachable = {
                    _flatten_stack(stack)[1]
                    for stack, _ in self._read([stack_id], symbol).stacks()
                }
                self._numbered += sorted(reachable.difference(self._numbered))
            if len(self._numbered) > _MAX_STACKS:
                raise ValueError(
                    "the grammar's stacks grow without bound; let its rules recur on the left only"
                )

    def legal_pairs(self) -> list[str]:
        """Return the pairs of terminals that may appear consecutively."""
        pairs = (
            first + second for first in self.terminals for second in self.terminals
        )
        return [pair for pair in pairs if self._read(range(len(self._numbered)), pair)]

    def repairs(
        self,
        symbols: str,
        faults: str,
        entry_ids: Iterable[int] | None = None,
        finish: bool = True,
    ) -> dict[tuple[int, int], Repair]:
        """Return the best repair of the turns for each (entry, exit) stack ID pair. Defaults to all entry stacks.

        With ``finish``, the turns end their conversation and the exit stack is ``ACCEPTED``. Otherwise, insertions
        after the last turn are deferred to the next chunk.
        """
        level = self._opened(
            range(len(self._numbered)) if entry_ids is None else entry_ids
        )
        for symbol, fault in zip(symbols, faults, strict=True):
            level = self._advanced(
                self._closed(level, self.roles), self._edits(symbol, fault)
            )
        best_repairs = {}
        for stack, repair in self._closed(level, self.roles if finish else ()).stacks():
            if not finish or stack[0] == self._accepting:
                entry_id, states = _flatten_stack(stack)
                endpoints = entry_id, (
                    ACCEPTED if finish else self._numbered.index(states)
                )
                best_repairs[endpoints] = min(
                    repair, best_repairs.get(endpoints, repair)
                )
        return best_repairs

    def _edits(self, symbol: str, fault: str) -> list[tuple[int, str, str]]:
        edits = [(self.costs.delete, "D", " ")]
        if fault not in (BLANK, DUPLICATE):
            keep_cost = self.costs.truncated if fault == TRUNCATED else 0
            edits += [(keep_cost, "K", symbol)] if symbol in self.terminals else []
            edits += [
                (keep_cost + self.costs.rerole, "R", role)
                for role in self.roles
                if role != symbol
            ]
        return edits

    def _advanced(
        self, level: _StackLevel, edits: Sequence[tuple[int, str, str]]
    ) -> _StackLevel:
        """Build the next level by applying each candidate edit (a skip or a shift) to one turn."""
        next_level = _StackLevel()
        for state, edges in level.items():
            for cost, edit, symbol in edits:
                if edit == "D" or symbol in self._moves[state]:
                    for parent, repair in edges.items():
                        stack = (
                            (state, parent)
                            if edit == "D"
                            else (self._moves[state][symbol], (state, parent))
                        )
                        next_level.merge(*stack, repair.then(cost, edit, symbol))
        return next_level

    def _closed(self, level: _StackLevel, insertable: Iterable[str]) -> _StackLevel:
        """Apply reductions and insertions until no edge improves, then keep the top states that can shift or accept."""
        worklist = [stack for stack, _ in level.stacks()]
        for stack in worklist:
            state, parent = stack
            repair, steps = level[state][parent], []
            for name, length in self._reductions[state]:
                base_stack = stack
                for _ in range(length):
                    base_stack = base_stack[1]
                steps.append((base_stack, name, repair))
            steps += [
                (stack, symbol, repair.then(self.costs.insert, "I", symbol))
                for symbol in insertable
            ]
            for base_stack, symbol, next_repair in steps:
                next_state = self._moves[base_stack[0]].get(symbol)
                if next_state is not None and level.merge(
                    next_state, base_stack, next_repair
                ):
                    worklist.append((next_state, base_stack))
        return _StackLevel(
            {state: edges for state, edges in level.items() if state in self._resting}
        )

    def _opened(self, entry_ids: Iterable[int]) -> _StackLevel:
        level = _StackLevel()
        for entry_id in entry_ids:
            stack = entry_id
            for state in self._numbered[entry_id]:
                stack = state, stack
            level.merge(*stack, Repair())
        return level

    def _read(self, entry_ids: Iterable[int], symbols: str) -> _StackLevel:
        """Return the stacks reached by parsing ``symbols`` without edits."""
        level = self._closed(self._opened(entry_ids), ())
        for symbol in symbols:
            level = self._closed(self._advanced(level, [(0, "K", symbol)]), ())
        return level

    def _automaton(self) -> tuple[list[Mapping[str, int]], list[list[tuple[str, int]]]]:
        """Build the transitions (symbol -> state) and reductions (rule name, length) for each LR(0) item set."""

        def peek_symbol(item: _Item) -> tuple[str, ...]:
            return self._rules[item[0]][1][item[1] : item[1] + 1]

        def closure(items: list[_Item]) -> list[_Item]:
            for item in items:
                predicted = (
                    (rule, 0)
                    for rule, (name, _) in enumerate(self._rules)
                    if name in peek_symbol(item)
                )
                items += [new_item for new_item in predicted if new_item not in items]
            return sorted(items)

        states = [closure([(0, 0)])]
        transitions = []
        reductions = []
        for items in states:
            completed_rules = (
                self._rules[item[0]]
                for item in items
                if item[0] and not peek_symbol(item)
            )
            reductions.append([(name, len(body)) for name, body in completed_rules])
            transitions.append({})
            for symbol in sorted(
                {symbol for item in items for symbol in peek_symbol(item)}
            ):
                next_items = closure(
                    [
                        (rule, dot + 1)
                        for rule, dot in items
                        if symbol in peek_symbol((rule, dot))
                    ]
                )
                if next_items not in states:
                    states.append(next_items)
                transitions[-1][symbol] = states.index(next_items)
        return transitions, reductions


def _flatten_stack(stack: _Stack) -> tuple[int, tuple[int, ...]]:
    """Return a stack's entry ID and its states from bottom to top."""
    states = []
    while isinstance(stack, tuple):
        state, stack = stack
        states.append(state)
    return stack, tuple(reversed(states))
