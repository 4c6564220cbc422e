"""Test conversation repair against a brute-force search over edit scripts. The chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest

from maisonry.llm.role_grammar import ACCEPTED, START, EditCosts, RoleParser
from maisonry.llm.structure_repair import repair_conversations
from tests.llm.corpus import (
    make_chats_df,
    get_executed_plan,
    read_sample_rows,
    group_sorted_turns,
)
from tests.support import collect_tuples

ROLES = {"u": "user", "a": "assistant"}


def find_min_cost_edits(
    symbols, faults, pattern="(s?(ua)+)?", prefix_pattern="s?(ua)*u?"
):
    """Return the first edit script, ordered by cost then audit string, that consumes all turns and matches the pattern."""
    heap, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, position, roles = heapq.heappop(heap)
        if position == len(symbols) and re.fullmatch(pattern, roles):
            return cost, audit, roles
        if (position, roles) in visited or not re.fullmatch(prefix_pattern, roles):
            continue
        visited.add((position, roles))
        steps = [(3, "I", 0, role) for role in ROLES]
        if position < len(symbols):
            steps.append((4, "D", 1, ""))
            if faults[position] not in "bd":
                penalty = 3 * (faults[position] == "t")
                steps += [
                    (penalty, "K", 1, symbols[position]),
                    *((penalty + 3, "R", 1, role) for role in ROLES),
                ]
        for step_cost, edit, consumed, role in steps:
            heapq.heappush(
                heap,
                (cost + step_cost, audit + edit, position + consumed, roles + role),
            )


def reference_repair(turns):
    """Return the expected report row and repaired turns for a conversation."""
    faults = ""
    for position, (_, role, text) in enumerate(turns):
        visible_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in [previous[1:] for previous in turns[:position]]
        faults += (
            "b"
            if not visible_chars
            else "d" if is_duplicate else "." if visible_chars[-1] in ".!?" else "t"
        )
    symbols = [role[:1] or "?" for _, role, _ in turns]
    cost, audit, roles = find_min_cost_edits(symbols, faults)

    source_turns = iter(turns)
    roles = iter(roles)
    repaired = []
    for edit in audit:
        turn_number, role, text = (
            (None, None, "") if edit == "I" else next(source_turns)
        )
        if edit != "D":
            symbol = next(roles)
            repaired.append(
                (
                    len(repaired),
                    role if edit == "K" else ROLES[symbol],
                    text,
                    edit,
                    turn_number,
                )
            )
    turn_numbers = {turn_number for turn_number, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(symbols)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for _, role, text, *_ in repaired).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, "bdt"),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), repaired


def make_malformed_chats():
    rng = random.Random(5)
    roles = [*3 * ["user", "assistant"], "system", "tool", "User", "agent", "", None]
    texts = [
        None,
        "",
        " \t\x0b",
        "\xa0",
        "Same.",
        "cut off",
        *(f"Line {n}{end}" for n in range(9) for end in ".?!"),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            rng.choice([*texts, "Padded 🙂.\r\n"]),
        )
        for conv_id in range(-3, 120)
        for _ in range(rng.randint(1, 14))
    ]
    rows += [(200, n, rng.choice(roles[:7]), f"Turn {n % 70}.") for n in range(90)]
    rows += 9 * [(201, 0, "user", "Again."), (202, None, None, None)] + [
        (None, 0, "user", "Whose?")
    ]
    return rows + [
        (203, 0, "user", "long " * 400_000 + "."),
        (203, 7, "assistant", "Yes."),
    ]


def test_parser_finds_min_cost_repair_and_breaks_ties_by_audit_for_all_short_conversations():
    parser = RoleParser()
    for length in range(5):
        for turns in product([*product("suax", ".t"), "ub"], repeat=length):
            symbols, faults = (
                "".join(turn[field] for turn in turns) for field in (0, 1)
            )
            cost, audit, shifted_symbols = parser.repairs(symbols, faults, [START])[
                START, ACCEPTED
            ]
            assert (
                cost,
                audit,
                shifted_symbols.replace(" ", ""),
            ) == find_min_cost_edits(symbols, faults)
    assert parser.legal_pairs() == ["au", "su", "ua"]


def test_parser_explores_all_branches_of_grammar_with_conflicts():
    tool_grammar = [
        ("Chat", "Part"),
        ("Chat", "Chat Part"),
        ("Part", "u Reply"),
        ("Part", "u Call t a"),
    ]
    parser = RoleParser(
        [*tool_grammar, ("Reply", "a"), ("Call", "a"), ("Reply", "Reply t a")]
    )
    for symbols in map("".join, product("uat", repeat=5)):
        expected = find_min_cost_edits(
            symbols, ".....", "(ua(ta)*)+", "(ua(ta)*)*u?|(ua(ta)*)+t"
        )
        assert (
            parser.repairs(symbols, ".....", [START])[START, ACCEPTED][:2]
            == expected[:2]
        )


def test_rejects_self_embedding_grammars_and_zero_cost_edits():
    with pytest.raises(ValueError, match="left"):
        RoleParser([("Chat", ""), ("Chat", "u Chat a")])
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


@pytest.mark.parametrize("block_turns", [512, 3])
def test_report_and_turns_match_reference_for_any_block_size(
    spark, sample, block_turns
):
    sample_rows = read_sample_rows(
        sample, "conversations", "conv_id", "turn", "role", "text"
    )
    rows = make_malformed_chats() + [
        (conv_id + 1000, *turn) for conv_id, *turn in sample_rows
    ]
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in sorted(group_sorted_turns(rows).items())
    }

    repairs = repair_conversations(make_chats_df(spark, rows), block_turns=block_turns)
    assert collect_tuples(repairs.report()) == [
        (conv_id, *report_row) for conv_id, (report_row, _) in expected.items()
    ]
    assert collect_tuples(repairs.turns()) == [
        (conv_id, *turn) for conv_id, (_, turns) in expected.items() for turn in turns
    ]
    assert block_turns == 512 or repairs.long.filter("conv_id = 200").count() == 30


def test_multi_level_block_repair_matches_single_block_repair(spark):
    rng = random.Random(8)
    roles = rng.choices(
        ["user", "assistant", "system", "tool"], weights=[5, 5, 1, 1], k=2003
    )
    rows = [
        (1, n, role, f"Turn {n}{rng.choice('....,')}") for n, role in enumerate(roles)
    ]

    single_block, multi_block = (
        repair_conversations(make_chats_df(spark, rows), block_turns=size)
        for size in (len(rows), 8)
    )
    assert single_block.long is None and multi_block.long.count() == 251
    assert collect_tuples(multi_block.report()) == collect_tuples(single_block.report())
    assert collect_tuples(multi_block.turns()) == collect_tuples(single_block.turns())


def test_example_conversation_is_repaired_with_one_shuffle(spark):
    turns = [
        (0, "assistant", "Hello."),
        (1, "user", "Hi?"),
        (1, "user", "Hi?"),
        (4, "user", "It is"),
        (5, "user", " "),
    ]
    report_df = repair_conversations(
        make_chats_df(spark, [(7, *turn) for turn in turns])
    ).report()
    assert collect_tuples(report_df.drop("repaired_sha256")) == [
        (7, 2, 1, 1, 1, 3, 17, "IKKDRD")
    ]
    assert get_executed_plan(report_df).count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(make_chats_df(spark, []))
    assert collect_tuples(repairs.report()) == collect_tuples(repairs.turns()) == []


def test_every_turn_is_retained_or_deleted_with_a_reason(spark):
    # Synthetic chats: one fits in a single block and the other spans two.
    short_chat = [("user", "Hi."), ("user", "Hi."), ("assistant", None)]
    long_chat = [
        ("user", "One?"),
        ("assistant", "Yes."),
        ("user", "Two?"),
        ("assistant", "No."),
        ("assistant", "And th"),
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate((short_chat, long_chat))
        for n, turn in enumerate(turns)
    ]
    repairs = repair_conversations(make_chats_df(spark, rows), block_turns=3)

    deleted_rows = collect_tuples(repairs.deleted())
    assert deleted_rows == [
        (0, 1, "user", "Hi.", "duplicate"),
        (0, 2, "assistant", "", "blank"),
        (1, 4, "assistant", "And th", "truncated"),
    ]
    retained_keys = collect_tuples(
        repairs.turns().filter("edit != 'I'"), "conv_id", "source_turn"
    )
    assert sorted(retained_keys + [row[:2] for row in deleted_rows]) == [
        row[:2] for row in rows
    ]
