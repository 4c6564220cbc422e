"""Tests for the prefix trie, checked against a dictionary of all prefixes. The chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maisonry.llm.prefix_trie import build_prefix_trie
from maisonry.llm.ternary_tree import NO_NODE, TernarySearchTree
from tests.llm.corpus import make_chats_df, group_sorted_turns
from tests.support import make_df, collect_tuples


def reference_trie(conversations):
    """Return the expected trie rows for a mapping of conversation ID to a tuple of ``(role, text)`` turns."""
    ids_by_prefix = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(turns[:depth], []).append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        node_keys = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(set(subtree).difference(parents)),
        )
        rows.append(
            (
                *node_keys,
                *counts,
                saved_tokens,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def make_branching_chats():
    """Generate turn rows covering shared prefixes, many identical conversations, and edge cases."""
    rng = random.Random(3)
    turn_pool = [
        ("user", "Hi 🙂"),
        ("assistant", "Hi 🙂"),
        ("user:", "x"),
        ("user", ":x"),
        (None, None),
        ("", ""),
        ("a", "b"),
    ]
    conversations = [[rng.choice(turn_pool) for _ in range(25)]]
    for _ in range(150):
        parent = rng.choice(conversations)
        conversations.append(
            parent[: rng.randint(1, len(parent))]
            + rng.choices(turn_pool, k=rng.randint(0, 3))
        )
    conversations += 80 * [conversations[0][:6]] + 2 * [[("user", "long " * 400_000)]]
    conv_ids = rng.sample(range(-100_000, 200_000), len(conversations))
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for n, turn in enumerate(turns)
    ]
    tied_rows = [
        (10**15, None, "b", "x"),
        (10**15, 0, "b", "y"),
        (10**15, 0, "a", "z"),
        (10**15, 0, "a", "z"),
    ]
    return rows + tied_rows + [(None, 0, "user", "Whose?")]


@given(st.sets(st.lists(st.integers(0, 4), min_size=1, max_size=5).map(tuple)))
def test_tree_has_one_node_per_prefix(keys):
    keys = sorted(keys)
    tree = TernarySearchTree(keys)
    prefix_by_node = {NO_NODE: ()}
    for node, parent, level in tree.prefixes():
        prefix_by_node[node] = (*prefix_by_node[parent], tree.symbol[node])
        assert keys[tree.holder[node]][: level + 1] == prefix_by_node[node]
    assert sorted(prefix_by_node.values()) == sorted(
        {(), *(key[:length] for key in keys for length in range(6))}
    )
    assert [prefix_by_node[node] for node in tree.ends] == keys


def test_median_insertion_balances_tree_and_long_keys_avoid_recursion():
    tree, level, height = (
        TernarySearchTree([(number,) for number in range(4095)]),
        [0],
        0,
    )
    while level:
        level, height = [
            n
            for node in level
            for n in (tree.lower[node], tree.higher[node])
            if n != NO_NODE
        ], height + 1
    assert (
        height == 12
        and len(list(TernarySearchTree([range(20_000)]).prefixes())) == 20_000
    )


@pytest.mark.parametrize(
    ("layer_turns", "shard_turns"), [(512, 200_000), (512, 25), (3, 9), (1, 1)]
)
def test_nodes_match_reference_for_any_layer_and_shard_size(
    spark, settings, layer_turns, shard_turns
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rows = make_branching_chats()
    conversations = {
        conv_id: tuple(turn[1:] for turn in turns)
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    conv_ids_df = make_df(
        spark, "conv_id long", [(-(10**6),), (10**6,), (10**6,), rows[0][:1], (None,)]
    )

    trie = build_prefix_trie(
        make_chats_df(spark, rows),
        conv_ids_df,
        layer_turns=layer_turns,
        shard_turns=shard_turns,
    )
    assert collect_tuples(trie.with_ends_sha256()) == reference_trie(
        conversations | {-(10**6): (), 10**6: ()}
    )


def test_forks_share_longest_prefix_and_reconstruct_conversations_from_nodes(spark):
    rows = make_branching_chats()
    expected = {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_sorted_turns(rows).items()
    } | {10**6: []}
    trie = build_prefix_trie(
        make_chats_df(spark, rows),
        make_df(spark, "conv_id long", [(10**6,)]),
        shard_turns=25,
    )
    nodes = collect_tuples(
        trie.with_last_turns(make_chats_df(spark, rows)),
        "conv_id",
        "depth",
        "role",
        "text",
    )
    rebuilt = {}

    for conv_id, parent_id, prefix_len in collect_tuples(trie.forks()):
        suffix = [node[2:] for node in nodes if node[0] == conv_id and node[1]]
        turns = rebuilt.get(parent_id, [])[:prefix_len] + suffix
        matching_ids = [
            other_id
            for other_id, other_turns in rebuilt.items()
            if other_turns[:prefix_len] == turns[:prefix_len]
        ]
        assert parent_id == (min(matching_ids) if prefix_len else None)
        assert not suffix or all(
            rebuilt[other_id][prefix_len : prefix_len + 1] != suffix[:1]
            for other_id in matching_ids
        )
        rebuilt[conv_id] = turns
    assert rebuilt == expected


def test_savings_use_custom_token_count_expression(spark):
    rows = [(n, 0, "system", "be very brief") for n in (1, 2, 3)] + [
        (2, 1, "user", "why"),
        (3, 1, "user", "how"),
    ]
    trie = build_prefix_trie(
        make_chats_df(spark, rows), tokens=F.size(F.split("text", " "))
    )
    expected = [
        (1, 0, None, 3, 1, 2, 6),
        (1, 1, 1, 3, 2, 2, 6),
        (2, 2, 1, 1, 0, 1, 0),
        (3, 2, 1, 1, 0, 1, 0),
    ]
    assert collect_tuples(trie.nodes.drop("ending")) == expected
    terminal_nodes_df = trie.endings.join(
        trie.nodes.select("ending", "depth"), "ending"
    )
    assert collect_tuples(terminal_nodes_df, "conv_id", "depth") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_empty_input_returns_no_nodes(spark):
    trie = build_prefix_trie(make_chats_df(spark, []))
    assert collect_tuples(trie.with_ends_sha256()) == collect_tuples(trie.forks()) == []
