"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from maisonry.llm import near_dedup
from maisonry.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from maisonry.llm.queries import near_duplicates
from maisonry.llm.shingles import TensoredBands
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    run_statement,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def reference_duplicate_groups(rows):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and 100 * overlap >= 75 * (len(shingles_a) + len(shingles_b) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (n, len(shingle_sets[n]), labels[n], n == labels[n])
        for n, _ in rows
        if n is not None
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        collect_dicts(near_duplicates(spark, sample)),
        run_statement("near_duplicates", sample),
    )


def test_chains_clusters_thresholds_and_edge_cases_match_brute_force(spark):
    chain = [random_text(10, 120)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 3))
    borderline = [
        apply_random_edits(random_text(11, 150), 100 + n, 2 + n % 3) for n in range(80)
    ]
    boilerplate = [
        f"{random_text(12, 80)} {random_text(200 + n, 8 + n % 25)}" for n in range(80)
    ]
    boundary_cases = [
        "a b c d e f g",
        "A b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
        "É x",
        "é x",
        "é  X\n",
    ]
    rows = [
        *enumerate(chain + borderline + boilerplate + boundary_cases),
        *edge_case_rows(),
    ]
    assert collect_tuples(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == reference_duplicate_groups(rows)


@pytest.fixture
def compared(monkeypatch):
    """Record the node pairs whose shingle sets are compared during the test."""
    pairs = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(candidates_df, *args):
        pairs.extend(map(frozenset, collect_tuples(candidates_df, "a", "b")))
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    return pairs


def test_templated_documents_are_compared_at_most_once_per_pair(spark, compared):
    rng = random.Random(0)
    rows = [
        (
            n,
            " ".join(
                f"{random_text(slot, 19)} {rng.choice(['yes', 'no'])}"
                for slot in range(100)
            ),
        )
        for n in range(200)
    ]
    assert collect_tuples(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == reference_duplicate_groups(rows)
    assert 0 < len(set(compared)) == len(compared) <= 200 * 199 // 2


def test_comparison_count_is_linear_for_large_buckets(spark, compared):
    duplicates = [apply_random_edits(random_text(20, 100), n, 1) for n in range(600)]
    non_duplicates = [
        f"{random_text(21, 100)} {random_text(1000 + n, 25)}" for n in range(600)
    ]
    groups = collect_tuples(
        near_duplicate_groups(
            make_documents_df(spark, enumerate(duplicates + non_duplicates))
        ),
        "doc_id",
        "component_id",
    )
    assert groups == [(n, 0 if n < 600 else n) for n in range(1200)]
    assert len(compared) < 5 * 1200


def test_half_key_collision_rate_matches_theory():
    bands = TensoredBands()
    rng = np.random.default_rng(1)
    shingle_hashes = rng.integers(0, 2**64, (2000, 200), np.uint64)
    left, right = (
        bands.half_keys(list(part)).flatten().to_numpy()
        for part in (shingle_hashes[:, :175], shingle_hashes[:, 25:])
    )
    collisions = (left == right).reshape(2000, -1).sum(axis=1)
    collision_prob = 0.75**bands.hashes
    assert collisions.mean() == pytest.approx(
        bands.collections * collision_prob, rel=0.02
    )
    assert collisions.var() == pytest.approx(
        bands.collections * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert (
        bands.miss_probability(0.75) < 1 / 27_000
        and bands.miss_probability(0.85) < 1 / 2e8
    )


def test_dedup_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text(30, 100)
    docs_df = make_documents_df(
        spark,
        [
            (5, text),
            (3, apply_random_edits(text, 1, 1)),
            (7, None),
            (8, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_tuples(
        deduped_df, "doc_id"
    ) == [(None,), (3,), (7,), (8,)]


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    first = random_text(31, 100)
    second = random_text(32, 100)
    unrelated = random_text(33, 100)
    similar_texts = {second, apply_random_edits(second, 2, 1)}
    rows = [
        *[(1, first)] * 3,
        (2, apply_random_edits(first, 1, 1)),
        (2, unrelated),
        *((3, text) for text in similar_texts),
    ]
    *other_rows, (last_id, last_text) = collect_tuples(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert (
        other_rows == [(1, first), (2, unrelated)]
        and last_id == 3
        and last_text in similar_texts
    )


def test_identical_rows_are_deduplicated_before_comparison(spark, monkeypatch):
    row_counts = []
    original_linked = near_dedup._linked
    monkeypatch.setattr(
        near_dedup,
        "_linked",
        lambda *args: row_counts.append(args[1].count()) or original_linked(*args),
    )
    rows = [
        *[(4, random_text(34, 100))] * 500,
        (9, apply_random_edits(random_text(34, 100), 1, 1)),
    ]
    assert collect_tuples(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == reference_duplicate_groups(rows) and row_counts == [2]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(near_duplicate_groups(make_documents_df(spark, []))) == []
