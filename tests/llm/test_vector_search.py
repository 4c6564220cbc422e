"""Test LSH vector search against brute-force nearest-neighbor search."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from maisonry.llm.queries import nearest_vectors
from maisonry.llm.vector_search import (
    HashTables,
    VectorIndex,
    _filter_valid_vectors,
    measure_recall,
    probing_sequence,
)
from maisonry.operators.frames import union_all
from tests.llm.corpus import read_sample_rows, add_conflicting_columns
from tests.support import make_df, collect_dicts, collect_tuples


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def reference_nearest_neighbors(rows, query_step, k):
    valid_rows = [
        (n, v)
        for n, v in rows
        if n is not None and v and any(v) and None not in v and np.isfinite(v).all()
    ]
    ids = np.array([n for n, _ in valid_rows])
    vectors = np.array([v for _, v in valid_rows], np.float32).astype(float)
    for query_id, query in zip(
        ids[ids % query_step == 0].tolist(), vectors[ids % query_step == 0]
    ):
        ranked = sorted(
            {
                (-score, n)
                for score, n in zip((vectors * query).sum(axis=1), ids)
                if n != query_id
            }
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def test_sample_meets_recall_target_with_exact_scores(spark, sample):
    rows = read_sample_rows(sample, "embeddings", "vec_id", "embedding")
    actual = collect_tuples(nearest_vectors(spark, sample))
    ground_truth = {
        (query, n): (rank, score)
        for query, rank, n, score in reference_nearest_neighbors(rows, 20, len(rows))
    }
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in reference_nearest_neighbors(rows, 20, 20)
    )
    assert [score for *_, score in actual] == pytest.approx(
        [ground_truth[q, n][1] for q, _, n, _ in actual], abs=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert sum(
        ground_truth[query, n][0] <= 20 for query, _, n, _ in actual
    ) >= 0.93 * len(actual)


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 24))[np.arange(6000) % 60] + 0.25 * rng.normal(
        size=(6000, 24)
    )
    vectors *= rng.uniform(0.8, 1, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    index = VectorIndex(embeddings_df, cell_values=20_000)
    queries_df = embeddings_df.filter("vec_id % 23 = 0")
    hash_tables = index.tune(queries_df, 10)
    exact_df = index.search_exactly(queries_df, 10)
    assert [row[:3] for row in collect_tuples(exact_df)] == [
        row[:3] for row in reference_nearest_neighbors(rows, 23, 10)
    ]
    assert measure_recall(index.search(queries_df, 10, hash_tables), exact_df) >= 0.93
    indexed_buckets = hash_tables.buckets(vectors)
    assert (
        np.mean(
            [
                np.isin(indexed_buckets, probed).any(axis=1)
                for probed in hash_tables.probed_buckets(vectors[:100])
            ]
        )
        < 0.2
    )


def test_rows_in_skewed_bucket_are_shuffled_once_per_hash_table_for_any_query_count(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 8))
    vectors[:1000] = vectors[0] + 1e-4 * rng.normal(size=(1000, 8))
    embeddings_df = make_embeddings_df(
        spark,
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()),
    )
    index = VectorIndex(embeddings_df, cell_values=800)
    hash_tables = HashTables.draw(
        8, index.radius, width=1.0, tables=3, hashes=8, seed=0
    )
    batches = index._cells(replace(hash_tables, probes=hash_tables.probes[:3])).waves()
    assert len(batches) == 3
    for query_step in (1000, 2):
        routed_df = union_all(
            index._routed(
                _filter_valid_vectors(
                    embeddings_df.filter(f"vec_id % {query_step} = 0")
                ),
                batch,
            )
            for batch in batches
        )
        indexed_rows, query_rows = (
            collect_tuples(routed_df.filter(condition), "vec_id", "cell")
            for condition in ("NOT is_query", "is_query")
        )
        assert Counter(n for n, _ in indexed_rows) == dict.fromkeys(range(3000), 3)
        assert max(Counter(cell for _, cell in indexed_rows).values()) < 150
        cells_per_query = Counter(n for n, _ in query_rows)
        assert cells_per_query[0] >= 30 and 3 <= cells_per_query[2000] <= 12


def test_invalid_vectors_are_excluded_and_ties_break_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *((5 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [9.0, 9.0]),
        (41, [2.0, 0.5]),
        (41, [2.0, 0.5]),
    ]
    rows += [(n, [0.1, 0.7]) for n in range(50, 300)]
    embeddings_df = make_embeddings_df(spark, rows)
    index = VectorIndex(embeddings_df, cell_values=200)
    queries_df = embeddings_df.filter("vec_id % 5 = 0")
    actual = collect_tuples(
        index.search(queries_df, 4, index.tune(queries_df, 4)),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [row[:3] for row in reference_nearest_neighbors(rows, 5, 4)]


def test_duplicate_id_is_indexed_and_returned_once(spark):
    rows = [*((n, [1.0, n / 64]) for n in range(1, 60)), *[(0, [2.0, 2.0])] * 200]
    embeddings_df = make_embeddings_df(spark, rows)
    index = VectorIndex(embeddings_df, cell_values=20)
    assert index.count == 60
    actual = collect_tuples(
        index.search_exactly(embeddings_df.filter("vec_id < 2"), 2),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [(0, 1, 59), (0, 2, 58), (1, 1, 0), (1, 2, 59)]


def test_query_with_empty_buckets_still_returns_all_other_rows(spark):
    embeddings_df = make_embeddings_df(
        spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.5]), (3, [0.0, 1.0, 2.0])]
    )
    index = VectorIndex(embeddings_df)
    narrow_bucket_tables = HashTables.draw(
        index.dimension, index.radius, width=1e-3, tables=1, hashes=8, seed=0
    )
    result_df = index.search(
        embeddings_df.filter("vec_id = 0"), 20, narrow_bucket_tables
    )
    assert collect_tuples(result_df) == [(0, 1, 2, 0.5), (0, 2, 3, 0), (0, 3, 1, -1)]


def test_probes_are_unique_and_ordered_by_boundary_distance():
    probes = probing_sequence(3).tolist()
    assert probes[:4] == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 0]] and probes[
        -1
    ] == [-1, -1, -1]
    assert len(set(map(tuple, probes))) == len(probes) == 27


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_input_without_neighbors_returns_no_rows(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    index = VectorIndex(embeddings_df)
    assert (
        collect_dicts(index.search(embeddings_df, 3, index.tune(embeddings_df, 3)))
        == []
    )
