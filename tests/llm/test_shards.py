"""Test that sharding preserves all rows and stays balanced and deterministic with duplicate rows."""

from collections import Counter

import pytest

from maisonry.llm import shards
from maisonry.llm.batches import select_id_and_text
from maisonry.llm.shards import Shards
from tests.llm.corpus import make_documents_df, random_text
from tests.support import collect_tuples


@pytest.mark.parametrize("crowded_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_shards(spark, monkeypatch, crowded_id):
    monkeypatch.setattr(shards, "_COPIES_AT_ONCE", 300)
    rows = [
        *((n, random_text(n, 20)) for n in range(2000)),
        *[(crowded_id, random_text(7, 20))] * 1001,
    ]
    sharded = Shards.of(
        select_id_and_text(make_documents_df(spark, rows)), shard_bytes=20_000
    )
    actual = collect_tuples(sharded.rows, "doc_id", "text", "shard")
    assert Counter(row[:2] for row in actual) == Counter(rows)
    shard_sizes = Counter(shard for *_, shard in actual)
    assert (
        shard_sizes.keys() == set(range(sharded.count))
        and max(shard_sizes.values()) < 1.5 * len(rows) / sharded.count
    )


def test_shard_assignment_is_independent_of_row_order(spark):
    rows = [*((n, random_text(n, 20)) for n in range(100)), *[(3, "again")] * 500]
    forward_df, reversed_df = (
        Shards.of(select_id_and_text(make_documents_df(spark, ordered_rows)), 2000).rows
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_tuples(forward_df) == collect_tuples(reversed_df)
