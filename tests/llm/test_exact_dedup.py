"""Tests for exact deduplication, checked against a plain group-by."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from maisonry.llm.exact_dedup import (
    _build_duplicate_filter,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from maisonry.llm.queries import exact_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    run_statement,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def test_matches_reference_sql_on_sample(spark, sample):
    assert_same_rows(
        collect_dicts(exact_duplicates(spark, sample)),
        run_statement("exact_duplicates", sample),
    )


@pytest.mark.parametrize(
    "keep, pick, filter_bytes", [("last", max, 1 << 20), ("first", min, 8)]
)
def test_groups_edge_cases_and_hot_key_regardless_of_filter_saturation(
    spark, keep, pick, filter_bytes
):
    rows = [
        *edge_case_rows(),
        *((n, "hot" if n % 3 == 0 else f"text {n}") for n in range(3000)),
        (None, "hot"),
        (-1, "Hot"),
    ]
    marked = collect_dicts(
        mark_exact_duplicates(make_documents_df(spark, rows), keep, filter_bytes)
    )
    group_sizes = Counter(text or "" for _, text in rows)
    assert Counter((row["doc_id"], row["text"]) for row in marked) == Counter(rows)
    assert Counter(row["text"] or "" for row in marked if row["kept"]) == Counter(
        set(group_sizes)
    )
    for row in marked:
        text = row["text"] or ""
        ids = [
            doc_id
            for doc_id, other_text in rows
            if (other_text or "") == text and doc_id is not None
        ]
        assert (row["keep_id"], row["group_size"], row["row"]) == (
            pick(ids, default=None),
            group_sizes[text],
            "other",
        )
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert not row["kept"] or row["doc_id"] == row["keep_id"]


def test_filter_matches_all_duplicates_with_few_false_positives(spark):
    df = spark.range(0, 100_000, numPartitions=5).select(
        (F.col("id") % 95_000).alias("value")
    )
    candidates = df.filter(_build_duplicate_filter(df, F.xxhash64("value"), 1 << 20))
    true_positives, false_positives = candidates.agg(
        F.count_if(F.col("value") < 5000), F.count_if(F.col("value") >= 5000)
    ).first()
    assert true_positives == 10_000 and false_positives < 200


def test_drop_duplicates_preserves_all_columns(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (0, "")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated) == [
        (2, "a", *["other"] * len(CONFLICTING_COLUMNS)),
        (3, None, *["other"] * len(CONFLICTING_COLUMNS)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(mark_exact_duplicates(make_documents_df(spark, []))) == []
