"""Test the suffix index against a naive suffix sort, and deduplication against a sliding-window reference."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maisonry.llm.batches import flatten_to_bytes
from maisonry.llm.collection_bwt import START_SYMBOL, build_suffix_index
from maisonry.llm.queries import repeated_passages
from maisonry.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def reference_substring_dedup(rows, width):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window = {}
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if (
                first_doc_by_window.setdefault(text[offset : offset + width], doc_id)
                < doc_id
            ):
                duplicate_mask[offset : offset + width] = b"x" * width
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": removed_spans,
            "kept": kept_bytes,
        }


def assert_index_correct(strings, scratch_dir, chunk_rows):
    index = build_suffix_index(
        *flatten_to_bytes(pa.array(strings, pa.binary())),
        scratch_dir.as_uri(),
        chunk_rows,
    )
    suffixes = sorted(
        (text[offset:], n, offset)
        for n, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    assert [*zip(index.string, index.length)] == [
        (n, len(suffix)) for suffix, n, _ in suffixes
    ]
    assert index.bwt.tolist() == [
        strings[n][offset - 1] if offset else START_SYMBOL for _, n, offset in suffixes
    ]
    adjacent_pairs = zip([(b"",), *suffixes], suffixes)
    assert index.lcp.tolist() == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in adjacent_pairs
    ]
    assert not list(scratch_dir.iterdir())


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab\x00é", max_size=9).map(str.encode), max_size=7),
    st.sampled_from([1, 3, 8, 1000]),
)
def test_index_matches_sorted_suffixes_for_any_chunk_size(
    tmp_path_factory, strings, chunk_rows
):
    assert_index_correct(strings, tmp_path_factory.mktemp("passes"), chunk_rows)


def test_lcp_values_above_255_do_not_overflow(tmp_path):
    assert_index_correct([b"ab" * 150, b"b" + b"ab" * 140, b"c"], tmp_path, 100)


def test_sample_matches_reference(spark, sample):
    expected = [
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_bytes"] - len(r["kept"]),
            len(r["removed"]),
            hashlib.sha256(r["kept"]),
        )
        for r in reference_substring_dedup(
            read_sample_rows(sample, "documents", "doc_id", "text"), 50
        )
    ]
    assert collect_tuples(repeated_passages(spark, sample)) == [
        (*counts, digest.hexdigest()) for *counts, digest in expected
    ]


@pytest.mark.parametrize("crowded", [20_000, 5])
def test_shared_passages_window_boundaries_and_edge_cases_match_reference(
    spark, crowded
):
    passage = random_text(50, 40)
    window = "".join(random.Random(1).choices("qwertyuiop", k=50))
    texts = [
        f"{random_text(n, n % 20)} {passage[n % 7 :]} {random_text(-n, 9)}"
        for n in range(100, 160)
    ]
    texts += [
        window[:25],
        window[25:],
        window,
        f"<{window[:49]}>",
        f"<{window}{window}>",
        "ha" * 200,
        "ah" * 90,
        "z" * 50,
    ]
    rows = [
        *enumerate(texts),
        (70, random_text(70, 30) * 2),
        (70, random_text(70, 30)),
        (71, random_text(70, 30)),
        *edge_case_rows(),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), shard_bytes=40_000, crowded=crowded
    )
    assert_same_rows(collect_dicts(result_df), reference_substring_dedup(rows, 50))


def test_row_duplicated_across_shards_is_not_deduplicated_against_itself(spark):
    rows = [
        (1, random_text(80, 12)),
        *[(2, f"{random_text(80, 12)} {random_text(81, 20)}")] * 100,
        (3, random_text(81, 15)),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), shard_bytes=6000
    )
    assert_same_rows(collect_dicts(result_df), reference_substring_dedup(rows, 50))


@pytest.mark.parametrize("width", [1, 11, 12])
def test_dense_random_matches(spark, width):
    rng = random.Random(width)
    rows = [
        (
            rng.randrange(-(2**62), 2**62),
            "".join(rng.choices("ab", k=rng.randrange(90))),
        )
        for _ in range(60)
    ]
    assert_same_rows(
        collect_dicts(remove_repeated_passages(make_documents_df(spark, rows), width)),
        reference_substring_dedup(rows, width),
    )


def test_texts_are_shuffled_once(spark, sample):
    assert (
        get_executed_plan(repeated_passages(spark, sample)).count(
            "ReusedExchange [doc_id"
        )
        >= 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(make_documents_df(spark, []))) == []
