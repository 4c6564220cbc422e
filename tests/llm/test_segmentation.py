"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter, defaultdict

import pytest
import sentencepiece

from maisonry.llm.lattice import Vocabulary
from maisonry.llm.queries import PIECE_MODEL, sampled_segmentations, get_vocabulary_path
from maisonry.llm.segmentation import decode_pieces, sample_segmentations
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path(PIECE_MODEL)


def all_segmentations(model_file, text, alpha):
    """Return the probability of each segmentation of a text whose characters are all in the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file)
    log_probs = Vocabulary.load(model_file).log_probs

    def enumerate_segmentations(suffix):
        splits = (
            (model.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        )
        return (
            [
                (id_, *ids)
                for id_, tail in splits
                if id_ != model.unk_id()
                for ids in enumerate_segmentations(tail)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(model.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_sample_segmentations_round_trip_and_are_unique(spark, sample, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file)
    segmentations_by_doc = defaultdict(list)
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    for row in collect_dicts(sampled_segmentations(spark, sample)):
        assert row["round_trip"] and model.decode(row["ids"]) == (
            texts[row["doc_id"]] or ""
        )
        assert (
            -math.inf < row["log_prob"] <= 0 and -math.inf < row["log_inclusion"] <= 0
        )
        segmentations_by_doc[row["doc_id"]].append(tuple(row["ids"]))
    for doc_id, text in texts.items():
        assert (
            len(set(segmentations_by_doc[doc_id]))
            == len(segmentations_by_doc[doc_id])
            >= (3 if len(text or "") > 9 else 1)
        )


def test_oversized_sample_returns_every_segmentation_with_its_probability(
    spark, model_file
):
    expected = all_segmentations(model_file, "the  cat", 0.5)
    actual = collect_dicts(
        sample_segmentations(
            make_documents_df(spark, [(1, "the  cat")]), model_file, len(expected) + 5
        )
    )
    assert len(actual) == len(expected) > 50 and {
        row["log_inclusion"] for row in actual
    } == {0}
    assert {
        tuple(row["ids"]): math.exp(row["log_prob"]) for row in actual
    } == pytest.approx(expected)


def test_distribution_matches_sampling_without_replacement(spark, model_file):
    num_trials = 12_000
    probs = all_segmentations(model_file, "the a", 0.1)
    actual = collect_dicts(
        sample_segmentations(
            make_documents_df(spark, ((n, "the a") for n in range(num_trials))),
            model_file,
            3,
            0.1,
        )
    )
    sample_counts = Counter((row["sample"], tuple(row["ids"])) for row in actual)
    weights = Counter()
    for row in actual:
        weights[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_trials
        )
    for ids, p in probs.items():
        other_probs = [q for other_ids, q in probs.items() if other_ids != ids]
        p_second = sum(q * p / (1 - q) for q in other_probs)
        pairs = (
            (q, r)
            for i, q in enumerate(other_probs)
            for j, r in enumerate(other_probs)
            if i != j
        )
        p_third = sum(q * r / (1 - q) * p / (1 - q - r) for q, r in pairs)
        for rank, expected_prob in enumerate((p, p_second, p_third), 1):
            assert sample_counts[rank, ids] / num_trials == pytest.approx(
                expected_prob, abs=4 * math.sqrt(expected_prob / num_trials)
            )
        assert weights[ids] == pytest.approx(p, abs=4 * math.sqrt(p / num_trials))


def test_samples_depend_on_row_key_and_not_on_other_rows(spark, model_file):
    rows = [(n, random_text(n % 5, 60)) for n in range(20)]

    def collect_samples(input_rows, seed=0):
        return collect_tuples(
            sample_segmentations(
                make_documents_df(spark, input_rows), model_file, seed=seed
            ),
            "doc_id",
            "sample",
            "ids",
        )

    all_samples = collect_samples(rows)
    assert (
        all_samples[:9]
        == collect_samples(rows[2::-1])
        != collect_samples(rows[:3], seed=1)
    )
    assert len({tuple(ids) for _, _, ids in all_samples}) == 60


def test_edge_case_rows_round_trip_exactly(spark, model_file):
    samples_df = sample_segmentations(
        make_documents_df(spark, edge_case_rows()), model_file
    )
    decoded_rows = collect_dicts(
        samples_df.withColumn("text", decode_pieces("ids", model_file)).drop("ids")
    )
    expected = Counter((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert (
        Counter(
            (row["doc_id"], row["text"]) for row in decoded_rows if row["sample"] == 1
        )
        == expected
    )
    assert all(
        row["round_trip"] and (row["doc_id"], row["text"]) in expected
        for row in decoded_rows
    )


def test_decoding_skips_null_out_of_range_and_control_ids(spark, model_file):
    valid_ids = sentencepiece.SentencePieceProcessor(model_file).encode("Hi 🦜")
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [1, *valid_ids, None, -4, 10**6, 2], valid_ids[:-1]]),
    )
    assert collect_tuples(ids_df.select("n", decode_pieces("ids", model_file))) == [
        *enumerate(["", "", "Hi 🦜", "Hi �"])
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, model_file, rows):
    actual = collect_tuples(
        sample_segmentations(make_documents_df(spark, rows), model_file)
    )
    assert actual == [(doc_id, 1, [], 0.0, 0.0, True) for doc_id, _ in rows]
