"""Tests for the compression-based quality classifier, evaluated on held-out labels. The junk texts are synthetic."""

import math
import zlib
from statistics import mean

import pytest
import zstandard

from maisonry.llm.quality import drop_low_quality, score_quality, train_classifier
from maisonry.llm.queries import quality_scores
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_dicts, collect_tuples

_LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_text(seed: int) -> str:
    return (
        random_text(seed, 80)
        if seed % 2
        else random_text(seed, 80).upper().replace(" ", "$$ ")
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = dict(read_sample_rows(corpus_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_dicts(quality_scores(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored_rows
    )
    held_out = [
        (row, labels[row["doc_id"]])
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    for target_label, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            mean(
                row["predicted"] == label
                for row, label in held_out
                if label == target_label
            )
            > min_recall
        )
    assert mean((row["score"] - label) ** 2 for row, label in held_out) < 0.02
    assert mean(row["score"] - label for row, label in held_out) == pytest.approx(
        0, abs=0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for flip in (0, 1):
        corpus_dir = tmp_path / str(flip)
        labels = [
            (n, (n + flip * (zlib.crc32(str(n).encode()) % 3 == 1)) % 2)
            for n in range(60)
        ]
        make_documents_df(
            spark, ((n, make_labelled_text(n)) for n in range(60))
        ).write.parquet(f"{corpus_dir}/documents.parquet")
        make_df(spark, _LABELS_SCHEMA, labels).write.parquet(
            f"{corpus_dir}/labels.parquet"
        )
        results.append(collect_tuples(quality_scores(spark, str(corpus_dir))))
    assert results[0] == results[1] and all(
        predicted == n % 2 for n, _, _, predicted in results[0]
    )


def test_scores_depend_only_on_full_text_with_edge_case_rows_and_labels(spark):
    junk_suffix_row = (
        500,
        f"{random_text(500, 2000)} {' '.join(make_labelled_text(2 * n) for n in range(300, 500))}",
    )
    docs_df = make_documents_df(
        spark,
        [
            *((n, make_labelled_text(n)) for n in range(80)),
            junk_suffix_row,
            *edge_case_rows(),
        ],
    )
    labels = [
        *((n, n % 2) for n in range(60)),
        (0, 0),
        (1, 0),
        (61, None),
        (62, 7),
        (None, 1),
        (9000, 0),
        (9006, 1),
    ]
    classifier = train_classifier(docs_df, make_df(spark, _LABELS_SCHEMA, labels))
    scored_rows = collect_dicts(score_quality(docs_df, classifier))
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert len({(row["text"] or "", row["score"]) for row in scored_rows}) == len(
        {row["text"] or "" for row in scored_rows}
    )
    filtered_df = drop_low_quality(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df.filter("doc_id <= 500"), "doc_id", "score") == [
        (n, "other") for n in range(1, 80, 2)
    ]


def test_scores_match_reference_compression_with_both_dictionaries(spark):
    docs_df = make_documents_df(
        spark, [*((n, make_labelled_text(n)) for n in range(80)), *edge_case_rows()]
    )
    model = train_classifier(
        docs_df,
        make_df(spark, _LABELS_SCHEMA, [(n, n % 2) for n in range(60)]),
        dictionary_bytes=4096,
    )

    def compressed_size(text, dictionary):
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            9, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(text[offset : offset + 1024]))
            for offset in range(0, len(text), 1024)
        )

    assert model.slope > 0
    for row in collect_dicts(score_quality(docs_df, model)):
        text = (row["text"] or "").encode()
        bytes_saved = compressed_size(text, model.bad) - compressed_size(
            text, model.good
        )
        margin = (
            (bytes_saved + 64 * model.typical_margin) / (len(text) + 64) if text else 0
        )
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-model.slope * margin - model.intercept))
        )


def test_trains_on_examples_larger_than_dictionary(spark):
    long_junk_rows = [
        (n, " ".join(make_labelled_text(2 * (100 * n + part)) for part in range(12)))
        for n in range(0, 40, 2)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *long_junk_rows,
            *((n, make_labelled_text(n)) for n in (*range(1, 40, 2), *range(40, 60))),
        ],
    )
    model = train_classifier(
        docs_df,
        make_df(spark, _LABELS_SCHEMA, [(n, n % 2) for n in range(40)]),
        dictionary_bytes=4096,
    )
    assert min(len(text) for _, text in long_junk_rows) > 4096
    assert collect_tuples(score_quality(docs_df, model), "doc_id", "predicted") == [
        (n, n % 2) for n in range(60)
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "one"), (2, "two"), (3, None)])
    scored_rows = collect_dicts(
        score_quality(
            docs_df, train_classifier(docs_df, make_df(spark, _LABELS_SCHEMA, labels))
        )
    )
    assert [row["score"] for row in scored_rows] == pytest.approx([score] * 3)


def test_label_is_counted_once_for_duplicate_doc_ids(spark):
    docs_df = make_documents_df(
        spark, [*((1, f"version {n}") for n in range(50)), *[(2, "two")] * 50]
    )
    classifier = train_classifier(
        docs_df, make_df(spark, _LABELS_SCHEMA, [(1, 1), (2, 1)])
    )
    assert [
        row["score"] for row in collect_dicts(score_quality(docs_df, classifier))
    ] == pytest.approx([0.75] * 100)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_dicts(
            score_quality(
                docs_df,
                train_classifier(docs_df, make_df(spark, _LABELS_SCHEMA, [(1, 1)])),
            )
        )
        == []
    )
