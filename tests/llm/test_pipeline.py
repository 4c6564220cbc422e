"""Tests for the corpus pipeline stages, chained and in isolation. The credential and junk text are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from maisonry.session import materialize
from tests.llm.corpus import edge_case_rows, random_text, add_conflicting_columns
from tests.support import make_df, collect_dicts, collect_tuples

_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, labels):
    docs_df = make_df(
        spark,
        _DOCUMENTS_SCHEMA,
        ((n, text, None, "web", text and len(text) or None) for n, text in rows),
    )
    add_conflicting_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    texts = {
        n: (
            random_text(n, 90)
            if n % 2
            else random_text(n, 90).upper().replace(" ", "!! ")
        )
        for n in range(100, 180)
    }
    texts |= {
        201: texts[101],
        203: texts[103] + " more",
        205: f"{random_text(205, 90)} token = '{'0a1b' * 8}' end",
    }
    docs_df = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *edge_case_rows()],
        ((n, n % 2) for n in range(100, 160)),
    )
    schema, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append({row["doc_id"]: row for row in collect_dicts(docs_df)})

    quality_filtered, exact_deduped, near_deduped, redacted, packed = stage_outputs
    assert quality_filtered.keys() & texts.keys() == {n for n in texts if n % 2}
    assert (quality_filtered.keys() - exact_deduped.keys()) & texts.keys() == {101}
    assert exact_deduped.keys() - near_deduped.keys() == {203}
    assert [n for n in near_deduped if near_deduped[n] != redacted[n]] == [205]
    assert redacted[205]["text"].endswith(" token = '[REDACTED]' end")
    assert redacted[205]["n_chars"] == len(redacted[205]["text"])
    assert packed.keys() == redacted.keys()


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", []),
        ("exact_dedup", [9000, 9001, None, 9009, 9100]),
        ("near_dedup", [9010, 9100]),
        ("secret_scan", []),
        ("packing", []),
    ],
)
def test_standalone_stage_handles_edge_cases_and_text_larger_than_batch(
    spark, tmp_path, name, dropped
):
    rows = [*edge_case_rows(), (1, f"{random_text(5, 1000)} " * 650)]
    assert len(rows[-1][1]) > 4 << 20
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, write_corpus(spark, tmp_path, rows, []), str(tmp_path)
    )
    output_rows = collect_tuples(
        result_df.filter("start = 0") if name == "packing" else result_df, "doc_id"
    )
    assert Counter(n for (n,) in output_rows) == Counter(n for n, _ in rows) - Counter(
        dropped
    )


@pytest.mark.parametrize(
    "rows, packed",
    [([], []), ([(1, "a b"), (2, "a b"), (3, "A  b"), (4, None)], [2, 4])],
)
def test_runs_end_to_end_without_labels(spark, tmp_path, rows, packed):
    write_corpus(spark, tmp_path, rows, [])
    assert (
        sorted(
            row["doc_id"]
            for row in collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
        )
        == packed
    )
