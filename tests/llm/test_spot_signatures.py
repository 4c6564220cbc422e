"""Test spot signatures against a reference implementation, and matching against an all-pairs comparison."""

import random
import re
import unicodedata
from itertools import combinations, groupby, islice

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from maisonry.llm.spot_signatures import (
    SpotSigs,
    fingerprint_texts,
    decode_fingerprint,
    jaccard_similarity,
    match_fingerprints,
    match_stored_fingerprints,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_tuples


def reference_signatures(text, spots=SpotSigs()):
    runs = groupby(
        (text or "").lower(),
        lambda character: unicodedata.category(character)[0] in "LNM",
    )
    words = ["".join(run) for is_word, run in runs if is_word]
    skip_words = {*spots.anchors, *spots.stop_words}

    def get_chain(start):
        content_words = (
            words[position]
            for position in range(start, len(words))
            if words[position] not in skip_words
        )
        return islice(
            content_words,
            spots.distance - 1,
            spots.distance * spots.chain,
            spots.distance,
        )

    signatures = {
        (word, *get_chain(position + 1))
        for position, word in enumerate(words)
        if word in spots.anchors
    }
    return (signatures or {(" ", *words)}) | {("", *get_chain(0))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def make_article(seed, num_sentences):
    return [
        f"The {random_text(1000 * seed + n, 2)} of {random_text(-1000 * seed - n, 2)}."
        for n in range(num_sentences)
    ]


def test_signatures_combine_anchors_with_following_content_words():
    actual = reference_signatures("At a rally, THE mayor of the town was glad")
    assert actual == {
        *[("", "rally", "mayor"), ("a", "rally", "mayor")],
        *[("the", "mayor", "town"), ("the", "town", "glad"), ("was", "glad")],
    }


@pytest.mark.parametrize(
    "spots",
    [SpotSigs(), SpotSigs({"the", "de"}, {"of"}, distance=2, chain=3, percent=40)],
)
def test_fingerprints_and_similarity_match_reference(spark, sample, spots):
    texts = [
        text
        for _, text in edge_case_rows()
        + read_sample_rows(sample, "documents", "doc_id", "text")[:120]
    ]
    texts += [
        "the",
        "of the",
        "?!",
        "one two three",
        "one two four",
        " ".join(make_article(1, 20_000)),
    ]
    rows = [
        (n, text, (text or "")[: len(text or "") * 4 // 5].upper(), texts[n - 1])
        for n, text in enumerate(texts)
    ]
    input_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string, cut string, other string", rows)
    )
    result_df = fingerprint_texts(input_df, {"cut": "cut", "other": "other"}, spots)
    stored_similarity = jaccard_similarity(
        decode_fingerprint(F.col("fingerprint")),
        decode_fingerprint(F.col("cut_fingerprint")),
    )
    actual = collect_dicts(
        result_df.withColumn("stored", stored_similarity).orderBy("doc_id")
    )

    assert result_df.columns[: len(input_df.columns)] == input_df.columns and len(
        actual
    ) == len(rows)
    for n, row in enumerate(actual):
        signatures = reference_signatures(row["text"], spots)
        assert (
            len(row["fingerprint"].split()) == len(signatures)
            and row["other_fingerprint"] == actual[n - 1]["fingerprint"]
        )
        assert row["stored"] == row["near_cut"] and row["signatures"] == "other"
        for name in ("cut", "other"):
            similarity = jaccard(signatures, reference_signatures(row[name], spots))
            assert (row[f"near_{name}"], row[f"matches_{name}"]) == (
                similarity,
                similarity >= spots.percent / 100,
            )


def test_clusters_match_all_pairs_comparison_without_python_udfs(
    spark, sample, monkeypatch
):
    rng, texts = random.Random(2), []
    for seed in range(1, 13):
        sentences = make_article(seed, rng.randint(3, 40))
        for _ in range(20):
            sampled_sentences = [
                sentence for sentence in sentences if rng.random() < 0.85
            ]
            texts.append(
                " ".join(
                    sampled_sentences
                    + make_article(100 + len(texts), rng.randint(0, 2))
                )
            )
    texts += [
        " ".join(make_article(50, length)) for length in (2, 3, 4, 5, 7, 9, 12, 17, 30)
    ] + 30 * texts[:1]
    rows = [
        *enumerate(texts, 20_000),
        *edge_case_rows(),
        *read_sample_rows(sample, "documents", "doc_id", "text")[:300],
    ]

    doc_signatures = [
        (doc_id, reference_signatures(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in doc_signatures}
    for (a, signatures_a), (b, signatures_b) in combinations(doc_signatures, 2):
        if signatures_a and jaccard(signatures_a, signatures_b) >= 0.75:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )

    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        if writer._spark is spark:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = match_fingerprints(make_documents_df(spark, rows))
    assert collect_tuples(result_df) == sorted(
        (doc_id, len(signatures), min(clusters[doc_id]))
        for doc_id, signatures in doc_signatures
    )
    assert plans and not re.search("Python|InArrow|InPandas", "".join(plans))


def test_learned_anchors_match_stored_fingerprints_in_another_language(spark):
    # A synthetic language in which "ta" is the article and "od" is a less frequent preposition.
    def make_sentences(seed):
        return [
            f"Ta w{seed}x{n} w{seed}y{n}{'' if n % 4 else ' od'}." for n in range(20)
        ]

    texts = [" ".join(make_sentences(seed)) for seed in range(40)] + [
        " ".join(make_sentences(0)[:18]) + " home news login"
    ]
    rows = [*enumerate(texts + 50 * ["buy it now"] + ["la di da " * 50_000, None])]
    spots = SpotSigs().with_words_of(
        make_documents_df(spark, rows), anchor_share=0.2, stop_share=0.05
    )
    assert (spots.anchors, spots.stop_words) == ({"ta"}, {"od"})
    assert (
        jaccard(reference_signatures(texts[0]), reference_signatures(texts[40])) < 0.75
    )

    stored_df = (
        fingerprint_texts(make_documents_df(spark, rows), spots=spots)
        .drop("text")
        .replace("", None, "fingerprint")
    )
    cluster_ids = {40: 0} | dict.fromkeys(range(41, 91), 41)
    expected = [
        (n, len(reference_signatures(text, spots)), cluster_ids.get(n, n))
        for n, text in rows
    ]
    assert collect_tuples(match_stored_fingerprints(stored_df, spots)) == expected


def test_corpus_without_words_yields_no_anchors(spark):
    assert SpotSigs().with_words_of(
        make_documents_df(spark, [(1, None), (2, "?!")])
    ) == SpotSigs(frozenset(), frozenset())


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(match_fingerprints(make_documents_df(spark, [])))
        == collect_tuples(fingerprint_texts(make_documents_df(spark, [])))
        == []
    )
