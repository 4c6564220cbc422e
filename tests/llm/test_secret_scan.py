"""Test rule-based spans against reference regexes, and learned formats on held-out credentials.

All credentials in this module are synthetic.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from maisonry.llm import secret_scan
from maisonry.llm.automata import infer_automaton
from maisonry.llm.queries import secret_spans
from maisonry.llm.secret_scan import (
    _least_hashes,
    find_secrets,
    learn_formats,
    redacted,
    extract_rule_credentials,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_dicts, collect_tuples

_SECRET_FORMATS = {
    "access": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "hex": ("", "0123456789abcdef", 32),
    "vendor": ("demo_", string.ascii_letters + string.digits, 30),
}


def make_fake_secret(kind: str, seed: int) -> str:
    prefix, alphabet, length = _SECRET_FORMATS[kind]
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def find_rule_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_state_merging(examples):
    """Run state merging on the full prefix tree and return a function giving a string's log-probability at its length."""
    char_classes = (
        string.digits,
        "abcdef",
        string.ascii_lowercase[6:],
        "ABCDEF",
        string.ascii_uppercase[6:],
    )
    transition_counts = {}
    emission_counts = {}
    edges = {}

    def get_char_class(character):
        return next(
            (char_class for char_class in char_classes if character in char_class),
            character,
        )

    for example in examples:
        path = tuple(map(get_char_class, example))
        for depth, (char_class, character) in enumerate(
            [*zip(path, example), (None, None)]
        ):
            transition_counts.setdefault(path[:depth], Counter())[char_class] += 1
            emission_counts.setdefault(path[:depth], Counter())[character] += 1
            edges.setdefault(path[:depth], {}).update(
                {char_class: path[: depth + 1]} if char_class else {}
            )

    def are_compatible(a, b):
        m = transition_counts[a].total()
        n = transition_counts[b].total()
        bound = math.sqrt(math.log(2 / 0.001) / 2) * (m**-0.5 + n**-0.5)
        within_bound = all(
            abs(transition_counts[a][label] / m - transition_counts[b][label] / n)
            <= bound
            for label in transition_counts[a] | transition_counts[b]
        )
        return within_bound and all(
            are_compatible(edges[a][label], edges[b][label])
            for label in edges[b]
            if label in edges[a]
        )

    def merge_states(a, b):
        transition_counts[a] += transition_counts[b]
        emission_counts[a] += emission_counts[b]
        for label, child in edges[b].items():
            if edges[a].setdefault(label, child) != child:
                merge_states(edges[a][label], child)

    red = [()]
    while blue := [
        (state, label)
        for state in red
        for label in sorted(edges[state])
        if edges[state][label] not in red
    ]:
        parent, label = blue[0]
        state = edges[parent][label]
        if compatible_states := [
            other for other in red if are_compatible(other, state)
        ]:
            edges[parent][label] = compatible_states[0]
            merge_states(compatible_states[0], state)
        else:
            red.append(state)

    def log_probability(text):
        state, total = (), 0
        for character in text:
            if not (
                count := transition_counts[state][
                    char_class := get_char_class(character)
                ]
            ):
                return -math.inf
            num_seen = sum(emission_counts[state][other] > 0 for other in char_class)
            emission_prob = (
                emission_counts[state][character] + num_seen / len(char_class)
            ) / (count + num_seen)
            total += math.log(
                emission_prob
                * count
                / (transition_counts[state].total() - transition_counts[state][None])
            )
            state = edges[state][char_class]
        return total

    return log_probability


def test_sample_reports_all_rule_spans_and_none_for_clean_documents(spark, sample):
    texts = dict(read_sample_rows(sample, "documents", "doc_id", "text"))
    actual = collect_dicts(secret_spans(spark, sample))
    assert (
        len(actual) == len(texts)
        and sum(row["n_format"] for row in actual)
        >= sum(row["n_hex"] for row in actual)
        > 0
    )
    for row in actual:
        spans = [
            ":".join(map(str, span)) for span in find_rule_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("format")
        ] == spans
        assert all(
            row[f"n_{kind}"] == ",".join(spans).count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert spans or not row["spans"]


def test_rule_spans_match_reference_on_edge_cases(spark):
    texts = [
        f"🙂é ApiKey' :  \"{make_fake_secret('hex', 1)}\" x{make_fake_secret('access', 2)}y",
        "token=abcde secret=abcdef token=token=abcdef passwd:\tabcdef ſecret=abcdef toKen=a password:pass:abcdef",
        f"{'a' * 23} {'a' * 24} AKIA{'B' * 15} AKIA{'1' * 30}",
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    scanned_rows = collect_dicts(
        find_secrets(docs_df, learn_formats(extract_rule_credentials(docs_df), docs_df))
    )
    assert len(scanned_rows) == len(texts) + len(edge_case_rows())
    for row in scanned_rows:
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] != "format"
        ]
        assert spans == find_rule_spans(row["text"])


def test_assignment_span_includes_key_name_and_precedes_nested_spans(spark, tmp_path):
    texts = [
        f"é Token = '{make_fake_secret('access', 1)}'",
        f"{'b' * 23}api_key=zzzzzz",
        "password = short",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 1, 1, 0, "assign:2:31,access:11:31"),
        (1, 1, 0, 1, "hex:0:24,assign:23:37"),
        (2, 0, 0, 0, ""),
    ]
    actual = collect_tuples(
        secret_spans(spark, tmp_path),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest())
        for *counts, spans in expected
    ]


def test_learned_formats_redact_bare_credentials_without_false_positives(spark):
    labelled_rows = [
        (kind, make_fake_secret(kind, seed))
        for kind in _SECRET_FORMATS
        for seed in range(300)
    ] + [(None, "x"), ("hex", None)]
    held_out_secrets = {n: make_fake_secret("vendor", 1000 + n) for n in range(100)}
    benign_text = "internationalisation 4111111111111111 well-known_file.name/of/a/page"
    texts = {
        n: f"{random_text(n, 50)} é {held_out_secrets.get(n, benign_text)}. {random_text(-n, 50)}"
        for n in range(200)
    }
    docs_df = make_documents_df(spark, texts.items())
    model = learn_formats(
        make_df(spark, "kind string, value string", labelled_rows), docs_df
    )
    num_detected = 0
    for row in collect_dicts(
        find_secrets(docs_df, model).withColumn("clean", redacted(F.col("text"), model))
    ):
        detected = [row["text"][span["start"] : span["end"]] for span in row["secrets"]]
        assert detected in ([], [held_out_secrets.get(row["doc_id"])])
        assert row["clean"] == (
            row["text"].replace(detected[0], "[REDACTED]") if detected else row["text"]
        )
        num_detected += len(detected)
    assert num_detected >= 95


def test_learned_spans_match_reference_state_merging_and_scoring(spark):
    examples = {
        kind: [make_fake_secret(kind, seed) for seed in range(200)]
        for kind in _SECRET_FORMATS
    }
    bare_secrets = [
        make_fake_secret(kind, 1000 + n)[: 99 if n % 4 else 20]
        for n in range(12)
        for kind in _SECRET_FORMATS
    ]
    texts = [
        f"{random_text(n, 200)} {token} {token[::-1]} {random_text(-n, 9)}"
        for n, token in enumerate(bare_secrets)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    labelled_rows = [(kind, value) for kind in examples for value in examples[kind]]
    result_df = find_secrets(
        docs_df,
        learn_formats(
            make_df(spark, "kind string, value string", labelled_rows), docs_df
        ),
    )

    scorers_by_length = {
        len(values[0]): reference_state_merging(values) for values in examples.values()
    }
    tokens = [
        (n, match)
        for n, text in enumerate(texts)
        for match in re.finditer("[A-Za-z0-9_]+", text)
    ]
    bigram_counts = Counter(
        bigram for _, match in tokens for bigram in pairwise(f" {match[0]} ")
    )
    context_counts = Counter(first for first, _ in bigram_counts.elements())
    expected = {}
    for n, match in (
        token for token in tokens if len(token[1][0]) in scorers_by_length
    ):
        background_log_prob = sum(
            math.log((bigram_counts[a, b] + 1) / (context_counts[a] + 128))
            for a, b in pairwise(f" {match[0]} ")
        )
        if (
            log_odds := scorers_by_length[len(match[0])](match[0]) - background_log_prob
        ) >= 16:
            expected[n, *match.span()] = log_odds
    spans_df = (
        result_df.select("doc_id", F.inline("secrets"))
        .filter("kind = 'format'")
        .drop("kind")
    )
    assert len(expected) > 20 and {
        row[:3]: row[3] for row in collect_tuples(spans_df)
    } == pytest.approx(expected)


def test_key_like_tokens_of_other_lengths_are_not_redacted(spark):
    def make_key(seed, length=40):
        return "".join(
            random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
        )

    labelled_df = make_df(
        spark,
        "kind string, value string",
        [("vendor", make_key(seed)) for seed in range(300)],
    )
    docs_df = make_documents_df(
        spark,
        [
            (0, f"{make_key(1000)} {make_key(1001, 16)} {make_key(1002, 90)}"),
            (1, random_text(1, 5000)),
        ],
    )
    redacted_df = docs_df.filter("doc_id = 0").select(
        redacted(F.col("text"), learn_formats(labelled_df, docs_df))
    )
    assert collect_tuples(redacted_df) == [
        (f"[REDACTED] {make_key(1001, 16)} {make_key(1002, 90)}",)
    ]


def test_huge_hex_runs_are_all_detected_with_bounded_training_sample(
    spark, monkeypatch
):
    sampled_dfs = []

    def spy_least_hashes(values_df, sample_size):
        sampled_dfs.append(_least_hashes(values_df, sample_size))
        return sampled_dfs[-1]

    monkeypatch.setattr(secret_scan, "_least_hashes", spy_least_hashes)
    docs_df = spark.range(6, numPartitions=6).selectExpr(
        "id AS doc_id", "repeat(sha2(string(id), 512), 8192) AS text"
    )
    result_df = find_secrets(
        docs_df,
        learn_formats(extract_rule_credentials(docs_df), docs_df, max_examples=4),
    )
    assert [len(value) for (value,) in collect_tuples(sampled_dfs[0], "value")] == [
        256
    ] * 4
    spans_df = result_df.select(F.inline("secrets")).filter("kind = 'hex'")
    assert collect_tuples(spans_df, "start", "end") == [(0, 1 << 20)] * 6


@pytest.mark.parametrize("length", [6, 12, 200, 700])
def test_short_and_long_formats_are_learned_and_redacted(spark, length):
    def make_credential(seed):
        return "ZQ_" + "".join(random.Random(seed).choices(string.digits, k=length - 3))

    labelled_df = make_df(
        spark,
        "kind string, value string",
        [("vendor", make_credential(seed)) for seed in range(300)],
    )
    texts = [
        f"{random_text(1, 30)} {make_credential(1000)} end",
        *(f"{random_text(n, 50)} ZAP QUIT a_b 20{n}" for n in range(300)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    redacted_df = docs_df.select(
        "doc_id", redacted(F.col("text"), learn_formats(labelled_df, docs_df))
    )
    assert collect_tuples(redacted_df) == list(
        enumerate([f"{random_text(1, 30)} [REDACTED] end", *texts[1:]])
    )


def test_sampling_selects_smallest_hashes_for_common_and_rare_kinds(spark):
    labelled_rows = [
        (kind, make_fake_secret(kind, seed))
        for kind, count in (("access", 3), ("hex", 3000))
        for seed in range(count)
    ]
    values_df = make_df(spark, "kind string, value string", labelled_rows).withColumn(
        "draw", F.xxhash64("value")
    )
    sorted_by_hash = collect_tuples(values_df, "kind", "draw", "value")
    assert set(collect_tuples(_least_hashes(values_df, 20))) == {
        (kind, value) for kind, _, value in sorted_by_hash[: 3 + 20]
    }


def test_state_merging_preserves_fixed_prefix_and_merges_random_suffix():
    automaton = infer_automaton(make_fake_secret("vendor", seed) for seed in range(500))
    held_out = make_fake_secret("vendor", 9999)
    assert 6 <= len(automaton.moves) <= 40
    assert automaton.log_likelihood(held_out) == pytest.approx(
        -30 * math.log(62), rel=0.06
    )
    assert (
        automaton.log_likelihood("deno" + held_out[4:])
        < automaton.log_likelihood(held_out) - 5
    )
    assert (
        automaton.log_likelihood(held_out[5:])
        == infer_automaton([]).log_likelihood(held_out)
        == -math.inf
    )


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["a1", "b22", "c3", "-"] * 100)
    strings = (
        "".join(chars)
        for length in range(4)
        for chars in product("abcdef0123456789-", repeat=length)
    )
    assert sum(
        math.exp(automaton.log_likelihood(text)) for text in strings
    ) == pytest.approx(1)


def test_overlapping_spans_are_redacted_once_and_nulls_are_preserved(spark):
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                f'{make_fake_secret("hex", 3)} token="x{make_fake_secret("hex", 4)}y" end',
            ),
            (2, None),
            (3, ""),
        ],
    )
    redacted_df = docs_df.select(
        "doc_id",
        redacted(
            F.col("text"), learn_formats(extract_rule_credentials(docs_df), docs_df)
        ),
    )
    assert collect_tuples(redacted_df) == [
        (1, '[REDACTED] token="[REDACTED]" end'),
        (2, None),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_dicts(
            find_secrets(
                docs_df, learn_formats(extract_rule_credentials(docs_df), docs_df)
            )
        )
        == []
    )
