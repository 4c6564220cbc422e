"""Detect and redact credentials using regex rules and formats learned from labelled credentials.

Rules match credentials with a recognisable keyword, prefix or pattern. Learned formats also detect credentials with
no such marker: every sufficiently long token is a candidate, and it is reported if it is much more likely under some
format's automaton than under the background model, a character bigram model fitted on the whole corpus.

State merging collapses a credential's random suffix into a loop, which loses its length. Each format therefore also
stores a length distribution, and the automaton only models the characters conditional on the length.
"""

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.llm.automata import Automaton, infer_automaton
from maisonry.llm.batches import (
    split_batches_by_bytes,
    array_from_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
)
from maisonry.operators.frames import top_k
from maisonry.session import materialize

_TOKEN_CHARACTER = "[A-Za-z0-9+/_.=-]"
_BATCH_BYTES = 4 << 20
# Lengths are bucketed by this many leading bits, which caps each kind at 1,664 buckets.
_LENGTH_BITS = 7
_SPANS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,log_odds:double,secret_start:long>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        dict(
            kind=pa.string(),
            start=pa.int64(),
            end=pa.int64(),
            log_odds=pa.float64(),
            secret_start=pa.int64(),
        )
    )
)

Span = tuple[str, int, int, float | None, int]


@dataclass(frozen=True)
class Rule:
    """A regex rule that reports the leftmost non-overlapping matches of ``pattern``.

    The pattern ends in a single capture group, the secret, which must have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        rf"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?({_TOKEN_CHARACTER}+)""",
        6,
    ),
    Rule("access", "(AKIA[A-Z0-9]{16,})"),
    Rule("hex", "([0-9a-f]{24,})"),
)
LEARNED_KIND = "format"


@dataclass(frozen=True)
class CredentialFormat:
    """The character model and length histogram of one credential kind. Buckets are keyed by their lower bound."""

    automaton: Automaton
    lengths: dict[int, int]

    def log_likelihood(self, token: str) -> float:
        """Score a token. Lengths in the observed range use Witten-Bell smoothing; others have zero probability."""
        min_bucket = min(self.lengths)
        max_bucket = max(self.lengths)
        length = len(token)
        length_range = range(min_bucket, max_bucket + _length_bucket_width(max_bucket))
        if length not in length_range:
            return -math.inf
        length_count = self.lengths.get(
            length - length % _length_bucket_width(length), 0
        ) / _length_bucket_width(length)
        length_prob = (length_count + len(self.lengths) / len(length_range)) / (
            sum(self.lengths.values()) + len(self.lengths)
        )
        return math.log(length_prob) + self.automaton.log_likelihood_at_length(token)


@dataclass(frozen=True)
class FormatModel:
    """One format per credential kind, plus the background model's byte bigram log-probabilities (``ordinary``)."""

    formats: dict[str, CredentialFormat]
    ordinary: np.ndarray
    min_length: int
    min_log_odds: float


def extract_rule_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every rule match, for use as automatically labelled training data."""

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                {"kind": kind, "value": match[1]}
                for _, kind, match in _find_rule_matches(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(
                records, pa.schema({"kind": pa.string(), "value": pa.string()})
            )

    return docs.select(sanitize_text().alias("text")).mapInArrow(
        extract_matches, "kind string, value string"
    )


def learn_formats(
    credentials: DataFrame,
    docs: DataFrame,
    max_examples: int = 1000,
    max_example_chars: int = 256,
    min_log_odds: float = 16.0,
) -> FormatModel:
    """Infer a format for each ``kind`` in ``credentials``, and fit the background model on ``docs``.

    Length histograms cover all distinct values. Each automaton is fitted in a task on a bounded sample: the first
    ``max_example_chars`` characters of at most ``max_examples`` distinct values, selected by hash. Only the fitted
    models are collected. Null kinds and null or empty values are ignored. Background text reaches ``min_log_odds``
    with a probability of at most ``exp(-min_log_odds)`` per candidate and format.
    """
    value = F.rtrim("value", F.lit("=."))
    examples_df = credentials.filter(F.isnotnull("kind") & (value != "")).select(
        "kind",
        F.xxhash64(value).alias("draw"),
        F.length(value).alias("length"),
        F.left(value, F.lit(max_example_chars)).alias("value"),
    )
    distinct_df = materialize(examples_df.distinct())

    dropped_bits = f"greatest(length(bin(length)) - {_LENGTH_BITS}, 0)"
    bucket_counts_df = distinct_df.groupBy(
        "kind", F.expr(f"shiftleft(shiftright(length, {dropped_bits}), {dropped_bits})")
    ).count()
    length_histograms = {}
    for kind, length, count in sorted(bucket_counts_df.collect()):
        length_histograms.setdefault(kind, {})[length] = count

    def fit_automaton(examples: pa.Table) -> pa.Table:
        automaton = infer_automaton(
            sorted(examples["value"].to_pylist()), horizon=max_example_chars
        )
        return pa.table(
            {"kind": examples["kind"][:1], "automaton": [json.dumps(vars(automaton))]}
        )

    automata_df = (
        _least_hashes(distinct_df, max_examples)
        .groupBy("kind")
        .applyInArrow(fit_automaton, "kind string, automaton string")
    )
    formats = {
        kind: CredentialFormat(
            Automaton(**json.loads(automaton_json)), length_histograms[kind]
        )
        for kind, automaton_json in sorted(automata_df.collect())
    }
    return FormatModel(
        formats,
        _fit_background_model(docs),
        min(map(min, length_histograms.values()), default=1),
        min_log_odds,
    )


def find_secrets(docs: DataFrame, model: FormatModel) -> DataFrame:
    """Add or replace a ``secrets`` column containing the spans detected in each row's full text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Learned-format spans also have
    ``log_odds``. A rule's span covers the full match, such as ``token="abcdef``; the credential itself begins at
    ``secret_start``. Spans are sorted by start, then in ``RULES`` order, with learned-format spans last. Spans of
    different kinds may overlap. Null or empty texts have no spans. Rows are processed independently, so null and
    duplicate IDs have no effect. Texts and tokens of any length are scanned in full, in linear time. Empty input
    returns no rows.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def secrets(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, model), _SPANS_ARROW_TYPE)

    return docs.withColumn("secrets", secrets(sanitize_text()))


def redacted(
    text: Column, model: FormatModel, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each contiguous run of secrets with ``placeholder``. Key names and null texts are preserved."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan(texts.fill_null(""), model)
        redacted_texts = [
            _redact_spans(texts[row].as_py(), spans, placeholder) if spans else None
            for row, spans in enumerate(spans_by_row)
        ]
        return pc.coalesce(pa.array(redacted_texts, texts.type), texts)

    return redact(F.make_valid_utf8(text))


def _length_bucket_width(length: int) -> int:
    return 1 << max(length.bit_length() - _LENGTH_BITS, 0)


def _least_hashes(values_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` values of each kind with the smallest hash (``draw``).

    Hashes are uniform, so the cutoff can be estimated from each kind's row count, and only about twice the sample
    size needs to be ranked. The broadcast counts have one row per format in the model.
    """
    kind_counts_df = F.broadcast(values_df.groupBy("kind").count())
    hash_col = F.col("draw")
    candidates_df = values_df.join(kind_counts_df, "kind").filter(
        hash_col / 2.0**64 + 0.5 <= (2 * sample_size + 100) / F.col("count")
    )
    return top_k(candidates_df, ["kind"], [hash_col, "value"], sample_size).select(
        "kind", "value"
    )


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (secret_start, end) for _, _, end, _, secret_start in spans
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan(texts: pa.Array, model: FormatModel) -> list[list[Span]]:
    """Return the secret spans in each text, sorted by start position."""
    spans_by_row = []
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": texts})], _BATCH_BYTES
    ):
        batch_spans = [[] for _ in range(batch.num_rows)]
        for row, kind, match in _find_rule_matches(batch["text"]):
            batch_spans[row].append((kind, *match.span(), None, match.start(1)))
        for row, span in _find_format_matches(batch["text"], model):
            batch_spans[row].append(span)
        spans_by_row += (
            sorted(row_spans, key=lambda span: span[1]) for row_spans in batch_spans
        )
    return spans_by_row


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    """Prefilter texts with Arrow's regex engine, then locate matches in the few remaining ones with ``re``."""
    for rule in RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            matches = pattern.finditer(texts[row].as_py())
            yield from (
                (row, rule.kind, match)
                for match in matches
                if len(match[1]) >= rule.min_length
            )


def _mask_non_token_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with non-token bytes zeroed and a zero delimiter around each text.

    Equals signs are masked because they separate keys from values, and trailing full stops because they end sentences.
    """
    is_token_byte = [
        bool(re.fullmatch(_TOKEN_CHARACTER, chr(byte))) and chr(byte) != "="
        for byte in range(256)
    ]
    data, offsets = flatten_to_bytes(texts)
    token_bytes = np.insert(
        (np.arange(256) * is_token_byte).astype(np.uint8)[data], offsets, 0
    )
    token_bytes[:-1][(token_bytes[:-1] == ord(".")) & (token_bytes[1:] == 0)] = 0
    return token_bytes, offsets + np.arange(1, len(offsets) + 1)


def _find_format_matches(
    texts: pa.Array, model: FormatModel
) -> Iterator[tuple[int, Span]]:
    """Yield candidate tokens whose most likely format reaches ``min_log_odds`` against the background model."""
    token_bytes, offsets = _mask_non_token_bytes(texts)
    delimiters = np.flatnonzero(token_bytes == 0)
    is_candidate = np.diff(delimiters) > model.min_length
    starts = delimiters[:-1][is_candidate] + 1
    lengths = np.diff(delimiters)[is_candidate] - 1
    if not len(starts) or not model.formats:
        return
    positions = concat_ranges(starts, lengths + 1)
    background_scores = np.add.reduceat(
        model.ordinary[token_bytes[positions - 1], token_bytes[positions]],
        lengths_to_offsets(lengths + 1)[:-1],
    )
    candidates = (
        array_from_bytes(
            token_bytes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        .cast(pa.string())
        .dictionary_encode()
    )
    formats = model.formats.values()
    best_scores = [
        max(format_.log_likelihood(token) for format_ in formats)
        for token in candidates.dictionary.to_pylist()
    ]
    log_odds = np.array(best_scores)[candidates.indices.to_numpy()] - background_scores

    hits = np.flatnonzero(log_odds >= model.min_log_odds)
    rows = np.searchsorted(offsets, starts[hits], "right") - 1
    data, text_starts = flatten_to_bytes(texts)
    continuation_positions = np.flatnonzero(data >> 6 == 0b10)
    byte_offsets = starts[hits] - offsets[rows]
    continuation_counts = continuation_positions.searchsorted(
        text_starts[rows] + byte_offsets
    ) - continuation_positions.searchsorted(text_starts[rows])
    for row, start, length, score in zip(
        rows,
        (byte_offsets - continuation_counts).tolist(),
        lengths[hits].tolist(),
        log_odds[hits],
    ):
        yield row, (LEARNED_KIND, start, start + length, float(score), start)


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    """Estimate ASCII bigram transition log-probabilities from all texts. Byte 0 marks a token boundary."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(128 * 128, np.int64)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            token_bytes = _mask_non_token_bytes(batch["text"])[0].astype(np.uint16)
            counts += np.bincount(
                token_bytes[:-1] << 7 | token_bytes[1:], minlength=len(counts)
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bigrams_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_bigrams, "pair long, count long"
    )
    totals = (
        bigrams_df.filter("pair > 0")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.ones((128, 128))
    counts.ravel()[totals["pair"].to_numpy()] += totals["count"].to_numpy()
    return np.log(counts / counts.sum(axis=1, keepdims=True))
