"""A quality classifier that asks which of two Zstandard dictionaries compresses a text better.

One dictionary is built from texts labelled good and one from texts labelled bad. A text's *margin* is the
difference of its two compressed sizes per byte. A logistic curve, fitted on labelled texts that the dictionaries
have not seen, turns the margin into the probability of being good (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.llm.batches import select_id_and_text, sanitize_text
from maisonry.operators.frames import top_k
from maisonry.session import materialize

# A text is compressed block by block. Otherwise a long one would learn from itself, and the dictionaries would
# hardly matter to it.
_BLOCK_BYTES = 1024
# Every text is padded with so many bytes of the typical margin, because a very short one says little by itself.
_PRIOR_BYTES = 64
_SAMPLES_PER_DICTIONARY_BYTE = 40


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries and the calibration. Its size does not depend on the corpus."""

    good: bytes
    bad: bytes
    level: int
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def saved_bytes(self, text: Column) -> Column:
        """How much smaller the whole text gets with the good dictionary than with the bad one."""
        dictionaries = (self.good, self.bad)
        level = self.level

        @F.arrow_udf("long")
        def saved_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good, bad = (
                _make_compressor(content, level).compress for content in dictionaries
            )

            def saved(text: bytes) -> int:
                blocks = (
                    text[at : at + _BLOCK_BYTES]
                    for at in range(0, len(text), _BLOCK_BYTES)
                )
                return sum(len(bad(block)) - len(good(block)) for block in blocks)

            for batch in batches:
                yield pa.array(
                    (saved(text.as_py()) for text in batch.cast(pa.large_binary())),
                    pa.int64(),
                )

        return saved_bytes(text)

    def score(self, text: Column) -> Column:
        """The probability that the text is good."""
        size = F.octet_length(text)
        margin = _compression_margin(
            self.saved_bytes(text), size, self.typical_margin * F.signum(size)
        )
        return (1 + F.tanh((margin * self.slope + self.intercept) / 2)) / 2


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    dictionary_bytes: int = 256 << 10,
    level: int = 9,
) -> CompressionClassifier:
    """Learn from ``labels``, which gives some ``doc_id`` a ``quality`` of 1 (good) or 0 (bad).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id. A hash of the text sends half
    to the dictionaries, as far as they have room, and half to the calibration, so copies stay on one side.

    Null and other labels are ignored, and so is a document with both labels. Of rows that share an id, one is used.
    Without examples of both kinds, every text gets the same score: the smoothed share of good labels, 0.5 if there
    are none.
    """
    agreed = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    present = agreed.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    chosen = present.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled = select_id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    sample = materialize(
        top_k(labelled, ["doc_id"], [F.xxhash64("text")], 1).select("text", "label")
    )

    for_dictionaries = F.xxhash64("text") % 2 == 0
    good, bad = _train_dictionaries(
        sample.filter(for_dictionaries), dictionary_bytes, level
    )
    classifier = (
        CompressionClassifier(good, bad, level)
        if good and bad
        else CompressionClassifier(b"", b"", level)
    )
    unseen = sample.filter(~for_dictionaries) if good and bad else sample
    sizes = classifier.saved_bytes(F.col("text")).alias("saved"), F.octet_length(
        "text"
    ).alias("size")
    points = (
        unseen.select(*sizes, "label")
        .groupBy("saved", "size", "label")
        .count()
        .toArrow()
    )
    saved, size, label, count = map(
        np.array, points.sort_by([(name, "ascending") for name in points.column_names])
    )
    typical = float(np.median(saved / (size + 1))) if len(points) else 0.0
    slope, intercept = _fit_platt_scaling(
        _compression_margin(saved, size, typical * np.sign(size)), label, count
    )
    return replace(classifier, typical_margin=typical, slope=slope, intercept=intercept)


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row, replacing columns so named.

    Only the whole text decides, so repeated rows score alike. A null text is empty, and an empty text has a margin of
    0. A text of any length is compressed block by block, in time that grows in step. An empty table gives no rows.
    """
    scored = docs.withColumn("score", classifier.score(sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """The rows that the classifier predicts to be good, with their columns unchanged.

    Odd rows are judged as by :func:`score_quality`, so the copies of a repeated row all stay or all go.
    """
    return docs.filter(classifier.score(sanitize_text()) >= 0.5)


def _compression_margin(saved, size, typical):
    """The bytes saved per byte, for columns or arrays."""
    return (saved + _PRIOR_BYTES * typical) / (size + _PRIOR_BYTES)


def _train_dictionaries(
    examples: DataFrame, size: int, level: int
) -> tuple[bytes, bytes]:
    """The good and the bad dictionary, each from distinct texts of a bounded total size.

    A text that is longer than a dictionary is cut into pieces of that size, which are drawn one by one.
    """
    room = size * _SAMPLES_PER_DICTIONARY_BYTE
    encoded = examples.filter("text != ''").select(
        "label", F.col("text").cast("binary")
    )
    starts = encoded.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(size)))
    )
    examples = starts.select("label", F.substring("text", "start", size).alias("text"))
    examples = examples.withColumn("draw", F.xxhash64("text", "label"))
    sizes = examples.select("label", "draw", F.length("text").alias("size"))
    filled = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    fitting = (
        sizes.distinct()
        .withColumn("filled", filled)
        .filter(F.col("filled") <= room)
        .select("draw")
    )
    texts = (
        examples.join(F.broadcast(fitting), "draw", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
        .to_pylist()
    )

    def dictionary(label: int) -> bytes:
        samples = [row["text"] for row in texts if row["label"] == label]
        if sum(map(len, samples)) <= size or len(samples) < 10:
            return b"".join(samples)[-size:]
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=level
        ).as_bytes()

    return dictionary(1), dictionary(0)


def _make_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=level, dict_data=content, write_content_size=False, write_dict_id=False
    )


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """The slope and intercept of most likelihood, by Newton's method. Softened labels keep both finite."""
    good = weights[labels == 1].sum()
    bad = weights[labels == 0].sum()
    if not good or not bad or not np.ptp(margins):
        return 0.0, float(np.log((good + 1) / (bad + 1)))
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(line: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ line) - targets * (features @ line)
        )

    line = np.zeros(2)
    while True:
        fitted = (1 + np.tanh(features @ line / 2)) / 2
        curvature = features.T * (weights * fitted * (1 - fitted)) @ features
        step = np.linalg.lstsq(curvature, features.T @ (weights * (targets - fitted)))[
            0
        ]
        better = min((line + step / 2**halvings for halvings in range(12)), key=loss)
        if loss(better) > loss(line) - 1e-9:
            return float(line[0]), float(line[1])
        line = better
