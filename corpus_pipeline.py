"""Pipeline that turns raw documents into packed training tokens.

Every stage takes a SparkSession, the previous stage's output and the table directory. All but the last preserve the
``documents`` schema. In every stage, empty input gives empty output, extra columns never cause name collisions, and
each text is processed by a single task regardless of length. See the operator docstrings for edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry.llm.exact_dedup import drop_exact_duplicates
from maisonry.llm.near_dedup import drop_near_duplicates
from maisonry.llm.packing import pack_pieces
from maisonry.llm.quality import drop_low_quality, train_classifier
from maisonry.llm.queries import (
    PACKING_TOKENIZER,
    read_corpus_table,
    read_training_labels,
    get_vocabulary_path,
)
from maisonry.llm.secret_scan import learn_formats, redacted, extract_rule_credentials
from maisonry.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``.

    Without labels, all documents are kept. Null text is treated as empty, and duplicate rows are kept or dropped
    together.
    """
    return drop_low_quality(
        docs, train_classifier(docs, read_training_labels(spark, sf_dir))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, including null and empty text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    redacted_text = redacted(
        F.col("text"), learn_formats(extract_rule_credentials(docs), docs)
    )
    updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            redacted_text != F.col("text"), F.length(redacted_text)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updates)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into 2,048-token windows, returning one row per segment with its token ids and their checksum.

    Null or empty text yields only the end token, and duplicate rows are each packed separately.
    """
    return pack_pieces(docs, get_vocabulary_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
