"""Queries that run each corpus operator on a full table, given a session and a folder of ``NAME.parquet`` tables.

Large operator outputs are reported as checksums. Vocabulary files are loaded from the directory set in the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry.llm.exact_dedup import mark_exact_duplicates
from maisonry.llm.language_model import backoff_scores
from maisonry.llm.main_text import extract_main_text
from maisonry.llm.near_dedup import near_duplicate_groups
from maisonry.llm.ngram_tables import score_by_join
from maisonry.llm.packing import pack_pieces
from maisonry.llm.quality import score_quality, train_classifier
from maisonry.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    find_secrets,
    learn_formats,
    extract_rule_credentials,
)
from maisonry.llm.segmentation import sample_segmentations
from maisonry.llm.substring_dedup import remove_repeated_passages
from maisonry.llm.vector_search import VectorIndex

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout set."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with their inclusion scores."""
    return sample_segmentations(
        read_corpus_table(spark, folder, "documents"), get_vocabulary_path(PIECE_MODEL)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_pieces(
        read_corpus_table(spark, folder, "documents"),
        get_vocabulary_path(PACKING_TOKENIZER),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the last document with identical text."""
    marked = mark_exact_duplicates(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return marked.drop("text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with per-kind counts and a checksum of the rule matches."""
    docs = read_corpus_table(spark, folder, "documents")
    scanned = find_secrets(docs, learn_formats(extract_rule_credentials(docs), docs))

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    rule_spans = format_spans(
        F.filter("secrets", lambda span: span.kind != LEARNED_KIND)
    )
    summary_cols = F.sha2(rule_spans, 256).alias("base_sha256"), format_spans(
        "secrets"
    ).alias("spans")
    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        *summary_cols,
        count_secrets(LEARNED_KIND),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good, using a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = score_quality(
        docs, train_classifier(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    index = VectorIndex(embeddings)
    query_vectors = embeddings.filter("vec_id % 20 = 0")
    return index.search(query_vectors, 20, index.tune(query_vectors, 20))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's trigram score using leave-one-out counts from all other documents."""
    return backoff_scores(read_corpus_table(spark, folder, "documents"))


def joined_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the same scores as :func:`language_model_scores` by joining exploded n-grams to a count table."""
    return score_by_join(read_corpus_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
