"""An exact trigram similarity join.

Uses the prefix and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (WWW 2008). With trigrams sorted by ascending frequency, two similar texts must share a trigram in their
prefixes, so frequent trigrams, which would produce nearly a cross join, need not be used as join keys. Each
candidate pair is then scored once, at its first shared trigram, on its full trigram sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.functions.text import trigrams
from maisonry.operators.frames import (
    Counted,
    broadcast_if_small,
    with_columns_no_inline,
    null_safe_join,
)
from maisonry.session import materialize

_BITS_PER_CHARACTER = 21
_QUERIES_PER_TASK = 20_000
# Prevents floating-point error in the filters from dropping a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def similar_texts(
    queries: DataFrame, names: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each ``query`` and ``name`` pair whose trigram Jaccard ``similarity`` is at least ``min_similarity``.

    Each input must have a single text column, which is deduplicated before matching.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    name_grams = materialize(_explode_trigrams(names))
    frequencies = name_grams.groupBy("gram").agg(F.count("*").alias("frequency"))
    max_name_size = name_grams.select(F.max("size")).scalar()
    query_grams = _explode_trigrams(queries).filter(
        F.col("size") * min_similarity - _ROUNDING_TOLERANCE <= max_name_size
    )
    # Queries are small but expensive to match, so partition them by row count rather than by size in bytes.
    query_sets = Counted.of(_sort_trigrams_by_frequency(query_grams, frequencies))
    num_partitions = max(
        queries.sparkSession.sparkContext.defaultParallelism,
        query_sets.count // _QUERIES_PER_TASK,
    )
    query_index = _build_prefix_index(
        query_sets.rows.repartition(num_partitions), min_similarity, "query"
    )
    name_index = broadcast_if_small(
        _build_prefix_index(
            _sort_trigrams_by_frequency(name_grams, frequencies), min_similarity, "name"
        )
    )

    total_size = F.col("query_size") + F.col("name_size")
    overlap = F.col("shared")
    min_overlap = (
        total_size * (min_similarity / (1 + min_similarity)) - _ROUNDING_TOLERANCE
    )
    can_match = F.least(F.size("query_rest"), F.size("name_rest")) >= min_overlap
    candidates = query_index.join(name_index, "gram").filter(
        can_match & ~F.arrays_overlap("query_rarer", "name_rarer")
    )
    return (
        with_columns_no_inline(
            candidates, {"shared": F.size(F.array_intersect("query_rest", "name_rest"))}
        )
        .select("query", "name", (overlap / (total_size - overlap)).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )


def _explode_trigrams(texts: DataFrame) -> DataFrame:
    """Return one row per distinct text and trigram, with the text's trigram count in ``size``."""
    gram_sets = with_columns_no_inline(
        texts.toDF("text").distinct(),
        {"grams": F.transform(trigrams("text"), _encode_trigram)},
    )
    return gram_sets.withColumn("size", F.size("grams")).select(
        "text", "size", F.explode("grams").alias("gram")
    )


def _encode_trigram(gram: Column) -> Column:
    """Pack a trigram's three code points into one long, which is much cheaper to hash and compare than a string."""
    first, second, third = (
        F.ascii(F.substring(gram, pos, 1)).cast("long") for pos in (1, 2, 3)
    )
    return (
        F.shiftleft(
            F.shiftleft(first, _BITS_PER_CHARACTER) + second, _BITS_PER_CHARACTER
        )
        + third
    )


def _sort_trigrams_by_frequency(grams: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Collect each text's trigrams in ascending frequency, the global ordering used by both sides of the join."""
    sorted_grams = F.sort_array(F.collect_list(F.struct("frequency", "gram")))["gram"]
    return (
        null_safe_join(grams, frequencies, ["gram"], "left")
        .groupBy("text")
        .agg(sorted_grams.alias("grams"))
    )


def _build_prefix_index(
    gram_sets: DataFrame, min_similarity: float, side: str
) -> DataFrame:
    """Return one row per text and prefix trigram, i.e. any that could be the rarest shared with a similar text."""
    suffix_size = F.size("grams") - F.col("offset")
    return (
        gram_sets.select("*", F.posexplode("grams").alias("offset", "gram"))
        .filter(suffix_size >= min_similarity * F.size("grams") - _ROUNDING_TOLERANCE)
        .selectExpr(
            "gram",
            "text",
            "size(grams)",
            "slice(grams, 1, offset)",
            "slice(grams, offset + 1, size(grams))",
        )
        .toDF("gram", side, f"{side}_size", f"{side}_rarer", f"{side}_rest")
    )
