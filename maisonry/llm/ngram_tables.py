"""Stupid-backoff scores as joins of exploded n-grams with a count table, in built-in functions only.

The count table is an ordinary DataFrame, so it can be stored, added to and used on other corpora. The price is a
shuffled row per word and order. :func:`maisonry.llm.language_model.backoff_scores` gives the same scores with less
shuffling, but keeps no table. An n-gram is known by a 64-bit hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.llm.batches import select_id_and_text
from maisonry.operators.frames import (
    broadcast_if_small,
    with_columns_no_inline,
    null_safe_join,
    task_count,
)
from maisonry.session import materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tasks count and join in hash tables, which this keeps to some 200 MB however large the corpus is.
_NGRAMS_PER_TASK = 2_000_000
# An n-gram is common if it occurs so often in a sample of so many words. That only decides which way its rows travel.
_COMMON_COUNT, _SAMPLE_WORDS = 5, 500_000


def count_ngrams(docs: DataFrame, order: int = 3) -> DataFrame:
    """The ``count`` of every ``ngram`` of ``n`` words, from 1 to ``order``, partitioned by its hash. None is pruned."""
    n = F.expr(f"CAST(place % {order} + 1 AS tinyint) AS n")
    return (
        _explode_ngrams(_hash_document_words(docs), order).groupBy(n, "ngram").count()
    )


def score_by_join(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """The result of :func:`~maisonry.llm.language_model.backoff_scores`, odd rows included, under these ``counts``.

    Without a table, a row is scored by the counts of all the other rows of ``docs``. With one, adaptive execution
    splits the join of a very common n-gram.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            f"need an order of 1 or more and a backoff in (0, 1], got {order} and {backoff}"
        )
    rows = materialize(_hash_document_words(docs))
    leave_out = counts is None
    corpus_words = rows.agg(F.sum("n_words")).first()[0] or 0
    tasks = max(task_count(rows), corpus_words * order // _NGRAMS_PER_TASK)
    if leave_out:
        known = _join_leave_one_out_counts(rows, order, corpus_words, tasks)
    else:
        corpus_words = counts.filter("n = 1").agg(F.sum("count")).first()[0] or 0
        known = _group_by_row(
            null_safe_join(_explode_ngrams(rows, order), counts, ["ngram"], "left"),
            order,
            tasks,
        )

    # An n-gram's count serves the word that it ends, and as its context the word after that.
    reach = F.expr(f"if(n < {order} AND count > 0, array(0, 1), array(0))")
    served = known.withColumn("n", F.col("place") % order + 1).withColumn(
        "ahead", F.explode_outer(reach)
    )
    words = served.groupBy("row", F.expr(f"place DIV {order} + ahead AS position")).agg(
        *(
            F.expr(f"sum(if(n = {n} AND ahead = 0, count, NULL)) AS count{n}")
            for n in range(1, order + 1)
        ),
        *(
            F.expr(f"sum(if(n = {n} AND ahead = 1, count, NULL)) AS context{n + 1}")
            for n in range(1, order)
        ),
    )
    score, matched = _word_backoff_score(order, backoff)
    scored = words.filter("count1 IS NOT NULL").select(
        "row", F.log10(score).alias("score"), matched.alias("matched")
    )
    matches = {
        f"matches{n}": F.count_if(F.col("matched") == n) for n in range(order + 1)
    }
    sums = scored.groupBy("row").agg(
        F.sum("score").alias("score"), *(of.alias(name) for name, of in matches.items())
    )

    others = F.greatest(
        F.lit(corpus_words) - (F.col("n_words") if leave_out else 0), F.lit(1)
    )
    total = F.col("score") - F.expr("matches0 + matches1") * F.log10(others)
    mean = F.try_divide(total, "n_words")
    return (
        null_safe_join(rows, sums, ["row"], "left")
        .fillna(0, sums.columns)
        .select(
            *(
                "doc_id",
                "n_words",
                mean.alias("mean_score"),
                total.alias("log10_score"),
            ),
            *(
                F.pow(10.0, -mean).alias("perplexity"),
                F.array(*matches).alias("matches"),
            ),
        )
    )


def _hash_document_words(docs: DataFrame) -> DataFrame:
    """Per document: its ``doc_id``, a ``row`` number of its own, the hashes of its ``words``, and ``n_words``."""
    lowered = F.translate("text", _UPPER_CASE, _UPPER_CASE.lower())
    words = F.regexp_extract_all(lowered, F.lit(r"[^\x20\x09-\x0D]++"), 0)
    return with_columns_no_inline(
        select_id_and_text(docs),
        {"words": F.transform(words, lambda word: F.xxhash64(word))},
    ).select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        "words",
        F.size("words").cast("long").alias("n_words"),
    )


def _explode_ngrams(rows: DataFrame, order: int) -> DataFrame:
    """Every ``ngram`` of each ``row``. Its ``place`` is ``position * order + n - 1``, for n words up to a position."""

    def ending_here(n: int) -> Column:
        ngram = F.xxhash64(
            *(F.get("words", F.col("position") - back) for back in range(n))
        )
        return F.when(F.col("n") == n, ngram)

    placed = rows.select(
        "row", "words", F.posexplode_outer("words").alias("position", "word")
    )
    orders = placed.withColumn("n", F.explode(F.lit(list(range(1, order + 1))))).filter(
        "n <= position + 1"
    )
    # A key that could be null would get a filter on one side of a join, and the sides could not share their shuffle.
    return orders.select(
        "row",
        (F.col("position") * order + F.col("n") - 1).alias("place"),
        F.coalesce(*map(ending_here, range(1, order + 1)), F.lit(0)).alias("ngram"),
    )


def _join_leave_one_out_counts(
    rows: DataFrame, order: int, corpus_words: int, tasks: int
) -> DataFrame:
    """The n-grams of ``rows`` as :func:`_by_row` gives them, each with its exact ``count`` in all the other rows.

    The count table has two parts. That of the common n-grams is summed in each task and broadcast, so that none of
    them crowds one task. All others are shuffled once, which serves both their counting and their join.
    """
    # The count names every column, since the sides of a join share their shuffle only if they read the same ones.
    ngrams = _explode_ngrams(rows, order)
    count = F.expr("count(row, place) AS count")
    sample = _explode_ngrams(
        rows.sample(_SAMPLE_WORDS / max(corpus_words, _SAMPLE_WORDS), seed=0), order
    )
    common = broadcast_if_small(
        sample.groupBy("ngram").agg(count).filter(f"count >= {_COMMON_COUNT}")
    )
    common = broadcast_if_small(
        ngrams.join(common, "ngram", "left_semi").groupBy("ngram").agg(count)
    )

    rare = ngrams.join(common, "ngram", "left_anti").repartition(tasks, "ngram")
    # Without its own document, an n-gram that occurs once has the count 0, which is what the join makes of no row.
    repeated = rare.groupBy("ngram").agg(count).filter("count > 1")
    joined = rare.join(repeated.hint("shuffle_hash"), "ngram", "left")
    known = _group_by_row(
        ngrams.join(common, "ngram").unionByName(joined), order, tasks
    )

    # Sorts are fastest when their first key seldom ties.
    own = F.count("*").over(
        Window.partitionBy(F.xxhash64("row", "ngram"), "row", "ngram")
    )
    return known.select(
        "row", "place", F.greatest(F.col("count") - own, F.lit(0)).alias("count")
    )


def _group_by_row(joined: DataFrame, order: int, tasks: int) -> DataFrame:
    """Bring together each row's words, known or not, and those of its longer n-grams that have a ``count``."""
    known = joined.filter(f"place % {order} = 0 OR count IS NOT NULL")
    return known.select(
        "row", "place", "ngram", F.zeroifnull("count").alias("count")
    ).repartition(tasks, "row")


def _word_backoff_score(order: int, backoff: float) -> tuple[Column, Column]:
    """A word's score and the length of its longest known n-gram, from each n-gram's ``countN`` and ``contextN``.

    Where that length is under 2, the score has yet to be divided by the number of words in the corpus.
    """
    score = F.greatest("count1", F.lit(1)).cast("double")
    matched = (F.col("count1") > 0).cast("int")
    for n in range(2, order + 1):
        count = F.col(f"count{n}")
        context = F.col(f"context{n}")
        is_known = count.between(1, context)
        penalty = F.when(F.col("position") >= n - 1, backoff).otherwise(1.0)
        score = F.when(is_known, F.try_divide(count, context)).otherwise(
            score * penalty
        )
        matched = F.when(is_known, n).otherwise(matched)
    return score, matched
