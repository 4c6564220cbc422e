"""Document fingerprints after Theobald, Siddharth and Paepcke, "SpotSigs" (SIGIR 2008), in built-in functions only.

Articles and auxiliary verbs are frequent in prose and rare in menus and adverts. A *spot signature* is such an anchor
with the chain of content words that follows it, and a fingerprint is the set of a text's signatures. Likeness is the
Jaccard similarity of two sets. Sets of very different length cannot be alike, so they are partitioned into length
classes, and only those of the same or neighbouring classes are ever intersected in the search for matches.
"""

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import select_id_and_text, sanitize_text
from maisonry.llm.linking import SimilarityLinker, assign_prefix_buckets
from maisonry.operators.frames import (
    broadcast_if_small,
    with_columns_no_inline,
    null_safe_join,
)
from maisonry.session import materialize

# Articles and forms of "to be" and "to have" in English, French, German and Spanish, a language to a line.
ANCHORS = frozenset("""
    a an the is are was were be has have had
    le la les un une des est sont était ont
    der die das den dem ein eine ist sind war hat
    el los las una es son era han
    """.split())
# The commonest prepositions, conjunctions and pronouns of the same languages. Chains skip them, and anchors too.
STOP_WORDS = frozenset("""
    of to in on at by for from with as and or but not that this it
    de du au en dans sur par pour avec et pas que qui
    von zu im auf für mit als und nicht sich
    del al con por para y no se su lo
    """.split())

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]++"
_SIGNATURE_DIGITS = 12


@dataclass(frozen=True)
class SpotSigs:
    """A signature is an anchor and every ``distance``-th content word after it, up to ``chain`` of them.

    Two fingerprints match if their likeness is ``percent`` or more.
    """

    anchors: Collection[str] = ANCHORS
    stop_words: Collection[str] = STOP_WORDS
    distance: int = 1
    chain: int = 2
    percent: int = 75

    def __post_init__(self):
        if min(self.distance, self.chain) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need a distance and a chain of 1 or more, and a percentage from 1 to 100"
            )

    def with_words_of(
        self, docs: DataFrame, anchor_share: float = 0.005, stop_share: float = 0.002
    ) -> "SpotSigs":
        """These settings with the common words of a corpus, for languages that the built-in lists do not cover.

        A word is an anchor if it makes up ``anchor_share`` of all words or more, and a stop word from ``stop_share``
        on. So there are at most ``1 / stop_share`` of them. Every distinct text counts once and with the same weight,
        so that neither a crowd of copies nor one very long text decides. A corpus without words gives empty lists.
        Fingerprints can be compared only if they were made with the same lists.
        """
        if not 0 < stop_share <= anchor_share:
            raise ValueError(
                f"need 0 < stop_share <= anchor_share, got {stop_share} and {anchor_share}"
            )
        texts = with_columns_no_inline(
            docs.select(sanitize_text().alias("text")).distinct(),
            {"words": _words(F.col("text"))},
        )
        weighed = texts.select(
            F.size("words").alias("n_words"), F.explode("words").alias("word")
        )
        weights = materialize(
            weighed.groupBy("word").agg(F.sum(1 / F.col("n_words")).alias("weight"))
        )
        total = weights.agg(F.sum("weight")).first()[0] or 0
        common = dict(weights.filter(F.col("weight") >= stop_share * total).collect())
        anchors = frozenset(
            word for word, weight in common.items() if weight >= anchor_share * total
        )
        return replace(self, anchors=anchors, stop_words=frozenset(common) - anchors)

    def signatures(self, text: Column) -> Column:
        """The distinct signatures of a text as 48-bit numbers, ascending. Case and punctuation do not count.

        The start of the text is an anchor too. A text without any other is also signed by all its words together, so
        that two such texts are not equal just for beginning alike. A text without words has no signature.
        """
        skipped = sorted({*self.anchors, *self.stop_words})

        def of_words(words: Column) -> Column:
            places = F.array_compact(
                F.transform(
                    words, lambda word, place: F.when(word.isin(skipped), place)
                )
            )
            # The n-th skipped word has its place less n content words before it.
            stops = F.transform(
                places,
                lambda at, n: F.struct(
                    F.get(words, at).alias("word"), (at - n).alias("next")
                ),
            )
            spots = F.filter(
                stops, lambda stop: stop["word"].isin(sorted(self.anchors))
            )
            content = F.filter(words, lambda word: ~word.isin(skipped))
            return _let(
                content,
                lambda content: _let(
                    spots, lambda spots: self._signed(words, content, spots)
                ),
            )

        return _let(_words(text), of_words)

    def length_class(self, size: Column) -> Column:
        """The partition of sets with this many signatures. Sets that match lie in the same one, or in neighbours."""
        growth = math.log(100 / self.percent) + 1e-6
        return F.floor(F.log(F.greatest(size, F.lit(1))) / growth)

    def matches(self, a: Column, b: Column) -> Column:
        """Whether two sets match. They are intersected only if their classes, and then their sizes, allow it."""
        shorter = F.least(F.size(a), F.size(b)).cast("long")
        longer = F.greatest(F.size(a), F.size(b)).cast("long")
        are_neighbours = self.length_class(longer) - self.length_class(shorter) <= 1
        in_reach = are_neighbours & (100 * shorter >= self.percent * longer)
        common = F.size(F.array_intersect(a, b)).cast("long")
        return F.when(
            in_reach, (100 + self.percent) * common >= self.percent * (shorter + longer)
        ).otherwise(False)

    def _signed(self, words: Column, content: Column, spots: Column) -> Column:
        def signature(anchor: Column, following: Column) -> Column:
            chain = (
                F.get(content, following + (self.distance * link - 1))
                for link in range(1, self.chain + 1)
            )
            return _short_hash(anchor, *chain)

        spotted = F.transform(spots, lambda spot: signature(spot["word"], spot["next"]))
        found = F.when(F.size(spots) > 0, spotted).otherwise(
            F.array(_short_hash(F.lit(" "), words))
        )
        signatures = F.sort_array(
            F.array_distinct(F.array_append(found, signature(F.lit(""), F.lit(0))))
        )
        return F.when(F.size(words) > 0, signatures).otherwise(F.array())


def encode_fingerprint(signatures: Column) -> Column:
    """Signatures as one string to store: lower-case hex numbers, separated by spaces."""
    return F.lower(
        F.array_join(
            F.transform(
                signatures, lambda one: F.lpad(F.hex(one), _SIGNATURE_DIGITS, "0")
            ),
            " ",
        )
    )


def decode_fingerprint(fingerprint: Column) -> Column:
    """The signatures in a stored fingerprint."""
    return F.transform(
        F.array_remove(F.split(fingerprint, " "), ""),
        lambda one: F.conv(one, 16, 10).cast("long"),
    )


def jaccard_similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two sets of signatures; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def fingerprint_texts(
    docs: DataFrame,
    others: Mapping[str, str] | None = None,
    spots: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Add the ``fingerprint`` of each row's whole ``text``, and compare it with other texts of the row.

    ``others`` maps a name N to a text column. Each adds ``N_fingerprint``, the likeness ``near_N`` and ``matches_N``.

    Equal texts have equal fingerprints. A null text is empty, and a text without words has the empty fingerprint, which
    is like itself and no other. Rows are judged alone and nothing is shuffled, so repeated rows stay and an empty table
    gives an empty one. Columns named like the new ones are replaced. Time and memory grow in step with a text's length.
    """
    others = others or {}
    texts = [sanitize_text(column) for column in ("text", *others.values())]
    name = "signatures" + "_" * max(map(len, docs.columns))
    own, *theirs = (F.col(name)[place] for place in range(len(texts)))
    added = {"fingerprint": encode_fingerprint(own)}
    for label, other in zip(others, theirs):
        added[f"{label}_fingerprint"] = encode_fingerprint(other)
        added[f"near_{label}"], added[f"matches_{label}"] = jaccard_similarity(
            own, other
        ), spots.matches(own, other)
    return (
        with_columns_no_inline(
            docs, {name: F.transform(F.array(*texts), spots.signatures)}
        )
        .withColumns(added)
        .drop(name)
    )


def match_fingerprints(docs: DataFrame, spots: SpotSigs = SpotSigs()) -> DataFrame:
    """Group all documents whose fingerprints match, directly or through others. No match is missed.

    Returns per row ``doc_id``, ``n_signatures`` and ``class_id``, the smallest id of its group. Equal fingerprints are
    compared as one. The others meet in the inverted lists of their rarest signatures, one list per length class.

    A null text, or one without words, matches nothing here. Rows without a ``doc_id`` are left out, a repeated row is
    answered as often as it occurs, and other columns are ignored. An empty table gives no rows.
    """
    return _assign_equivalence_classes(
        select_id_and_text(docs), spots.signatures(F.col("text")), spots
    )


def match_stored_fingerprints(
    stored: DataFrame, spots: SpotSigs = SpotSigs()
) -> DataFrame:
    """The result of :func:`match_fingerprints`, odd rows included, from ``doc_id`` and ``fingerprint`` alone.

    A new crawl can thus be matched with earlier ones whose texts are no longer at hand. A null fingerprint is empty.
    """
    known = stored.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("fingerprint").alias("fingerprint"),
    )
    return _assign_equivalence_classes(
        known, decode_fingerprint(F.col("fingerprint")), spots
    )


def _assign_equivalence_classes(
    docs: DataFrame, signatures: Column, spots: SpotSigs
) -> DataFrame:
    signed = docs.dropna().select("doc_id", signatures.alias("elements"))
    described = {
        "digest": F.unhex(F.md5(F.col("elements").cast("string"))),
        "n_signatures": F.size("elements").cast("long"),
        "row": F.monotonically_increasing_id(),
    }
    rows = materialize(signed.withColumns(described))
    summary = (
        F.min("row").alias("node"),
        F.min("doc_id").alias("first"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(rows.filter("n_signatures > 0").groupBy("digest").agg(*summary))
    copied = broadcast_if_small(nodes.filter("copies > 1").select("digest", "node"))
    leading = (
        rows.filter("n_signatures > 0")
        .join(copied, "digest", "left")
        .filter("node IS NULL OR node = row")
    )
    sets = leading.selectExpr("row AS node", "elements")

    def confirm(pairs: DataFrame) -> DataFrame:
        needed = broadcast_if_small(
            pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        )
        held = materialize(sets.join(needed, "node"))
        for end in "ab":
            pairs = pairs.join(
                held.selectExpr(f"node AS {end}", f"elements AS of_{end}"), end
            )
        return pairs.filter(spots.matches(F.col("of_a"), F.col("of_b"))).select(
            "a", "b"
        )

    linker = SimilarityLinker(confirm)
    own_class = spots.length_class(F.col("size"))
    listed = assign_prefix_buckets(sets, spots.percent).withColumn(
        "class", F.explode(F.array(own_class, own_class + 1))
    )
    linker.settle(
        listed.withColumn("bucket", F.xxhash64("bucket", "class")).drop("class")
    )

    labelled = linker.labelled(nodes)
    classes = labelled.groupBy("component").agg(
        F.min("first").alias("class_id"), F.sum("copies").alias("rows")
    )
    grouped = null_safe_join(
        labelled, classes.filter("rows > 1"), ["component"]
    ).select("digest", "class_id")
    return rows.join(broadcast_if_small(grouped), "digest", "left").selectExpr(
        "doc_id", "n_signatures", "coalesce(class_id, doc_id) AS class_id"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often a lambda inside refers to it."""
    return F.transform(F.array(value), use)[0]


def _short_hash(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - 4 * _SIGNATURE_DIGITS)
