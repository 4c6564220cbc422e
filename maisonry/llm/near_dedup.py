"""Near-duplicate detection with MinHash and tensored banding (Andoni and Indyk, 2006).

Documents with the same shingle set are collapsed into one *node*. Nodes that share an LSH bucket are candidates, and
every link is verified on the full sets. Buckets are never self-joined or truncated. Members are compared with one
*pivot*, the node with the most hash collisions, which resolves a pair or a cluster of duplicates in a single pass.

Candidates that could still link two components go through an exact search (see :mod:`maisonry.llm.linking`). They are
rebucketed by their rarest shingles, which separates documents that only share a passage. No pair is compared twice.
In the worst case, many dissimilar documents built from the same few shingles still cost one comparison per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.llm.batches import (
    split_batches_by_bytes,
    select_id_and_text,
    sanitize_text,
)
from maisonry.llm.linking import SimilarityLinker, assign_prefix_buckets
from maisonry.llm.shards import Shards
from maisonry.llm.shingles import TensoredBands, hash_shingle_sets, build_shingle_sets
from maisonry.operators.frames import Counted, broadcast_if_small, null_safe_join, top_k
from maisonry.session import materialize

# Ids may not be unique, so rows are keyed by both id and text hash.
_ROW_KEY = ["doc_id", "text_hash"]
_BATCH_BYTES = 4 << 20
_SHINGLES_PER_CELL = 2_000_000


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether ``doc_id`` equals ``component_id``) for each row. With the default bands, the false negative rate is 1 in
    28,000 at exactly 75% similarity and 1 in 200 million at 85%; see :meth:`TensoredBands.miss_probability`.

    Null or blank texts have no shingles and are never linked. Rows with a null ``doc_id`` are dropped. Duplicate input
    rows each produce an identical output row. Other columns are ignored, and empty input returns no rows. Texts are
    never truncated, and shingling one takes about ten times its size in memory.
    """
    component = F.coalesce("first.doc_id", "doc_id")
    return _assign_group_representatives(docs, words, percent, bands).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Keep exactly one row with the smallest id from each :func:`near_duplicate_groups` group, with columns unchanged.

    Rows that share an id are evaluated separately by their text, and exact duplicates are reduced to one row. Rows with
    no words or a null id belong to no group and are always kept.
    """
    grouped = _assign_group_representatives(docs, words, percent, bands).filter(
        "n_shingles > 0"
    )
    key_counts = grouped.groupBy(
        *_ROW_KEY, (F.struct(*_ROW_KEY) == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter("NOT stays OR count > 1").withColumnRenamed("doc_id", "id")
    )
    join_condition = (docs["doc_id"] == duplicate_keys["id"]) & (
        F.xxhash64(sanitize_text()) == duplicate_keys["text_hash"]
    )
    deduplicated = docs.join(
        duplicate_keys, join_condition & duplicate_keys["stays"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(duplicate_keys, join_condition, "left_anti").union(deduplicated)


def _assign_group_representatives(
    docs: DataFrame, words: int, percent: int, bands: TensoredBands
) -> DataFrame:
    """Return the row key, ``n_shingles`` and group representative for every row with an id.

    The representative, ``first``, is the smallest row key in the group, or null if the text has no words.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"need one word or more and a percentage from 1 to 100, got {words} and {percent}"
        )
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    signatures = materialize(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, words, bands),
            "doc_id long, text_hash long, n_shingles long, digest binary, half_keys array<long>",
        )
    )
    distinct_signatures = top_k(
        signatures.filter("n_shingles > 0"), ["digest"], _ROW_KEY, 1
    ).drop("place")
    nodes = materialize(
        distinct_signatures.withColumn("node", F.monotonically_increasing_id())
    )

    members = Counted.of(_assign_lsh_buckets(nodes)).rows
    labelled = _linked(
        members, _get_candidate_texts(members, nodes, texts), words, percent
    ).labelled(nodes)
    representatives = labelled.groupBy("component").agg(
        F.min(F.struct(*_ROW_KEY)).alias("first")
    )
    by_digest = materialize(
        null_safe_join(labelled, representatives, ["component"]).select(
            "digest", "first"
        )
    )
    return signatures.join(by_digest, "digest", "left").select(
        *_ROW_KEY, "n_shingles", "first"
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int, bands: TensoredBands
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], words)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        signature = {
            "n_shingles": sizes,
            "digest": hash_shingle_sets(shingle_sets),
            "half_keys": bands.half_keys(shingle_sets),
        }
        yield pa.record_batch({name: batch[name] for name in _ROW_KEY} | signature)


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket with multiple nodes, deduplicating buckets with identical members.

    A bucket key can only collide if both of its half keys do, so only half keys shared with another node are combined.
    """
    half_keys = nodes.select("node", "n_shingles", F.explode("half_keys").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    colliding_nodes = (
        null_safe_join(half_keys, shared_keys, ["half"])
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("priority"),
        )
    )
    first_halves = materialize(colliding_nodes.filter(F.size("halves") > 1)).selectExpr(
        "*", "posexplode(halves) AS (at, first)"
    )
    key_pairs = first_halves.selectExpr(
        "*", "explode(slice(halves, at + 2, size(halves))) AS second"
    )
    members = key_pairs.selectExpr(
        "xxhash64(first, second) AS bucket", "node", "n_shingles AS size", "priority"
    )

    bucket_fingerprints = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    distinct_buckets = (
        bucket_fingerprints.filter("size > 1")
        .groupBy("roster", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(
        broadcast_if_small(distinct_buckets.select("bucket")), "bucket", "left_semi"
    )


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one text per candidate node, even if its source row is duplicated."""
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        *_ROW_KEY, "node"
    )
    return materialize(
        texts.join(broadcast_if_small(candidate_keys), _ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _linked(
    members: DataFrame, texts: DataFrame, words: int, percent: int
) -> SimilarityLinker:
    """Compare each bucket's members with its pivot, then run an exact search on the remaining candidates."""
    linker = SimilarityLinker(lambda pairs: _confirmed(pairs, texts, words, percent))
    unlinked = members.selectExpr(
        "*", "node AS component", f"size * 100 DIV {percent} AS reach"
    )
    candidates = linker.labelled(
        linker.without_pivots(unlinked, 1).select("node").distinct()
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            elements = pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in build_shingle_sets(batch["text"], words)
                ]
            )
            yield batch.select(["node", "component"]).append_column(
                "elements", elements
            )

    unresolved_texts = texts.join(broadcast_if_small(candidates), "node")
    shingle_sets = materialize(
        unresolved_texts.mapInArrow(
            shingle_batches, "node long, component long, elements array<long>"
        )
    )
    linker.settle(assign_prefix_buckets(shingle_sets, percent))
    return linker


def _confirmed(
    pairs: DataFrame, texts: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, verified in size-bounded shards that receive each text once."""
    num_shards = 1 + (pairs.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_CELL
    pairs = pairs.select(
        "a", "b", F.pmod(F.xxhash64("b"), F.lit(num_shards)).cast("int").alias("shard")
    )
    shard_nodes = pairs.select(
        "shard", F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    shards = Shards(texts.join(broadcast_if_small(shard_nodes), "node"), num_shards)
    return shards.apply_with(
        pairs,
        lambda shard_texts, shard_pairs: _filter_similar_pairs(
            shard_pairs, shard_texts, words, percent
        ),
        "a long, b long",
    )


def _filter_similar_pairs(
    pairs: pa.Table, texts: pa.Table, words: int, percent: int
) -> pa.Table:
    shingle_sets = {}
    for batch in split_batches_by_bytes(texts.to_batches(), _BATCH_BYTES):
        shingle_sets.update(
            zip(batch["node"].to_pylist(), build_shingle_sets(batch["text"], words))
        )

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * overlap >= percent * (len(a) + len(b) - overlap)

    node_pairs = zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
    return pairs.select(["a", "b"]).filter(
        pa.array(
            (is_similar(shingle_sets[a], shingle_sets[b]) for a, b in node_pairs),
            pa.bool_(),
        )
    )
