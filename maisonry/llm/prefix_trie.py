"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing.

Turns are dictionary-encoded, so each conversation becomes a short key. Keys are deduplicated with counts and
range-partitioned into sorted shards. Each shard is loaded into a balanced ternary search tree, which is traversed to
aggregate conversation counts, leaf counts and token savings. Only nodes on the path of a shard's first or last key can
span shards, and Spark merges those boundary nodes. A first turn shared by most conversations therefore costs only one
row per shard.

Key length is bounded. Longer conversations continue in additional *layers*, whose keys start with a *stem*: a 128-bit
hash of all preceding turns. Subtree totals under each stem are propagated up before the layers above are aggregated.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from maisonry.llm.checksums import sha256_by_key
from maisonry.llm.conversations import BLOCK_TURNS, OrderedTurns, normalize_turns
from maisonry.llm.ternary_tree import NO_NODE, TernarySearchTree
from maisonry.operators.frames import broadcast_if_small, null_safe_join, union_all
from maisonry.session import materialize

SHARD_TURNS = 200_000

_IDS_PER_PIECE = 65_536
_LAYER_KEY = ["conv_id", "layer"]
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODES_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "shard",
            "layer",
            "level",
            "conv_id",
            "parent_conv_id",
            "size",
            *_TOTAL_COLUMNS,
        ],
        pa.int64(),
    )
    | {
        "is_leaf": pa.bool_(),
        "ending": pa.binary(),
        "boundary": pa.binary(),
        "parent_boundary": pa.binary(),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes. ``nodes`` has one row per distinct prefix, including the empty prefix.

    A node is identified by its ``depth`` and the smallest ``conv_id`` among the ``n_convs`` conversations that share
    its prefix. Its parent is ``parent_conv_id`` at ``depth - 1``. ``n_leaves`` counts the leaves in its subtree, and
    ``saved_tokens`` is the subtree's saving from processing each node's last turn once instead of per conversation.

    ``endings`` maps each ``conv_id`` to the ``ending`` key of its terminal node. Other nodes have a null ``ending``.
    """

    nodes: DataFrame
    endings: DataFrame

    def forks(self) -> DataFrame:
        """Return the length of each ``conv_id``'s longest prefix shared with a smaller ID, and the smallest such ID.

        ``forks_from`` is null when ``shared_turns`` is 0. A conversation consists of the first ``shared_turns`` turns
        of ``forks_from``, followed by the turns of the nodes with its own ``conv_id``.
        """
        branch_starts = self.nodes.where("NOT conv_id <=> parent_conv_id").selectExpr(
            "conv_id",
            "parent_conv_id AS forks_from",
            "greatest(depth - 1, 0) AS shared_turns",
        )
        terminal_nodes = self.nodes.selectExpr(
            "ending", "conv_id AS forks_from", "depth AS shared_turns"
        ).dropna()
        fully_shared = (
            null_safe_join(self.endings, terminal_nodes, ["ending"])
            .where("conv_id != forks_from")
            .drop("ending")
        )
        return branch_starts.unionByName(fully_shared).withColumn(
            "forks_from", F.expr("if(shared_turns > 0, forks_from, NULL)")
        )

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, given the ``turns`` used to build the trie.

        Each shared prefix appears once. Both columns are null for the root.
        """
        turn_contents = (
            OrderedTurns.of(normalize_turns(turns))
            .all()
            .selectExpr("conv_id", "position AS depth", "role", "text")
        )
        return self.nodes.join(turn_contents, ["conv_id", "depth"], "left")

    def with_ends_sha256(self) -> DataFrame:
        """Return the nodes with a SHA-256 of the sorted, comma-separated IDs of the conversations ending at each."""
        id_buckets = self.endings.groupBy(
            "ending", F.expr(f"conv_id DIV {_IDS_PER_PIECE} AS run")
        )
        sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
        id_chunks = id_buckets.agg(F.array_join(sorted_ids, ",").alias("piece"))
        terminal_nodes = self.nodes.where("ending IS NOT NULL").join(
            sha256_by_key(id_chunks, "ending", "run", ","), "ending"
        )
        non_terminal_nodes = self.nodes.where("ending IS NULL").withColumn(
            "sha256", F.sha2(F.lit(""), 256)
        )
        return (
            non_terminal_nodes.unionByName(terminal_nodes)
            .drop("ending")
            .withColumnRenamed("sha256", "ends_sha256")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    layer_turns: int = BLOCK_TURNS,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text`` columns. Turns are compared by role and text.

    ``conversations`` may list additional IDs, which have no turns and end at the root. ``tokens`` is an expression over
    ``role`` and ``text`` for a turn's size; it defaults to the text length in code points.

    Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, and a duplicate row counts as another turn. Rows with a null ``conv_id`` are dropped and other columns are
    ignored. With no conversations, the trie has no nodes, not even a root. Each text, however long, is shuffled once
    and then identified by its SHA-256.
    """
    if layer_turns < 1:
        raise ValueError(f"a layer must hold one turn or more, got {layer_turns}")
    ordered = OrderedTurns.of(normalize_turns(turns), max_short=layer_turns - 1)
    encoded = _dictionary_encode_turns(
        ordered.all(), F.length("text") if tokens is None else tokens
    )
    if conversations is not None:
        encoded = union_all(
            [
                encoded,
                conversations.select(
                    F.col("conv_id").cast("long").alias("conv_id")
                ).dropna(),
            ]
        )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("position"), F.struct("position", "turn_id", "size"))
        )
    )
    by_layer = encoded.groupBy(
        "conv_id", F.expr(f"coalesce((position - 1) DIV {layer_turns}, 0) AS layer")
    )
    keys = materialize(
        by_layer.agg(
            sorted_turns["turn_id"].alias("ids"), sorted_turns["size"].alias("sizes")
        )
    )

    keys = (
        keys.withColumn("stem", F.lit(""))
        if ordered.long is None
        else materialize(_with_layer_prefixes(keys, layer_turns))
    )
    key_hash = F.unhex(
        F.sha2(F.concat_ws(" ", "stem", F.col("ids").cast("array<string>")), 256)
    )
    keys = keys.withColumn("ending", F.when(F.size("ids") < layer_turns, key_hash))
    endings = keys.select("conv_id", "ending").dropna()

    keys = keys.withColumns(dict.fromkeys(_TOTAL_COLUMNS[1:], F.lit(0)))
    if ordered.long is not None:
        keys = _with_subtree_totals(
            keys,
            _build_nodes(keys.where("layer > 0"), layer_turns, shard_turns).where(
                "level = 0"
            ),
        )
    nodes = _build_nodes(keys, layer_turns, shard_turns).where("layer = 0 OR level > 0")
    depth = F.expr(f"layer * {layer_turns} + level AS depth")
    return PrefixTrie(
        nodes.select("conv_id", depth, "parent_conv_id", *_TOTAL_COLUMNS, "ending"),
        endings,
    )


def _dictionary_encode_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    """Return each turn's ``size`` and its ``turn_id`` from a dictionary of all distinct turns."""
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    )
    hashed_turns = materialize(
        turns.select(
            "conv_id",
            "position",
            digest.alias("digest"),
            F.zeroifnull(tokens).alias("size"),
        )
    )
    dictionary = (
        hashed_turns.select("digest")
        .distinct()
        .withColumn("turn_id", F.monotonically_increasing_id())
    )
    return null_safe_join(
        hashed_turns, broadcast_if_small(dictionary), ["digest"]
    ).drop("digest")


def _with_layer_prefixes(keys: DataFrame, layer_turns: int) -> DataFrame:
    """Add ``stem``, the hash of all preceding layers.

    Every full-length key gets a key in the next layer, possibly empty, so that a stem covers all conversations of the
    corresponding node in the layer above.
    """
    hash_exprs = (f"xxhash64({n}, layer, ids) AS half{n}" for n in (0, 1))
    layer_hashes = keys.where(F.size("ids") == layer_turns).selectExpr(
        "conv_id", "layer + 1 AS layer", *hash_exprs
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("layer")
    prefix_hash = F.concat_ws(
        ":", *(F.hex(F.bit_xor(f"half{n}").over(cumulative_window)) for n in (0, 1))
    )
    prefixed_keys = keys.join(
        layer_hashes.select(*_LAYER_KEY, prefix_hash.alias("stem")), _LAYER_KEY, "full"
    ).fillna("", "stem")
    return prefixed_keys.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("ids", "sizes")}
    )


def _with_subtree_totals(keys: DataFrame, layer_roots: DataFrame) -> DataFrame:
    """Assign each stem's subtree totals to its smallest ``conv_id`` and propagate them to its keys in earlier layers."""
    full_keys = keys.where("ending IS NULL")
    terminal_keys = keys.where("ending IS NOT NULL")
    propagated_cols = ["ending", *_TOTAL_COLUMNS[1:]]
    subtree_totals = full_keys.select(*_LAYER_KEY).join(
        layer_roots.selectExpr("conv_id", "layer - 1 AS layer", *propagated_cols),
        _LAYER_KEY,
        "left",
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("layer"))
    running_totals = {
        name: F.sum(name).over(bottom_up_window)
        for name in ("n_leaves", "saved_tokens")
    }
    return terminal_keys.unionByName(
        full_keys.drop(*propagated_cols).join(
            subtree_totals.fillna(0).withColumns(running_totals), _LAYER_KEY
        )
    )


def _build_nodes(keys: DataFrame, layer_turns: int, shard_turns: int) -> DataFrame:
    """Build the nodes of all layers. A node's ``level`` is its depth relative to its stem."""
    distinct_keys = keys.groupBy("stem", "ids", "sizes", "layer").agg(
        *(
            F.min("conv_id").alias("conv_id"),
            F.max("ending").alias("ending"),
            F.count("*").alias("n_convs"),
        ),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS[1:]),
    )

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, rows in enumerate(
            _split_into_shards(batches, shard_turns),
            TaskContext.get().partitionId() << 32,
        ):
            yield _build_shard_nodes(shard_id, rows, layer_turns)

    sorted_keys = distinct_keys.repartitionByRange("stem", "ids").sortWithinPartitions(
        "stem", "ids"
    )
    shard_nodes = materialize(
        sorted_keys.mapInArrow(
            build_partition_nodes, from_arrow_schema(_SHARD_NODES_SCHEMA)
        )
    )
    boundary_nodes = materialize(
        _merge_boundary_nodes(shard_nodes.where("boundary IS NOT NULL"))
    )
    nodes = boundary_nodes.unionByName(
        shard_nodes.where("boundary IS NULL").select(*boundary_nodes.columns)
    )

    parents = broadcast_if_small(
        boundary_nodes.selectExpr(
            "boundary AS parent_boundary", "conv_id AS parent_conv_id"
        )
    )
    boundary_children = nodes.drop("parent_conv_id").join(parents, "parent_boundary")
    return nodes.where("parent_boundary IS NULL").unionByName(boundary_children)


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of each boundary node, correcting for double counting.

    The nodes that a shard shares with the previous shard form a path from the root. For each of them, the previous
    shard has already counted it as a child and counted the one-time cost of its turn. If it was a leaf in that shard,
    it is no longer one after the merge.
    """
    was_leaf = F.lag("is_leaf").over(Window.partitionBy("boundary").orderBy("shard"))
    is_shared = F.isnotnull("was_leaf")
    bottom_up_window = Window.partitionBy("shard").orderBy(F.desc("level"))

    def sum_over_shared_subtree(value: Column) -> Column:
        return F.when(
            is_shared, F.sum(F.when(is_shared, value)).over(bottom_up_window)
        ).otherwise(0)

    corrected = partial_nodes.withColumn("was_leaf", was_leaf).withColumns(
        {
            "n_children": F.col("n_children")
            - (sum_over_shared_subtree(F.lit(1)) > 1).cast("int"),
            "n_leaves": F.col("n_leaves")
            - sum_over_shared_subtree(F.col("was_leaf").cast("int")),
            "saved_tokens": F.col("saved_tokens")
            + sum_over_shared_subtree(F.col("size")),
        }
    )
    return corrected.groupBy("boundary", "parent_boundary", "layer", "level").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        F.max("ending").alias("ending"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[list[dict]]:
    """Split a partition's sorted keys into contiguous shards of bounded size."""
    shard, shard_size = [], 0
    for batch in batches:
        for row in batch.to_struct_array():
            shard.append(row.as_py())
            shard_size += 1 + len(shard[-1]["ids"])
            if shard_size >= shard_turns:
                yield shard
                shard, shard_size = [], 0
    if shard:
        yield shard


def _build_shard_nodes(
    shard_id: int, rows: list[dict], layer_turns: int
) -> pa.RecordBatch:
    """Build the local trie for a single shard. Boundary nodes are keyed by a hash of their prefix."""
    keys = [(row["stem"], *row["ids"]) for row in rows]
    tree = TernarySearchTree(keys)
    prefixes = list(tree.prefixes())
    nodes = {NO_NODE: {"conv_id": None}}
    for node_id, _, level in prefixes:
        row = rows[tree.holder[node_id]]
        base_fields = {
            "shard": shard_id,
            "layer": row["layer"],
            "level": level,
            "size": row["sizes"][level - 1] if level else 0,
        }
        nodes[node_id] = {
            **base_fields,
            "conv_id": row["conv_id"],
            **dict.fromkeys(_TOTAL_COLUMNS, 0),
        }
    for row, node_id in zip(rows, tree.ends):
        nodes[node_id] |= {
            name: row[name] for name in ("conv_id", "ending", *_TOTAL_COLUMNS)
        }

    boundary_ids = {tree.ends[0], tree.ends[-1]}
    for node_id, parent_id, level in reversed(prefixes):
        node, parent = nodes[node_id], nodes[parent_id]
        node["is_leaf"] = level < layer_turns and not node["n_children"]
        node["n_leaves"] += node["is_leaf"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node_id in boundary_ids:
            node["boundary"] = hashlib.sha256(
                repr(keys[tree.holder[node_id]][: level + 1]).encode()
            ).digest()
            boundary_ids.add(parent_id)
        if parent_id != NO_NODE:
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            for name in _TOTAL_COLUMNS:
                parent[name] += 1 if name == "n_children" else node[name]

    for node_id, parent_id, _ in prefixes:
        nodes[node_id] |= {
            "parent_conv_id": nodes[parent_id]["conv_id"],
            "parent_boundary": nodes[parent_id].get("boundary"),
        }
    return pa.RecordBatch.from_pylist(
        [nodes[node_id] for node_id, _, _ in prefixes], _SHARD_NODES_SCHEMA
    )
