"""Repair chat transcripts with out-of-order roles or blank, duplicate or truncated turns.

Spark orders the turns, classifies their faults and groups them into blocks. The parser
(:mod:`maisonry.llm.role_grammar`) receives two characters per turn and no text, and Spark applies the edits it returns.
A conversation that fits in one block needs one shuffle.

Longer conversations are parsed block by block, from all entry stacks at once, which yields one small row of stack
transitions (the ``crossings`` column) per block. A tree reduction composes consecutive transitions into those of longer
spans until one span covers the whole conversation. A top-down pass then assigns each block its entry and exit stacks on
the minimum-cost path, and the block is repaired between them. The result is the same as parsing the conversation in one
pass, and the number of spans a task composes at once is bounded at every level.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from maisonry.llm.checksums import sha256_by_key
from maisonry.llm.conversations import BLOCK_TURNS, OrderedTurns, normalize_turns
from maisonry.llm.role_grammar import (
    ACCEPTED,
    BLANK,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    RoleParser,
)
from maisonry.operators.frames import null_safe_join, task_count
from maisonry.session import materialize

_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_COUNT_COLUMNS = ("gaps", *_FAULT_CODES, "illegal", "cost")
# Most conversations share a few patterns of roles and faults, so each task caches this many parse results.
_PATTERN_CACHE_SIZE = 4096

_REPAIR_RESULT_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(
            pa.struct({"source": pa.int32(), "role": pa.string(), "edit": pa.string()})
        ),
    }
)
# A transition is the minimum-cost path through a span from the first to the last of its ``stacks``. Any others are the
# stacks at the boundaries between child spans. ``rank`` is the sort order of its audit among the span's transitions.
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"stacks": pa.list_(pa.int32()), "cost": pa.int64(), "rank": pa.int32()})
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired blocks of the single-block (``short``) conversations and of any multi-block (``long``) ones."""

    short: DataFrame
    long: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns with ``conv_id``, ``turn`` (renumbered from 0), ``role`` and ``text``.

        ``edit`` is K, R or I, and ``source_turn`` is the original turn number.
        """
        blocks_df = self.short.withColumn("first_turn", F.lit(0).cast("long"))
        if self.long is not None:
            sizes_df = self.long.selectExpr("conv_id", "block", "size(turns) AS size")
            offsets_df = sizes_df.selectExpr(
                "*",
                "sum(size) OVER (PARTITION BY conv_id ORDER BY block) - size AS first_turn",
            )
            blocks_df = blocks_df.unionByName(
                self.long.join(offsets_df.drop("size"), ["conv_id", "block"])
            )
        exploded_df = blocks_df.selectExpr(
            "conv_id", "first_turn", "posexplode(turns) AS (place, repaired)"
        )
        return exploded_df.selectExpr(
            "conv_id", "first_turn + place AS turn", "repaired.*"
        )

    def deleted(self) -> DataFrame:
        """Return the deleted input turns with ``conv_id``, ``turn``, ``role``, ``text`` and ``reason``.

        ``reason`` is the turn's fault (``blank``, ``duplicate`` or ``truncated``), or ``out_of_place`` if it had none.
        Every input turn appears either here or in :meth:`turns`.
        """
        blocks_df = (
            self.short if self.long is None else self.short.unionByName(self.long)
        )
        fault_names = (
            F.when(F.col("fault") == code, name) for name, code in _FAULT_CODES.items()
        )
        reason = F.coalesce(*fault_names, F.lit("out_of_place")).alias("reason")
        return blocks_df.select("conv_id", F.inline("deleted")).select(
            "conv_id", "turn", "role", "text", reason
        )

    def report(self) -> DataFrame:
        """Return one row per conversation summarizing its faults and the repair applied.

        ``gaps`` counts the missing numbers between the first and last ``turn``. ``blank``, ``duplicate`` and
        ``truncated`` count turns by their first fault, and ``illegal`` counts adjacent turns with an invalid role
        sequence. ``cost`` and ``audit`` describe the repair. ``repaired_sha256`` is the hash of the repaired turns
        formatted as ``role:text``, one per line.
        """
        transcript = F.expr(
            r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n')"
        )
        report_df = self.short.select(
            "conv_id",
            *_COUNT_COLUMNS,
            "audit",
            F.sha2(transcript, 256).alias("repaired_sha256"),
        )
        if self.long is None:
            return report_df
        audit = F.array_join(
            F.sort_array(F.collect_list(F.struct("block", "audit")))["audit"], ""
        )
        totals_df = self.long.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), audit.alias("audit")
        )
        chunks_df = self.long.where("size(turns) > 0").withColumn("piece", transcript)
        hashed_df = totals_df.join(
            sha256_by_key(chunks_df, "conv_id", "block", "\n"), "conv_id", "left"
        )
        return report_df.union(
            hashed_df.withColumn("sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
        )


def repair_conversations(
    turns_df: DataFrame,
    parser: RoleParser | None = None,
    block_turns: int = BLOCK_TURNS,
) -> RepairResult:
    """Apply the minimum-cost edits that make each conversation conform to the role grammar.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. A turn is *blank* if it contains only ASCII
    whitespace, else a *duplicate* if an earlier turn has the same role and text, else *truncated* if it does not end in
    a full stop, exclamation mark or question mark. Blanks and duplicates are deleted. Roles are identified by their
    first character, and inserted turns have empty text.

    Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, so a null text is blank, and a turn without a role is either assigned one or deleted. A repeated row counts
    as a duplicate. Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input returns no
    rows. Texts are never split, whatever their length, and each block row holds up to ``block_turns`` of them.
    """
    if block_turns < 1:
        raise ValueError(f"a block must hold one turn or more, got {block_turns}")
    parser = parser or RoleParser()
    role_initial = F.left("role", F.lit(1))
    normalized_df = normalize_turns(turns_df).withColumn(
        "symbol",
        F.when(role_initial.isin(parser.terminals), role_initial).otherwise(" "),
    )
    ordered_turns = OrderedTurns.of(
        normalized_df, block_turns, previous=["turn", "symbol"]
    )

    first_seen = F.min("position").over(Window.partitionBy("conv_id", "role", "text"))
    short_blocks_df = _build_blocks(
        ordered_turns.short.withColumn("first_seen", first_seen), parser, block_turns
    )
    short_repaired_df = _repair_blocks(
        short_blocks_df.withColumns({"entry": F.lit(START), "exit": F.lit(ACCEPTED)}),
        parser,
    )
    if ordered_turns.long is None:
        return RepairResult(short_repaired_df, None)

    dedup_keys = ["conv_id", "role", "digest"]
    long_turns_df = ordered_turns.long.withColumn("digest", F.sha2("text", 256))
    long_turns_df = null_safe_join(
        long_turns_df,
        long_turns_df.groupBy(*dedup_keys).agg(F.min("position").alias("first_seen")),
        dedup_keys,
    )
    long_blocks_df = materialize(_build_blocks(long_turns_df, parser, block_turns))
    paths_df = _find_min_cost_paths(
        _with_stack_transitions(long_blocks_df, parser),
        long_blocks_df.agg(F.max("block")).first()[0] + 1,
        max(block_turns, 2),
    )
    return RepairResult(
        short_repaired_df,
        materialize(
            _repair_blocks(long_blocks_df.join(paths_df, ["conv_id", "block"]), parser)
        ),
    )


def _classify_fault() -> Column:
    last_character = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    return (
        F.when(last_character == "", BLANK)
        .when(F.col("first_seen") < F.col("position"), DUPLICATE)
        .when(last_character.isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )


def _build_blocks(
    turns_df: DataFrame, parser: RoleParser, block_turns: int
) -> DataFrame:
    """Group consecutive turns into blocks, with fault counts and with ``symbols`` and ``faults`` encoded as strings."""
    block = F.expr(f"(position - 1) DIV {block_turns} AS block")
    blocks_df = (
        turns_df.withColumn("fault", _classify_fault())
        .groupBy("conv_id", block)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("position", "turn", "role", "text", "symbol", "fault")
                )
            ).alias("given"),
            F.sum(
                F.greatest(F.col("turn") - F.col("previous_turn") - 1, F.lit(0))
            ).alias("gaps"),
            *(
                F.count_if(F.col("fault") == code).alias(name)
                for name, code in _FAULT_CODES.items()
            ),
            F.count_if(
                ~F.concat("previous_symbol", "symbol").isin(parser.legal_pairs())
            ).alias("illegal"),
        )
    )
    return blocks_df.withColumns(
        {
            "symbols": F.array_join("given.symbol", ""),
            "faults": F.array_join("given.fault", ""),
        }
    )


def _repair_blocks(blocks_df: DataFrame, parser: RoleParser) -> DataFrame:
    """Parse each block from its ``entry`` stack to its ``exit`` stack, and apply the edits."""

    def compute_repair(
        symbols: str, faults: str, entry_stack: int, exit_stack: int
    ) -> tuple:
        repair = parser.repairs(
            symbols, faults, [entry_stack], finish=exit_stack == ACCEPTED
        )[entry_stack, exit_stack]
        source_indices = iter(range(len(symbols)))
        edits = [
            (
                None if edit == "I" else next(source_indices),
                parser.roles[symbol] if edit in "RI" else None,
                edit,
            )
            for edit, symbol in zip(repair.audit, repair.symbols)
        ]
        return repair.cost, repair.audit, [edit for edit in edits if edit[-1] != "D"]

    @F.arrow_udf(from_arrow_type(_REPAIR_RESULT_TYPE))
    def repair_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cached_repair = lru_cache(_PATTERN_CACHE_SIZE)(compute_repair)
        for columns in batches:
            yield pa.array(
                map(cached_repair, *(column.to_pylist() for column in columns)),
                _REPAIR_RESULT_TYPE,
            )

    def apply_edit(edit: Column) -> Column:
        source_turn = F.get("given", edit["source"])
        return F.struct(
            F.coalesce(edit["role"], source_turn["role"]).alias("role"),
            F.coalesce(source_turn["text"], F.lit("")).alias("text"),
            edit["edit"].alias("edit"),
            source_turn["turn"].alias("source_turn"),
        )

    parsed_df = blocks_df.withColumn(
        "outcome", repair_udf("symbols", "faults", "entry", "exit")
    ).select("*", "outcome.*")
    deleted_turns = F.filter(
        "given",
        lambda _, i: ~F.array_contains(F.array_compact("outcome.turns.source"), i),
    )
    output_cols = F.transform("turns", apply_edit).alias("turns"), deleted_turns.alias(
        "deleted"
    )
    return parsed_df.select("conv_id", "block", *_COUNT_COLUMNS, "audit", *output_cols)


def _with_stack_transitions(blocks_df: DataFrame, parser: RoleParser) -> DataFrame:
    """Return the stack transitions of each block in a ``crossings`` column."""

    def compute_transitions(symbols: str, faults: str, is_last: bool) -> list[tuple]:
        repairs = parser.repairs(symbols, faults, finish=is_last)
        return _ranked(
            [
                (endpoints, repair.cost, repair.audit)
                for endpoints, repair in repairs.items()
            ]
        )

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def transitions_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cached_transitions = lru_cache(_PATTERN_CACHE_SIZE)(compute_transitions)
        for columns in batches:
            yield pa.array(
                map(cached_transitions, *(column.to_pylist() for column in columns)),
                _TRANSITIONS_TYPE,
            )

    with_last_block_df = null_safe_join(
        blocks_df,
        blocks_df.groupBy("conv_id").agg(F.max("block").alias("last")),
        ["conv_id"],
    )
    transitions = transitions_udf(
        "symbols", "faults", F.col("block") == F.col("last")
    ).alias("crossings")
    return with_last_block_df.repartition(
        task_count(blocks_df), "conv_id", "block"
    ).select("conv_id", "block", transitions)


def _find_min_cost_paths(spans_df: DataFrame, max_spans: int, fan_in: int) -> DataFrame:
    """Return each span's ``entry`` and ``exit`` stacks on the minimum-cost path through its conversation.

    Spans are numbered by ``block``, and no conversation has more than ``max_spans``. Each level of the reduction merges
    up to ``fan_in`` consecutive spans into one.
    """

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compose_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            (_compose_transitions(group.as_py()) for group in groups), _TRANSITIONS_TYPE
        )

    ordered_transitions = F.sort_array(F.collect_list(F.struct("block", "crossings")))[
        "crossings"
    ]
    merged_df = spans_df.groupBy("conv_id", F.expr(f"block DIV {fan_in} AS run")).agg(
        ordered_transitions.alias("parts")
    )
    merged_df = merged_df.select(
        "conv_id", F.col("run").alias("block"), compose_udf("parts").alias("crossings")
    )
    if max_spans <= fan_in:
        resolved_df = merged_df.withColumns(
            {"entry": F.lit(START), "exit": F.lit(ACCEPTED)}
        )
    else:
        merged_df = materialize(merged_df)
        resolved_df = merged_df.join(
            _find_min_cost_paths(merged_df, math.ceil(max_spans / fan_in), fan_in),
            ["conv_id", "block"],
        )
    best_path = F.expr(
        "filter(crossings.stacks, way -> way[0] = entry AND element_at(way, -1) = `exit`)[0] AS stacks"
    )
    steps_df = resolved_df.select("conv_id", "block", best_path).selectExpr(
        "*", "posexplode(slice(stacks, 2, size(stacks)))"
    )
    return steps_df.selectExpr(
        "conv_id",
        f"block * {fan_in} + pos AS block",
        "stacks[pos] AS entry",
        "col AS `exit`",
    )


def _compose_transitions(span_transitions: list[list[dict]]) -> list[tuple]:
    """Compose the transitions of consecutive spans, keeping the minimum-cost path for each entry and exit pair.

    No audit of a span is a prefix of another, so concatenated audits sort in the same order as their rank sequences.
    """
    paths = [
        ([path["stacks"][0], path["stacks"][-1]], path["cost"], path["rank"])
        for path in span_transitions[0]
    ]
    for transitions in span_transitions[1:]:
        best_paths = {}
        for stacks, cost, rank in paths:
            for transition in transitions:
                if transition["stacks"][0] == stacks[-1]:
                    endpoints = stacks[0], transition["stacks"][-1]
                    path = cost + transition["cost"], (rank, transition["rank"]), stacks
                    best_paths[endpoints] = min(path, best_paths.get(endpoints, path))
        paths = _ranked(
            [
                ([*stacks, exit_stack], cost, audit)
                for (_, exit_stack), (cost, audit, stacks) in best_paths.items()
            ]
        )
    return paths


def _ranked(paths: list[tuple]) -> list[tuple]:
    """Replace each path's audit with its dense rank."""
    ranks = {
        audit: rank
        for rank, audit in enumerate(sorted({audit for _, _, audit in paths}))
    }
    return [(stacks, cost, ranks[audit]) for stacks, cost, audit in paths]
