"""Skew-tolerant ordering of turns within conversations of any length."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.llm.batches import sanitize_text
from maisonry.operators.frames import Counted
from maisonry.operators.history import slice_history, with_neighbours
from maisonry.session import materialize

# Maximum number of turns from one conversation that a task holds.
BLOCK_TURNS = 512

_TURN_SORT_COLUMNS = ("turn", "role", "text")


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping null ids. A null role or text becomes empty."""
    numeric_cols = (
        F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")
    )
    return turns.select(
        *numeric_cols, *(sanitize_text(name).alias(name) for name in ("role", "text"))
    ).dropna(subset="conv_id")


@dataclass(frozen=True)
class OrderedTurns:
    """Turns with a 1-based ``position``, ordered by ``turn`` (nulls first), then by role and text.

    Each ``short`` conversation is sorted by one task, in a single shuffle. Any ``long`` conversations are split into
    slices that are sorted across multiple tasks.
    """

    short: DataFrame
    long: DataFrame | None

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        max_short: int = BLOCK_TURNS,
        previous: Sequence[str] = (),
    ) -> "OrderedTurns":
        """Order ``turns``. For each column X in ``previous``, add ``previous_X``, its last preceding non-null value."""
        long_ids = Counted.of(
            turns.groupBy("conv_id")
            .count()
            .filter(F.col("count") > max_short)
            .drop("count")
        )
        window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
        window_cols = {"position": F.row_number().over(window).cast("long")}
        for name in previous:
            window_cols[f"previous_{name}"] = F.last(name, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        if not long_ids.count:
            return cls(turns.withColumns(window_cols), None)

        short_df, long_df = (
            turns.join(long_ids.as_lookup(), "conv_id", how)
            for how in ("left_anti", "left_semi")
        )
        # Add a unique tiebreaker so that even identical rows can be distributed across slices.
        sort_cols = [*_TURN_SORT_COLUMNS, "serial"]
        indexed_df = materialize(
            long_df.withColumn("serial", F.monotonically_increasing_id())
        )
        sliced = slice_history(indexed_df, ["conv_id"], sort_cols)
        numbered_df = with_neighbours(sliced, ["conv_id"], sort_cols, previous).select(
            *short_df.columns, *window_cols
        )
        return cls(short_df.withColumns(window_cols), materialize(numbered_df))

    def all(self) -> DataFrame:
        return self.short if self.long is None else self.short.unionByName(self.long)
