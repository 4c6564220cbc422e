"""Read numbered records from CSV files of any size, splitting each file across tasks.

A quoted field may contain line breaks, so a task that starts mid-file cannot know whether its first line starts a
record. Spark's CSV reader therefore assigns such a file to a single task. Here, Spark's text reader splits it into byte
ranges, and each task counts the records in its range twice: once assuming it starts outside quotes, and once inside.
The last line of each range is then used to propagate the actual quote state and counts across range boundaries.

Each file is read once, into a scratch table. Its header and the lines of multiline records are materialized separately
in one pass, so they can be inspected without scanning the other lines. Only those lines are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maisonry.folders import literal
from maisonry.operators.frames import Counted, broadcast_if_small
from maisonry.session import materialize

QUOTED_TEXT = r'(?:[^"]++|"")*+'
MAX_FIELD_BYTES = 32 << 20

# A quote opens only at the start of a field.
_ENDS_IN_QUOTES = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
_CLOSES_QUOTES = rf'\A{QUOTED_TEXT}"'
# Counts are cumulative within a range. Suffix 0 assumes the range starts outside quotes, suffix 1 inside.
_COUNTS_SCHEMA = "filled long, closers long, records0 long, records1 long, inside0 boolean, inside1 boolean"


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], max_field_bytes: int = MAX_FIELD_BYTES
) -> DataFrame:
    """Return each CSV ``record`` with its ``file`` URI and its zero-based ``record_no`` within that file.

    Records end in LF or CRLF, and empty lines are skipped. Invalid UTF-8 bytes become U+FFFD. A quote that is never
    closed, or is closed only after more than ``max_field_bytes`` of further lines, is treated as a stray quote: those
    lines become separate records. The result does not depend on the split size, which is set by
    ``spark.sql.files.maxPartitionBytes``.

    ``is_header`` marks each file's first record. Filtering on it scans only the separately materialized lines.
    """
    lines = _read_lines(spark, paths)
    counted = materialize(
        lines.mapInArrow(
            _add_running_counts,
            f"{lines.schema.toDDL()}, {_COUNTS_SCHEMA}, is_last boolean",
        )
    )
    resolved = _resolve_line_states(counted).filter("is_filled OR starts_inside")
    is_simple = F.expr("record_no > 0 AND NOT (starts_inside OR ends_inside)")
    simple_df, complex_df = _recover_from_stray_quotes(
        resolved.filter(is_simple),
        materialize(resolved.filter(~is_simple)),
        max_field_bytes,
    )

    simple_records = simple_df.select(
        "file", "record_no", "line", F.lit(False).alias("is_header")
    )
    grouped = complex_df.filter("is_filled OR starts_inside").groupBy(
        "file", "record_no"
    )
    assembled = grouped.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "serial", "line")))["line"],
            "\n",
        )
    )
    records = simple_records.union(
        assembled.withColumn("is_header", F.col("record_no") == 0)
    )
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return records.select("file", "record_no", record.alias("record"), "is_header")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its range's start offset and its ending quote state for both possible starting states."""
    lines = spark.read.text(list(map(literal, paths)), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("serial"),
        F.make_valid_utf8("value").alias("line"),
    )
    line = F.col("line")
    lines = lines.withColumn("closes", line.contains('"') & line.rlike(_CLOSES_QUOTES))
    return lines.withColumns(
        {
            "is_filled": ~line.isin("", "\r"),
            "bytes": F.octet_length(line) + 1,
            "open0": line.contains('"') & line.rlike(_ENDS_IN_QUOTES),
            "open1": ~F.col("closes")
            | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES),
        }
    )


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add running counts and flag each range's last line. A range's lines arrive in order but may span batches."""
    current_key = None
    for (range_key, lines), (next_key, _) in pairwise(
        chain(_slice_batches_by_range(batches), [(None, None)])
    ):
        if range_key != current_key:
            current_key = range_key
            in_quotes = np.array([[False], [True]])
            totals = np.zeros((4, 1), np.int64)
        non_empty, closes, open0, open1 = (
            np.asarray(lines[name])
            for name in ("is_filled", "closes", "open0", "open1")
        )
        # Each line preserves the quote state, toggles it, or resets it to a fixed value regardless of the prior state.
        toggled = np.logical_xor.accumulate(open0 & ~open1)
        last_reset = np.maximum.accumulate(
            np.where(open0 == open1, np.arange(len(lines)), -1)
        )
        states = np.hstack(
            [
                in_quotes,
                np.where(last_reset < 0, in_quotes, (open0 ^ toggled)[last_reset])
                ^ toggled,
            ]
        )
        counts = totals + np.cumsum(
            [non_empty, closes, *(non_empty & ~states[:, :-1])], axis=1
        )
        in_quotes, totals = states[:, -1:], counts[:, -1:]
        is_last = np.append(np.zeros(len(lines) - 1, bool), next_key != range_key)
        names = [
            *lines.schema.names,
            *(column.split()[0] for column in _COUNTS_SCHEMA.split(",")),
            "is_last",
        ]
        yield pa.record_batch(
            [*lines.columns, *counts, *states[:, :-1], is_last], names
        )


def _slice_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        file, start = batch["file"], batch["start"]
        range_changed = pc.or_(
            pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1])
        )
        boundaries = [0, *(np.flatnonzero(range_changed) + 1).tolist(), len(batch)]
        for low, high in zip(boundaries, boundaries[1:]):
            yield (file[low].as_py(), start[low].as_py()), batch[low:high]


def _resolve_line_states(lines: DataFrame) -> DataFrame:
    """Resolve each line's actual quote state and convert per-range counts to per-file counts."""
    # Parquet page statistics let this filter skip all but the end of each range.
    ranges = lines.filter("is_last").selectExpr(
        *("file", "start", "filled", "closers", "records0", "records1"),
        *(f"CAST(if(inside{n}, open1, open0) AS int) AS open{n}" for n in (0, 1)),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(expr: str) -> Column:
        return F.coalesce(F.sum(F.expr(expr)).over(preceding_window), F.lit(0))

    ranges = ranges.withColumn("turns", sum_preceding("CAST(open0 > open1 AS int)"))
    last_reset = F.last(
        F.expr("if(open0 = open1, open0 + turns, NULL)"), ignorenulls=True
    ).over(preceding_window)
    ranges = ranges.withColumn(
        "quoted", (F.coalesce(last_reset, F.lit(0)) + F.col("turns")) % 2 == 1
    )
    count_exprs = {
        "filled": "filled",
        "closers": "closers",
        "records": "if(quoted, records1, records0)",
    }
    offsets = (
        sum_preceding(expr).alias(f"{name}_before")
        for name, expr in count_exprs.items()
    )
    range_offsets = ranges.select("file", "start", "quoted", *offsets)
    return lines.join(broadcast_if_small(range_offsets), ["file", "start"]).selectExpr(
        *("file", "start", "serial", "line", "is_filled", "closes", "bytes"),
        "if(quoted, inside1, inside0) AS starts_inside",
        "if(starts_inside, open1, open0) AS ends_inside",
        "records_before + if(quoted, records1, records0) - 1 AS record_no",
        "filled_before + filled AS filled",
        "closers_before + closers - CAST(closes AS int) AS field",
    )


def _recover_from_stray_quotes(
    simple_df: DataFrame, complex_df: DataFrame, max_field_bytes: int
) -> list[DataFrame]:
    """Split the lines consumed by a stray quote into separate records, and renumber the records of both DataFrames.

    All such lines are in ``complex_df``, which holds the headers and multiline records. A file has at most one such
    run of lines per ``max_field_bytes``.
    """
    fields = complex_df.filter("starts_inside").groupBy("file", "field")
    runs = fields.agg(
        F.expr(f"sum(bytes) > {max_field_bytes} OR NOT bool_or(closes) AS is_stray"),
        F.expr(
            "struct(field, max(filled) - count_if(is_filled) AS after, count_if(is_filled) AS size) AS run"
        ),
    )
    stray_runs = Counted.of(
        runs.filter("is_stray").groupBy("file").agg(F.collect_list("run").alias("runs"))
    )
    if not stray_runs.count:
        return [simple_df, complex_df]
    offset_expr = "aggregate(runs, 0L, (total, run) -> total + least(greatest(filled - run.after, 0), run.size))"
    corrections = {
        "record_no": F.expr(f"record_no + coalesce({offset_expr}, 0)"),
        "starts_inside": F.expr(
            "starts_inside AND array_contains(runs.field, field) IS NOT TRUE"
        ),
    }
    return [
        df.join(stray_runs.as_lookup(), "file", "left").withColumns(corrections)
        for df in (simple_df, complex_df)
    ]
