"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry import statements
from tests.support import make_df

_SYLLABLES = "ba ko mi ré su tan vel ör ni cha pu lo wex zi".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard row serial node key part score kept keep_id group_size digest label draw secrets start length ids host "
    "vector rank counted n_words sample id text_hash first stays count copies turn position size block layer stem "
    "symbol fault audit cost ending signatures elements fingerprint class_id"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, short, non-ASCII, very long and duplicate texts, a duplicate row and null IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "A  b\r\nc ",
        "日本語のテキスト 🙂 ▁x\x00",
        random_text(1, 30_000),
        "z" * 3000,
        None,
    ]
    texts += [random_text(2, 40), random_text(2, 40)]
    return [
        *enumerate(texts, 9000),
        (9100, random_text(3, 25)),
        (9100, random_text(3, 25)),
        (None, random_text(4, 20)),
        (None, None),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def make_chats_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``, plus columns with conflicting names."""
    turns = make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    return turns.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name != "turn"}
    )


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return sorted ``(turn, role, text)`` tuples per conversation, with null roles and texts as empty strings."""
    turns_by_id = {}
    for conv_id, turn, role, text in rows:
        turns_by_id.setdefault(conv_id, []).append((turn, role or "", text or ""))
    turns_by_id.pop(None, None)
    return {
        conv_id: sorted(turns, key=lambda turn: (turn[0] is not None, turn))
        for conv_id, turns in turns_by_id.items()
    }


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_statement(name: str, folder: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return conn.sql(statements.load(name)).to_arrow_table().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
