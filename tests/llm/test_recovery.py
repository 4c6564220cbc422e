"""Tests that operators return the same rows when workers crash mid-task and Spark retries the tasks."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from maisonry.llm.exact_dedup import mark_exact_duplicates
from maisonry.llm.language_model import backoff_scores
from maisonry.llm.near_dedup import near_duplicate_groups
from maisonry.llm.packing import pack_pieces
from maisonry.llm.prefix_trie import build_prefix_trie
from maisonry.llm.queries import PACKING_TOKENIZER, PIECE_MODEL, get_vocabulary_path
from maisonry.llm.segmentation import sample_segmentations
from maisonry.llm.spot_signatures import match_fingerprints
from maisonry.llm.structure_repair import repair_conversations
from maisonry.llm.substring_dedup import remove_repeated_passages
from maisonry.session import build_session
from tests.llm.corpus import random_text
from tests.support import assert_same_rows, collect_dicts

# Build synthetic conversations by treating each document as a turn.
TURN_SELECT_EXPRS = (
    "doc_id % 7 AS conv_id",
    "doc_id AS turn",
    "if(doc_id % 3 = 0, 'user', 'assistant') AS role",
    "text",
)
# Operators that count, assign IDs or sample, where a task retry could double-count or change the result.
OPERATORS = {
    "exact_dedup": mark_exact_duplicates,
    "near_dedup": near_duplicate_groups,
    "passages": remove_repeated_passages,
    "language_model": backoff_scores,
    "packing": lambda docs_df: pack_pieces(
        docs_df, get_vocabulary_path(PACKING_TOKENIZER), 128
    ),
    "segmentation": lambda docs_df: sample_segmentations(
        docs_df, get_vocabulary_path(PIECE_MODEL)
    ),
    "fingerprints": match_fingerprints,
    "repair": lambda docs_df: repair_conversations(
        docs_df.selectExpr(*TURN_SELECT_EXPRS), block_turns=8
    ).report(),
    "prefix_trie": lambda docs_df: build_prefix_trie(
        docs_df.selectExpr(*TURN_SELECT_EXPRS)
    ).with_ends_sha256(),
}


def crash_on_first_attempt(docs_df: DataFrame, marker_dir: Path) -> DataFrame:
    """Return the same rows, but crash the worker mid-batch on each task's first attempt.

    Each crash writes a marker file to ``marker_dir``.
    """

    def inject_crash(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch.slice(0, batch.num_rows // 2)
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                os._exit(1)
            yield batch.slice(batch.num_rows // 2)

    marker_dir.mkdir()
    return docs_df.mapInArrow(inject_crash, docs_df.schema)


def run_both_ways(folder: Path) -> dict[str, list[list[dict]]]:
    """Return each operator's rows without and with worker crashes, using a session that retries failed tasks."""
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "scratch"),
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session(
        "local[6,3]", spark_conf | {"spark.default.parallelism": "2"}
    ) as spark:
        spark.sparkContext.setLogLevel("OFF")

        def run_operator(name: str) -> list[list[dict]]:
            docs_df = spark.newSession().read.parquet(str(folder / "documents"))
            return [
                collect_dicts(OPERATORS[name](df))
                for df in (docs_df, crash_on_first_attempt(docs_df, folder / name))
            ]

        with ThreadPoolExecutor(len(OPERATORS)) as pool:
            return dict(zip(OPERATORS, pool.map(run_operator, OPERATORS)))


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    """Write two Parquet files of documents with exact duplicates, near duplicates and shared passages between them."""
    root = tmp_path_factory.mktemp("recovery")
    (root / "documents").mkdir()
    originals = [random_text(n, 80) for n in range(30)]
    variants = [
        (text, f"{text} more", f"{text[:120]} {random_text(99 + n, 60)}")[n % 3]
        for n, text in enumerate(originals)
    ]
    for file_index, texts in enumerate((originals, variants)):
        doc_ids = range(100 * file_index, 100 * file_index + len(texts))
        pq.write_table(
            pa.table({"doc_id": list(doc_ids), "text": texts}),
            root / "documents" / f"{file_index}.parquet",
        )
    return root


@pytest.fixture(scope="module")
def outcomes(folder):
    """Run the operators in a separate process, because the shared test session does not retry failed tasks."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(run_both_ways, folder).result()


@pytest.mark.parametrize("name", OPERATORS)
def test_worker_crashes_do_not_change_output(outcomes, folder, name):
    baseline_rows, retried_rows = outcomes[name]
    assert baseline_rows and len(list((folder / name).iterdir())) >= 2
    assert_same_rows(retried_rows, baseline_rows)
