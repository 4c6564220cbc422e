"""Jobs that ingest downloaded CSV files into the line-level register used by SQL users and the analyses.

The register is partitioned by year and department. A load does not read or write other departments' lines, so
loads of different departments can run concurrently.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.functions.dates import parse_date
from maisonry.functions.numbers import parse_decimal
from maisonry.functions.text import strip_text
from maisonry.market import (
    COVERED_DEPARTMENTS,
    EXCLUDED_DEPARTMENTS,
    normalise_departments,
)
from maisonry.operators.constraints import cast_to_schema
from maisonry.operators.frames import Counted
from maisonry.operators.merge import upsert
from maisonry.plans.prices import warn_uncovered_departments
from maisonry.schemas import MUTATIONS, REGISTER, Table
from maisonry.session import scratch_scope
from maisonry.sources.sale_files import Downloads
from maisonry.store import Store, cluster_by_partition

FILE_COLUMNS = tuple(
    name
    for name in MUTATIONS.columns
    if name not in ("line_id", "annee", "received_at")
)
# Each load assigns a new sequence number to every file it reads. ``line_id`` combines that number with ``line_no``.
REGISTER_LOADS = Table(
    "register_loads",
    {"first_file_no": "bigint", "n_files": "bigint", "started_at": "timestamp"},
    defaults={"started_at": "current_timestamp()"},
)
# File manifest: each file's metadata as last seen by ``sync_register``, and how many times that job has loaded it.
_FILE_STATE = {"length": "bigint", "modified_at": "timestamp", "sha256": "string"}
REGISTER_FILES = Table(
    "register_files",
    {"path": "string", "annee": "smallint", **_FILE_STATE, "revision": "int"},
    key=("path",),
    part=("annee",),
)
_LINES_PER_FILE = 2**31


@scratch_scope()
def build_register(
    store: Store,
    folder: str,
    years: Sequence[int] | None = None,
    departments: Sequence[str] = COVERED_DEPARTMENTS,
) -> None:
    """Load or update the store's ``mutations`` from a folder laid out as ``YEAR/communes/DEPT/CODE.csv``.

    Reloading a file replaces its previous lines, even if it is now empty; all other lines are unchanged. Duplicates
    and invalid sales are kept, and fields that cannot be parsed as their type become null. Missing folders and
    departments not covered by the register are skipped with a warning. Each load is atomic for readers.
    """
    replace_commune_files(
        store, list_commune_downloads(store, folder, years, departments)
    )


@scratch_scope()
def load_national_files(
    store: Store, folder: str, years: Sequence[int] | None = None
) -> None:
    """Load the store's ``mutations`` from a folder with one nationwide ``YEAR.csv`` per year.

    Every file, regardless of size, is split into byte ranges and read in parallel. All departments and invalid sales
    are kept. Field parsing and reruns behave as in ``build_register``.
    """
    downloads = Downloads.national(store.spark, folder, years)
    _replace_files(
        store,
        downloads.paths(),
        downloads.lines(FILE_COLUMNS, whole_bytes=0),
        lambda df: df,
    )


def list_commune_downloads(
    store: Store, folder: str, years: Sequence[int] | None, departments: Sequence[str]
) -> Downloads:
    """List the requested per-commune files, skipping departments excluded from the register."""
    warn_uncovered_departments(departments)
    included = [
        code
        for code in normalise_departments(departments)
        if code not in EXCLUDED_DEPARTMENTS
    ]
    return Downloads.per_commune(store.spark, folder, years, included)


def replace_commune_files(
    store: Store, downloads: Downloads, emptied: Sequence[str] = ()
) -> None:
    """Atomically replace the lines of the downloaded files and delete those of the ``emptied`` paths."""
    paths = [*downloads.paths(), *emptied]
    # Cluster before writing: a task reads many departments and would otherwise write a small file to each partition.
    _replace_files(
        store,
        paths,
        downloads.lines(FILE_COLUMNS),
        lambda df: cluster_by_partition(df, REGISTER),
    )


def _replace_files(
    store: Store,
    paths: Sequence[str],
    lines: DataFrame,
    repartition: Callable[[DataFrame], DataFrame],
) -> None:
    if not paths:
        return
    start = _reserve_file_numbers(store, len(paths))
    numbered = store.spark.createDataFrame(
        pa.table({"path": paths, "file_no": range(start, start + len(paths))})
    )
    files = Counted(
        numbered.withColumn("annee", F.left("path", F.lit(4)).cast("smallint")),
        len(paths),
    ).as_lookup()
    lines = lines.join(files, "path").withColumns(
        {
            **{
                name: _cast_column(name, MUTATIONS.columns[name])
                for name in FILE_COLUMNS
            },
            "line_id": F.col("file_no") * _LINES_PER_FILE + F.col("line_no"),
            "received_at": F.current_timestamp(),
        }
    )

    def replace_lines(target: DataFrame, source: DataFrame) -> DataFrame:
        return repartition(
            target.join(source, "path", "left_anti").unionByName(
                lines.select(*REGISTER.columns)
            )
        )

    if store.exists(REGISTER_FILES):
        # Invalidate the manifest entries first, so they never describe a different file version than the stored lines.
        invalidate_entries = partial(
            upsert, keys=REGISTER_FILES.key, overwrite=tuple(_FILE_STATE)
        )
        store.merge(
            REGISTER_FILES, cast_to_schema(files, REGISTER_FILES), invalidate_entries
        )
    store.merge(REGISTER, files, replace_lines)


def _reserve_file_numbers(store: Store, count: int) -> int:
    """Reserve ``count`` consecutive file numbers, unique even across concurrent loads, and return the first."""
    start = 0

    def build_reservation(loads: DataFrame) -> DataFrame:
        nonlocal start
        start = (
            loads.agg(F.max(F.col("first_file_no") + F.col("n_files"))).first()[0] or 0
        )
        return store.spark.sql(f"SELECT {start} AS first_file_no, {count} AS n_files")

    store.append(REGISTER_LOADS, build_reservation)
    return start


def _cast_column(name: str, data_type: str) -> Column:
    text = strip_text(name)
    number = parse_decimal(name)
    return {
        "string": F.col(name),
        "date": F.when(F.length(text) == len("YYYY-MM-DD"), parse_date(text)),
        "int": F.when(number % 1 == 0, number.try_cast("int")),
        "double": F.when(F.abs(number) < float("inf"), number),
    }[data_type]
