"""Spark session setup and shared scratch storage for intermediate tables."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from maisonry.folders import ScratchFolder, to_absolute_uri

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches for every department and year fit in memory; above this many groups, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs have many small steps, so enlarge the codegen cache and disable call-site capture for expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Scratch folders registered with the current thread's innermost active scope.
_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with settings tuned for the jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("maisonry").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def separate_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and SQL settings, but isolated temp views and streaming queries."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block or decorated job when it exits, even on failure.

    Results that must persist have to be written to a store first. Other threads' scratch tables are unaffected.
    """
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting: on a cluster, a temporary folder would be
    lost with its machine.
    """
    context = spark.sparkContext
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not base_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    scratch_folder = ScratchFolder(
        spark, f"{base_dir.rstrip('/')}/maisonry-{context.applicationId}", f"{prefix}-"
    )
    if (scope := _scoped_folders.get()) is not None:
        scope.append(scratch_folder)
    return scratch_folder.path


def scratch_uri(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path as an absolute URI, for tasks that write files directly."""
    return to_absolute_uri(spark, scratch_path(spark, prefix))


def materialize(rows: DataFrame, apart: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table, optionally partitioned by the column ``apart``, and read it back.

    Unlike a cache, the table survives executor loss, truncates lineage, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=apart)
    return spark.read.schema(rows.schema).parquet(path)
