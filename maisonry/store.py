"""A Parquet table store that supports concurrent writers and snapshot reads."""

import hashlib
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from maisonry.folders import ScratchFolder, exists, get_file_sizes, glob, literal
from maisonry.manifests import MANIFEST_FOLDER, Manifest, ManifestLog, part_of
from maisonry.operators.constraints import cast_to_schema, constraint_violation
from maisonry.schemas import Table
from maisonry.session import scratch_path
from maisonry.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

# A partition is identified by its value, or by a tuple with one value per partition level.
PartitionValue = int | str | tuple
Transform = Callable[[DataFrame], DataFrame]

_ALL_PARTS, _NO_PARTS = None, frozenset()


class WriteConflict(RuntimeError):
    """Raised when a write conflicts with concurrent writers on every attempt. Nothing from it was committed."""


@dataclass(frozen=True)
class _PendingWrite:
    """An uncommitted write: the new rows, the partitions they were computed from, and the partitions they replace.

    ``is_copy`` marks a write that only copies the rows it read, so concurrent appends do not conflict with it.
    """

    rows: DataFrame
    reads: Collection[str] | None
    replaces: Collection[str] | None
    unique_keys: bool = False
    is_copy: bool = False

    def outdated_files(self, snapshot: Manifest, latest: Manifest) -> set[str] | None:
        """Return the files that this write, planned on ``snapshot``, removes from ``latest``, or None on conflict."""
        read_files = snapshot.files_of(self.reads)
        current_files = latest.files_of(self.reads)
        if self.is_copy:
            return read_files if read_files <= current_files else None
        return latest.files_of(self.replaces) if read_files == current_files else None


class Store:
    """Tables under ``root``, each stored as a ``NAME.parquet`` folder that any Spark session can read directly.

    Parquet supports neither merges nor overwrites during a read. Every write therefore goes to a new subfolder and is
    committed once the table's next manifest lists its files. An interrupted job leaves the previous version intact,
    and a DataFrame keeps the snapshot it was read from. Committed files are never deleted.

    Writers use optimistic concurrency control instead of locks. If another writer changes the partitions that a write
    has read, the write is recomputed, for up to ``attempts`` attempts, and then raises :class:`WriteConflict`. Writers
    to different partitions never block each other. A write with a ``label`` is idempotent: it is applied only once.

    ``base`` is an optional read-only folder of ``NAME.parquet`` tables that provides the store's initial data.
    The first write to a table starts from the base's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        attempts: int = 16,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.attempts = attempts
        self._logs: dict[str, ManifestLog] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> "Store":
        """Create a store in the shared scratch space, for running a job without modifying real tables."""
        return cls(spark, scratch_path(spark, "store"), base)

    def tables(self) -> list[Table]:
        """Return every table that has been written, with its schema and partitioning."""
        folders = glob(self.spark, f"{literal(self.root)}/*.parquet/{MANIFEST_FOLDER}")
        names = (folder.split("/")[-2].removesuffix(".parquet") for folder in folders)
        layouts = {name: self.manifest(Table(name, {})).layout for name in names}
        return [
            Table(name, spec["columns"], part=tuple(spec["part"]))
            for name, spec in layouts.items()
            if spec
        ]

    def manifest(self, table: Table) -> Manifest:
        """Return the manifest of the table's latest commit."""
        return self._log(table).newest()

    def version(self, table: Table) -> int:
        """Return the table's version, which is its number of commits."""
        return self.manifest(table).version

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.version(table) > 0 or self._is_in_base(table, Manifest())

    def stamps(self, table: Table) -> dict[str, str]:
        """Return a fingerprint per written partition, which changes on every write to it. No rows are read."""
        digests = {}
        for path in sorted(self.manifest(table).files):
            digests.setdefault(part_of(path), hashlib.sha256()).update(path.encode())
        return {part: digest.hexdigest() for part, digest in digests.items()}

    def has_commit(self, table: Table, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log(table).has_label(self.manifest(table), label)

    def read(
        self, table: Table, parts: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally only the given partitions. A missing table reads as empty."""
        return self._rows(
            table,
            self.manifest(table),
            parts if parts is None else set(map(_partition_name, parts)),
        )

    def replace(
        self, table: Table, df: DataFrame, label: str = "", unique_keys: bool = False
    ) -> bool:
        """Overwrite the whole table with ``df``, and return whether the write was committed."""
        return self._commit(
            table,
            lambda _: _PendingWrite(df, _NO_PARTS, _ALL_PARTS, unique_keys),
            label,
        )

    def rewrite(
        self,
        table: Table,
        transform: Transform,
        label: str = "",
        unique_keys: bool = False,
    ) -> bool:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        return self._commit(
            table,
            lambda snapshot: _PendingWrite(
                transform(self._rows(table, snapshot)),
                _ALL_PARTS,
                _ALL_PARTS,
                unique_keys,
            ),
            label,
        )

    def append(
        self, table: Table, rows: DataFrame | Transform, label: str = ""
    ) -> bool:
        """Append rows without rewriting existing ones. Pass a function if the new rows depend on the existing rows."""

        def plan_write(snapshot: Manifest) -> _PendingWrite:
            new_df, reads = (
                (rows(self._rows(table, snapshot)), _ALL_PARTS)
                if callable(rows)
                else (rows, _NO_PARTS)
            )
            if self._is_in_base(table, snapshot):
                return _PendingWrite(
                    cast_to_schema(new_df, table).union(self._rows(table, snapshot)),
                    _ALL_PARTS,
                    _ALL_PARTS,
                )
            return _PendingWrite(new_df, reads, _NO_PARTS)

        return self._commit(table, plan_write, label)

    def merge(
        self,
        table: Table,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
        deduplicate: Transform | None = None,
    ) -> set[str] | None:
        """Overwrite the partitions present in ``batch`` with ``merge_fn(existing, batch)``, and return their names.

        No other partition is read or written. If ``merge_fn`` requires and preserves unique keys, pass ``deduplicate``:
        it is applied to the whole table when the last write did not guarantee unique keys.
        """
        parts = (
            set(batch.agg(F.collect_set(partition_column(table))).first()[0])
            if table.part
            else _ALL_PARTS
        )

        def plan_write(snapshot: Manifest) -> _PendingWrite | None:
            in_base = self._is_in_base(table, snapshot)
            needs_dedup = (
                deduplicate is not None
                and not snapshot.unique_keys
                and (in_base or snapshot.version > 0)
            )
            target_parts = _ALL_PARTS if in_base or needs_dedup else parts
            if target_parts == _NO_PARTS:
                return None
            prepare = deduplicate if needs_dedup else lambda df: df
            merged_df = merge_fn(prepare(self._rows(table, snapshot, parts)), batch)
            if target_parts != parts:
                unaffected_df = self._rows(table, snapshot).filter(
                    ~partition_column(table).isin(list(parts))
                )
                merged_df = cast_to_schema(merged_df, table).union(
                    prepare(unaffected_df)
                )
            return _PendingWrite(
                merged_df,
                target_parts,
                target_parts,
                unique_keys=deduplicate is not None,
            )

        self._commit(table, plan_write, label)
        return parts

    def compact(self, table: Table, tolerated: int = 1) -> bool:
        """Compact the partitions spread over more than ``tolerated`` writes into one write. The data is unchanged."""

        def plan_write(snapshot: Manifest) -> _PendingWrite | None:
            write_counts = Counter(
                map(part_of, {dirname(path) for path in snapshot.files})
            )
            target_parts = {
                part for part, count in write_counts.items() if count > tolerated
            }
            if not target_parts:
                return None
            df = cluster_by_partition(self._rows(table, snapshot, target_parts), table)
            return _PendingWrite(
                df, target_parts, target_parts, snapshot.unique_keys, is_copy=True
            )

        return len(self.manifest(table).files) > tolerated and self._commit(
            table, plan_write, ""
        )

    def publish(self, table: Table) -> None:
        """Register the table as a temporary view. Each SQL statement sees the latest commit from any process.

        A table that has never been written is created first, either from the base or empty.
        """
        if not self.version(table):
            self.rewrite(table, lambda df: df, label="created")
        # Derive partition columns from the folder name so that filters on them enable partition pruning.
        partition_exprs = {
            name: f"CAST(nullif(split_part(part, '_', {level}), 'null') AS {table.columns[name]}) AS {name}"
            for level, name in enumerate(table.part, 1)
            if name in table.columns
        }
        columns = ", ".join(partition_exprs.get(name, name) for name in table.columns)
        folder = table_path(self.root, table).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table.name} AS SELECT {columns} FROM parquet.`{folder}`"
        )

    def _commit(
        self,
        table: Table,
        plan_write: Callable[[Manifest], _PendingWrite | None],
        label: str,
    ) -> bool:
        """Plan a write against the latest manifest, write its files and commit them, retrying on conflict."""
        log = self._log(table)
        layout = {"columns": dict(table.columns), "part": table.part}
        for _ in range(self.attempts):
            snapshot = log.newest()
            if (
                log.has_label(snapshot, label)
                or (write := plan_write(snapshot)) is None
            ):
                return False
            log.open()
            folder = ScratchFolder(self.spark, log.folder, "write=w")
            new_files = self._write_files(table, write, folder)
            while not log.has_label(latest := log.newest(), label):
                if (outdated := write.outdated_files(snapshot, latest)) is None:
                    break
                retained = {
                    path: size
                    for path, size in latest.files.items()
                    if path not in outdated
                }
                is_unique = write.unique_keys and (latest.unique_keys or not retained)
                if log.add(
                    Manifest(
                        latest.version + 1,
                        retained | new_files,
                        folder.name,
                        label,
                        is_unique,
                        layout,
                    ),
                    latest,
                ):
                    return True
            folder.discard()
            logger.info("another writer has changed %s", table.name)
        raise WriteConflict(
            f"other writers changed {table.name} during each of {self.attempts} attempts"
        )

    def _write_files(
        self, table: Table, write: _PendingWrite, folder: ScratchFolder
    ) -> dict[str, int]:
        """Write the data files and return their sizes. Rows that violate constraints are reported but still written."""
        df = cast_to_schema(write.rows, table)
        observation = Observation()
        if table.part and write.replaces is _ALL_PARTS:
            df = cluster_by_partition(df, table)
        violation = constraint_violation(df, table)
        df = df.observe(
            observation,
            F.count(violation).alias("rows"),
            F.min(violation).alias("example"),
        )
        writer = (
            df.withColumn("part", partition_column(table)).write.partitionBy("part")
            if table.part
            else df.write
        )
        writer.parquet(folder.path)
        if (metrics := observation.get).get("rows"):
            logger.warning(
                "%s rows break a constraint of %s, such as %s",
                metrics["rows"],
                table.name,
                metrics["example"],
            )

        pattern = f"{literal(folder.path)}/{'part=*/' if table.part else ''}*.parquet"
        if not (sizes := get_file_sizes(self.spark, pattern)):
            # Readers infer the schema from a data file, so always write at least one.
            part = min(write.replaces or [_partition_name((None,) * len(table.part))])
            self._no_rows(table).write.parquet(f"{folder.path}/part={part}")
            sizes = get_file_sizes(self.spark, pattern)
        return {path[path.index(folder.name) :]: size for path, size in sizes.items()}

    def _rows(
        self,
        table: Table,
        manifest: Manifest,
        parts: Collection[str] | None = _ALL_PARTS,
    ) -> DataFrame:
        if self._is_in_base(table, manifest):
            df = read_table(self.spark, literal(str(self.base)), table)
            return (
                df
                if parts is _ALL_PARTS
                else df.filter(partition_column(table).isin(list(parts)))
            )
        folders = {
            literal(f"{table_path(self.root, table)}/{dirname(path)}")
            for path in manifest.files_of(parts)
        }
        return (
            self.spark.read.schema(table.ddl).parquet(*sorted(folders))
            if folders
            else self._no_rows(table)
        )

    def _no_rows(self, table: Table) -> DataFrame:
        return cast_to_schema(self.spark.range(0).select(), table).limit(0)

    def _is_in_base(self, table: Table, manifest: Manifest) -> bool:
        return (
            not manifest.version
            and bool(self.base)
            and exists(self.spark, table_path(self.base, table))
        )

    def _log(self, table: Table) -> ManifestLog:
        return self._logs.setdefault(
            table.name, ManifestLog(self.spark, table_path(self.root, table))
        )


def cluster_by_partition(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows by table partition to avoid small files. Large partitions are still split across tasks."""
    return (
        df.withColumn("part", partition_column(table))
        .hint("rebalance", "part")
        .drop("part")
    )


def partition_column(table: Table) -> Column:
    """Return an expression for the name of each row's partition."""
    return F.concat_ws(
        "_",
        *(F.expr(f"coalesce(CAST({level} AS string), 'null')") for level in table.part),
    )


def _partition_name(part: PartitionValue) -> str:
    return "_".join(
        "null" if value is None else str(value)
        for value in (part if isinstance(part, tuple) else [part])
    )
