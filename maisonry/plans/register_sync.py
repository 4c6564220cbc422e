"""Incremental sync of the register from a download folder, at a cost proportional to the changes.

The portal republishes all its files twice a year, mostly with identical content. A file is therefore read only if its
size or modification time differs from the ``register_files`` manifest, and parsed only if its SHA-256 also differs.
Year and department partitions with no changed files are neither read nor rewritten.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.market import COVERED_DEPARTMENTS
from maisonry.operators.constraints import cast_to_schema
from maisonry.plans.register import (
    REGISTER_FILES,
    list_commune_downloads,
    replace_commune_files,
)
from maisonry.schemas import REGISTER
from maisonry.session import materialize, scratch_scope
from maisonry.sources.sale_files import Downloads
from maisonry.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncResult:
    """File paths by sync outcome: ``loaded``, ``identical`` (only the modification time changed) or ``withdrawn``."""

    loaded: Sequence[str] = ()
    identical: Sequence[str] = ()
    withdrawn: Sequence[str] = ()


@scratch_scope()
def sync_register(
    store: Store,
    folder: str,
    years: Sequence[int] | None = None,
    departments: Sequence[str] = COVERED_DEPARTMENTS,
    drop_withdrawn: bool = False,
) -> SyncResult:
    """Load only the new and changed files of a folder laid out as ``YEAR/communes/DEPT/CODE.csv`` into ``mutations``.

    The result matches ``build_register``, except that lines of unchanged files keep their ``line_id`` and
    ``received_at``. A file too large for one task is not hashed, and is reloaded whenever its size or modification
    time changes.

    A file missing from a folder that still exists is *withdrawn*. Its lines are kept, with a warning, unless
    ``drop_withdrawn`` is set. Files of a missing folder are not withdrawn, since it may just not have been downloaded.

    A file's manifest entry is invalidated before its lines are replaced and updated afterwards, so the next run
    completes an interrupted one even if the files have changed in between. Do not load one department concurrently.
    """
    downloads = list_commune_downloads(store, folder, years, departments)
    if not store.exists(REGISTER_FILES):
        store.append(
            REGISTER_FILES,
            store.read(REGISTER).select("path", "annee").distinct(),
            label="adopted",
        )

    judged = materialize(
        _classify_changes(
            _find_changed_files(downloads, store.read(REGISTER_FILES)), downloads
        )
    )
    paths_by_outcome = judged.groupBy("outcome").agg(
        F.sort_array(F.collect_list("path"))
    )
    result = SyncResult(
        **{outcome: tuple(paths) for outcome, paths in paths_by_outcome.collect()}
    )
    if result.withdrawn and not drop_withdrawn:
        logger.warning(
            "%s loaded files are gone, such as %s",
            len(result.withdrawn),
            result.withdrawn[0],
        )
        judged = judged.filter("outcome != 'withdrawn'")

    replace_commune_files(
        store,
        downloads.only(result.loaded),
        emptied=result.withdrawn if drop_withdrawn else (),
    )
    store.merge(REGISTER_FILES, judged, _apply_entry_changes)
    return result


def _find_changed_files(downloads: Downloads, entries: DataFrame) -> DataFrame:
    """Return the files in the listed folders that differ from the manifest, with their manifest entry as ``known``."""
    is_listed = F.substring_index("path", "/", 3).isin(downloads.folders())
    manifest = entries.filter(is_listed).select("path", F.struct("*").alias("known"))
    joined = downloads.listing().join(manifest, "path", "full")
    is_unchanged = F.expr(
        "length IS NOT NULL AND length <=> known.length AND modified_at <=> known.modified_at"
    )
    return materialize(joined.filter(~is_unchanged))


def _classify_changes(changed_files: DataFrame, downloads: Downloads) -> DataFrame:
    """Hash the changed files and build each file's new manifest entry, with its ``outcome``."""
    existing_paths = [
        path
        for (path,) in changed_files.filter("length IS NOT NULL")
        .select("path")
        .collect()
    ]
    hashes = (
        downloads.only(existing_paths)
        .files()
        .select("path", F.sha2("content", 256).alias("hash"))
    )
    return changed_files.join(hashes, "path", "left").selectExpr(
        *("path", "CAST(left(path, 4) AS smallint) AS annee", "length", "modified_at"),
        "if(length = 0, sha2('', 256), hash) AS sha256",
        "CASE WHEN length IS NULL THEN 'withdrawn' WHEN sha256 = known.sha256 THEN 'identical' ELSE 'loaded' END"
        " AS outcome",
        "coalesce(known.revision, 0) + CAST(outcome = 'loaded' AS int) AS revision",
    )


def _apply_entry_changes(entries: DataFrame, judged: DataFrame) -> DataFrame:
    updated_entries = cast_to_schema(
        judged.filter("outcome != 'withdrawn'"), REGISTER_FILES
    )
    return entries.join(judged, "path", "left_anti").unionByName(updated_entries)
