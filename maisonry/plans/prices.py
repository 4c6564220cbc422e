"""Jobs that load and maintain the price table."""

import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.market import (
    COVERED_DEPARTMENTS,
    DEFAULT_DEPARTMENTS,
    DEFAULT_YEAR,
    normalise_departments,
)
from maisonry.operators.frames import Counted, broadcast_if_small
from maisonry.operators.merge import upsert
from maisonry.plans.places import load_places, register_communes
from maisonry.plans.run_log import append_run_log, single_source_entry
from maisonry.plans.upserts import insert_missing, merge_prices, to_price_rows
from maisonry.prices import cleaning
from maisonry.prices.files import (
    FILE_ORDER,
    latest_file_prices,
    select_files,
    summarise_files,
)
from maisonry.prices.statistics import yearly_prices
from maisonry.prices.stored import split_orphan_prices, latest_prices
from maisonry.schemas import COMMUNES, MUTATIONS, PRICES, Table
from maisonry.session import materialize, scratch_scope, separate_session
from maisonry.sources.portal import listing_codes, target_year
from maisonry.sources.tables import read_table
from maisonry.store import Store

logger = logging.getLogger(__name__)

ORPHAN_PRICES = replace(PRICES, name="orphan_prices", key=("id",))
REJECTED_SALES = Table("rejected_sales", {**MUTATIONS.columns, "outcome": "string"})
REBUILT_PRICES = Table("rebuilt_prices", {**PRICES.columns, "run_name": "string"})

_REGISTER, _KIND = "DVF", "dvf"


@scratch_scope()
def load_prices(
    store: Store,
    sale_files: DataFrame,
    years: Sequence[int] | None = None,
    departments: Sequence[str] | None = None,
) -> None:
    """Upsert yearly commune prices from fetched sale files, by default for all years and covered departments.

    Prices whose commune is missing and cannot be registered go to ``orphan_prices``, with a warning.
    """
    started = time.monotonic()
    warn_uncovered_departments(departments)
    batch = register_communes_and_compute_prices(
        store, select_files(sale_files, years, departments)
    )
    _merge_file_prices(store, "load_prices", batch, years, started)


@scratch_scope()
def refresh_prices(
    store: Store,
    portal_pages: DataFrame,
    place_payloads: DataFrame,
    sale_files: DataFrame,
    default_year: int = DEFAULT_YEAR,
    departments: Sequence[str] | None = None,
    skip_places: bool = False,
) -> int:
    """Run the half-yearly refresh: load places, then the files listed for the catalogue's target year.

    Returns the target year. A price is loaded only if its commune already exists or can be registered.
    """
    started = time.monotonic()
    warn_uncovered_departments(departments)
    latest_year = F.max_by("annee", F.struct("fetched_at", "page_id"))
    year = (
        target_year(portal_pages, default_year)
        .agg(F.coalesce(latest_year, F.lit(default_year)))
        .first()[0]
    )
    if not skip_places:
        load_places(store, place_payloads, departments)

    listed_codes = (
        listing_codes(portal_pages)
        .filter(F.col("annee") == year)
        .select("departement", "code")
        .distinct()
    )
    fetched_files = select_files(sale_files, [year], departments)
    listed_files = fetched_files.join(
        broadcast_if_small(listed_codes), listed_codes.columns, "left_semi"
    )
    batch = register_communes_and_compute_prices(store, listed_files)
    _merge_file_prices(store, "refresh_prices", batch, [year], started)
    return year


@scratch_scope()
def reload_departments(
    store: Store,
    lines: DataFrame,
    year: int = DEFAULT_YEAR,
    departments: Sequence[str] = DEFAULT_DEPARTMENTS,
) -> None:
    """Recompute one year's prices for the given departments from the register, leaving other prices unchanged.

    Prices whose commune is missing and cannot be registered go to ``orphan_prices``, with a warning.
    """
    started = time.monotonic()
    warn_uncovered_departments(departments)
    selected = cleaning.select_departments(
        lines.filter(F.col("annee") == year), cleaning.line_department(), departments
    )
    batch = _load_communes_and_prices(store, selected)
    append_run_log(
        store,
        "reload_departments",
        _KIND,
        single_source_entry(batch, _format_source_label([year]), F.count("*")),
        started,
    )


@scratch_scope()
def backfill_prices(
    store: Store, lines: DataFrame, departments: Sequence[str] = COVERED_DEPARTMENTS
) -> None:
    """Recompute all years of prices for the communes of the given departments, and log each year.

    Lines are filtered by commune code prefix, so loads of different departments write disjoint communes and prices.
    They can run concurrently from any number of processes, with the same result as running sequentially.
    """
    started = time.monotonic()
    warn_uncovered_departments(departments)
    batch = _load_communes_and_prices(
        store,
        cleaning.select_departments(lines, cleaning.commune_department(), departments),
    )
    log_yearly_prices(store, "backfill_prices", batch, started)


def backfill_concurrently(
    store: Store, folder: str, shards: Sequence[Sequence[str]]
) -> None:
    """Run :func:`backfill_prices` on a folder's register concurrently, once per shard (a list of departments).

    Each load uses its own session and ``Store`` instance. A failed load does not stop the others, and all failures
    are raised together at the end.
    """

    def backfill_shard(departments: Sequence[str]) -> None:
        shard_store = Store(
            separate_session(store.spark), store.root, store.base, store.attempts
        )
        backfill_prices(
            shard_store, read_table(shard_store.spark, folder, MUTATIONS), departments
        )

    with ThreadPoolExecutor(max(len(shards), 1)) as pool:
        futures = [pool.submit(backfill_shard, departments) for departments in shards]
    if failures := [error for future in futures if (error := future.exception())]:
        raise ExceptionGroup(f"{len(failures)} of {len(shards)} loads failed", failures)


@scratch_scope()
def rebuild_prices(store: Store, lines: DataFrame, run_name: str = "") -> None:
    """Overwrite the price table with prices recomputed from the register's full history.

    All years are committed atomically, so an interrupted run needs no rollback. Without a ``run_name`` they are also
    computed in one pass. A named run instead checkpoints each completed year in ``rebuilt_prices``: a restart reads
    only the remaining years, and rerunning after completion is a no-op. This suits a register whose files each hold
    one year, such as the store's own.
    """
    started = time.monotonic()
    label = run_name and f"rebuild {run_name}"
    if not store.has_commit(PRICES, label):
        rebuilt = (
            _recompute_prices_by_year(store, lines, run_name)
            if run_name
            else _recompute_prices(lines)
        )
        store.replace(PRICES, rebuilt, label, unique_keys=True)
    written = _read_completed_years(store, run_name) if run_name else store.read(PRICES)
    append_run_log(
        store, "rebuild_prices", _KIND, _count_per_year(written), started, label
    )


def compact_prices(store: Store) -> DataFrame:
    """Deduplicate the price table to the latest row per key, and return those rows with their ``copies`` count."""
    attempt_results = []

    def deduplicate(prices: DataFrame) -> DataFrame:
        attempt_results.append(materialize(latest_prices(prices)))
        return attempt_results[-1]

    store.rewrite(PRICES, deduplicate, unique_keys=True)
    return attempt_results[-1]


def quarantine_orphans(store: Store) -> None:
    """Move prices without a commune to ``orphan_prices``, copying them first so an interruption loses no data."""

    def move_orphans(prices: DataFrame) -> DataFrame:
        matched, orphans = split_orphan_prices(prices, store.read(COMMUNES))
        insert_missing(store, ORPHAN_PRICES, orphans)
        return matched

    store.rewrite(PRICES, move_orphans)


def quarantine_sales(store: Store, lines: DataFrame) -> None:
    """Write register lines that are not valid sales to ``rejected_sales``, unmodified, with the rejection reason."""
    store.replace(
        REJECTED_SALES,
        cleaning.assess_lines(lines).filter(F.col("outcome") != cleaning.VALID),
    )


def register_communes_and_compute_prices(
    store: Store, sale_files: DataFrame
) -> DataFrame:
    """Parse the files once, register the communes they reference, and return their prices."""
    summary = materialize(summarise_files(sale_files))
    register_communes(store, summary, order=(*FILE_ORDER, "line_no"))
    return materialize(latest_file_prices(summary))


def merge_or_quarantine(store: Store, batch: DataFrame) -> None:
    """Upsert prices whose commune exists, and quarantine the rest in ``orphan_prices`` with a warning.

    A quarantined price is identified by a hash of its key and is released only after that key has been merged.
    A batch can therefore be retried after an interruption at any point without losing or duplicating prices.
    """
    matched = batch
    orphans = Counted.of(split_orphan_prices(batch, store.read(COMMUNES))[1])
    quarantine_existed = store.exists(ORPHAN_PRICES)
    if orphans.count:
        logger.warning(
            "%s prices belong to communes that could not be registered", orphans.count
        )
        upsert_orphans = partial(
            upsert, keys=ORPHAN_PRICES.key, overwrite=PRICES.columns
        )
        store.merge(ORPHAN_PRICES, to_price_rows(orphans.rows), upsert_orphans)
        matched = batch.join(orphans.as_lookup(), "code_insee", "left_anti")
    merge_prices(store, matched)
    if quarantine_existed:
        released = store.read(ORPHAN_PRICES).join(
            to_price_rows(matched), "id", "left_semi"
        )
        store.merge(
            ORPHAN_PRICES,
            released,
            lambda target, source: target.join(source, "id", "left_anti"),
        )


def log_yearly_prices(store: Store, job: str, batch: DataFrame, started: float) -> None:
    """Log the number of prices a job submitted per year, or a single zero count if the batch is empty."""
    counts = (
        single_source_entry(batch, _REGISTER, F.count("*"))
        if batch.isEmpty()
        else _count_per_year(batch)
    )
    append_run_log(store, job, _KIND, counts, started)


def warn_uncovered_departments(departments: Sequence[str] | None) -> None:
    """Log a warning for each requested department that the sales register does not cover."""
    for code in normalise_departments(departments or ()):
        if code not in COVERED_DEPARTMENTS:
            logger.warning("department %s is not covered by the sales register", code)


def _recompute_prices(lines: DataFrame) -> DataFrame:
    covered = cleaning.select_departments(lines, cleaning.line_department())
    return to_price_rows(yearly_prices(cleaning.clean_sales(covered)))


def _recompute_prices_by_year(
    store: Store, lines: DataFrame, run_name: str
) -> DataFrame:
    for (year,) in lines.select("annee").distinct().orderBy("annee").collect():
        label = f"{year} of {run_name}"
        if not store.has_commit(REBUILT_PRICES, label):
            with scratch_scope():
                prices = _recompute_prices(
                    lines.filter(F.col("annee").eqNullSafe(year))
                )
                store.append(
                    REBUILT_PRICES,
                    prices.withColumn("run_name", F.lit(run_name)),
                    label,
                )
    return _read_completed_years(store, run_name)


def _read_completed_years(store: Store, run_name: str) -> DataFrame:
    return store.read(REBUILT_PRICES).filter(F.col("run_name") == run_name)


def _load_communes_and_prices(store: Store, lines: DataFrame) -> DataFrame:
    """Register the communes referenced by the lines, then merge and return their prices."""
    register_communes(store, lines)
    batch = materialize(yearly_prices(cleaning.clean_sales(lines)))
    merge_or_quarantine(store, batch)
    return batch


def _merge_file_prices(
    store: Store,
    job: str,
    batch: DataFrame,
    years: Sequence[int] | None,
    started: float,
) -> None:
    merge_or_quarantine(store, batch)
    append_run_log(
        store,
        job,
        _KIND,
        single_source_entry(batch, _format_source_label(years), F.sum("copies")),
        started,
    )


def _count_per_year(prices: DataFrame) -> DataFrame:
    by_year = prices.groupBy(
        F.concat_ws(" ", F.lit(_REGISTER), "annee").alias("source")
    )
    return by_year.agg(F.count("*").alias("records"))


def _format_source_label(years: Sequence[int] | None) -> str:
    return " ".join([_REGISTER, *map(str, years or ())])
