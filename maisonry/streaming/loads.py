"""Incremental loads that process payloads as they arrive.

Downloads can arrive out of order, and the target tables do not record which download wrote a row. Each load
therefore maintains a ledger of the latest download per key, and merges only the batch rows that are the latest
for their key. The result matches the batch load for any arrival order, except that a new commune takes its name
from the first file to arrive.
"""

import hashlib
import time
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.constraints import cast_to_schema
from maisonry.operators.frames import spread
from maisonry.operators.merge import deduplicate_batch
from maisonry.operators.trend import HORIZON
from maisonry.plans.prices import (
    ORPHAN_PRICES,
    merge_or_quarantine,
    register_communes_and_compute_prices,
)
from maisonry.plans.rates import (
    forecast_rates,
    log_rate_load,
    log_yield_load,
    clamp_horizon,
)
from maisonry.plans.upserts import upsert_rates, upsert_yields
from maisonry.prices.files import FILE_ORDER, select_files
from maisonry.prices.statistics import COMMUNE_YEAR
from maisonry.prices.stored import split_orphan_prices
from maisonry.schemas import COMMUNES, PRICES, RATES, RUN_LOG, YIELDS, Table
from maisonry.session import materialize
from maisonry.sources.bond_yields import HISTORY_START, PAYLOAD_ORDER, monthly_yields
from maisonry.sources.rate_pages import (
    FALLBACK_RATES,
    QUOTE_ORDER,
    FallbackRate,
    incoming_rates,
)
from maisonry.store import Store
from maisonry.streaming.runner import run_available_batches


def _build_ledger_table(
    table: Table, key: tuple[str, ...], value_cols: Sequence[str], **lineage_cols: str
) -> Table:
    columns = {name: table.columns[name] for name in (*key, *value_cols)}
    columns |= {"fetched_at": "timestamp", **lineage_cols, "batch_no": "bigint"}
    return Table(f"{table.name}_ledger", columns, key, part=table.part)


RATE_LEDGER = _build_ledger_table(
    RATES,
    RATES.key,
    FallbackRate._fields,
    page_id="bigint",
    table_no="int",
    row_no="int",
)
YIELD_LEDGER = _build_ledger_table(YIELDS, YIELDS.key, ["valeur"], payload_id="bigint")
PRICE_LEDGER = _build_ledger_table(
    PRICES,
    COMMUNE_YEAR,
    ["prix_m2_moyen", "prix_m2_median", "nb_transactions"],
    file_id="bigint",
)


def stream_rates(
    store: Store,
    rate_pages: DataFrame,
    fallback: Sequence[FallbackRate] = FALLBACK_RATES,
) -> None:
    """Upsert the rates from new pages into the rates table, logging each micro-batch once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        rates = materialize(
            deduplicate_batch(
                incoming_rates(spread(batch_df), fallback), RATES.key, QUOTE_ORDER
            )
        )
        store.merge(
            RATES,
            _upsert_ledger(store, RATE_LEDGER, rates, QUOTE_ORDER, batch_id),
            upsert_rates,
        )
        log_rate_load(store, "stream_rates", rates, start_time, f"rates{batch_id}")

    run_available_batches(store, "rates", rate_pages, process_batch)


def stream_yields(
    store: Store, yield_payloads: DataFrame, since: date = HISTORY_START
) -> None:
    """Upsert the monthly yields from new downloads into the yields table, logging each micro-batch once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        yields = materialize(
            deduplicate_batch(
                monthly_yields(spread(batch_df), since), YIELDS.key, PAYLOAD_ORDER
            )
        )
        store.merge(
            YIELDS,
            _upsert_ledger(store, YIELD_LEDGER, yields, PAYLOAD_ORDER, batch_id),
            upsert_yields,
        )
        log_yield_load(store, "stream_yields", yields, start_time, f"yields{batch_id}")

    run_available_batches(store, "yields", yield_payloads, process_batch)


def stream_price_files(store: Store, sale_files: DataFrame) -> None:
    """Merge the prices from new sale files into the prices table, registering their communes.

    A price whose commune cannot be registered is quarantined in ``orphan_prices``. Its file is not read again, so
    the price is backfilled from the ledger by the first micro-batch that runs once the commune exists.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices = register_communes_and_compute_prices(
            store, select_files(spread(batch_df))
        )
        updates = _upsert_ledger(store, PRICE_LEDGER, prices, FILE_ORDER, batch_id)
        if store.exists(ORPHAN_PRICES):
            resolved_orphans, _ = split_orphan_prices(
                store.read(ORPHAN_PRICES), store.read(COMMUNES)
            )
            prior_entries = store.read(PRICE_LEDGER).filter(
                F.col("batch_no") != batch_id
            )
            updates = materialize(
                updates.union(
                    prior_entries.join(
                        resolved_orphans, list(COMMUNE_YEAR), "left_semi"
                    )
                )
            )
        merge_or_quarantine(store, updates)

    run_available_batches(store, "price_files", sale_files, process_batch)


def refresh_incremental(
    store: Store,
    rate_pages: DataFrame,
    yield_payloads: DataFrame,
    run_date: date | None = None,
    horizon: int = HORIZON,
) -> None:
    """Run the monthly refresh, reading only the pages and downloads that arrived since the previous run.

    The forecast is skipped if one was logged for the same rates, yields, date and horizon, so a run with no new
    input writes nothing, while a restart after an interruption still produces a forecast.
    """
    horizon = clamp_horizon(horizon)
    run_date = run_date or date.today()
    stream_rates(store, rate_pages)
    stream_yields(store, yield_payloads)
    idempotency_key = (
        f"{store.version(RATES)} {store.version(YIELDS)} {run_date} {horizon}"
    )
    label = f"forecast{hashlib.sha256(idempotency_key.encode()).hexdigest()[:16]}"
    if not store.has_commit(RUN_LOG, label):
        forecast_rates(store, run_date, horizon=horizon, label=label)


def _upsert_ledger(
    store: Store, ledger: Table, df: DataFrame, order_by: Sequence[str], batch_id: int
) -> DataFrame:
    """Upsert a micro-batch into the ledger and return its rows that are now the latest for their key."""

    def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return deduplicate_batch(
            existing.unionByName(updates), ledger.key, [*order_by, "batch_no"]
        )

    partitions = store.merge(
        ledger,
        cast_to_schema(df.withColumn("batch_no", F.lit(batch_id)), ledger),
        keep_latest,
    )
    return store.read(ledger, partitions).filter(F.col("batch_no") == batch_id)
