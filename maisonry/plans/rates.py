"""Jobs that load and maintain the rate, yield and forecast tables."""

import logging
import time
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.market import TERMS
from maisonry.operators.constraints import cast_to_schema, constraint_violation
from maisonry.operators.merge import deduplicate_batch
from maisonry.operators.trend import HORIZON, MIN_MONTHS
from maisonry.plans.run_log import append_run_log, single_source_entry
from maisonry.plans.upserts import upsert_forecasts, upsert_rates, upsert_yields
from maisonry.rates.forecasts import (
    TREND_MODEL,
    WIDE_RATE,
    baseline_forecasts,
    forecast_market_rates,
)
from maisonry.schemas import FORECASTS, RATES, YIELDS, Table
from maisonry.session import materialize, scratch_scope
from maisonry.sources.bond_yields import (
    HISTORY_START,
    PAYLOAD_ORDER,
    YIELD_SOURCE,
    monthly_yields,
)
from maisonry.sources.rate_pages import (
    FALLBACK_RATES,
    QUOTE_ORDER,
    FallbackRate,
    incoming_rates,
)
from maisonry.store import Store

logger = logging.getLogger(__name__)

REJECTED_FORECASTS = Table(
    "rejected_forecasts",
    {
        **FORECASTS.columns,
        **dict.fromkeys(("taux_predit", "taux_lower", "taux_upper"), WIDE_RATE),
    },
)


@scratch_scope()
def load_yields(
    store: Store, yield_payloads: DataFrame, since: date = HISTORY_START
) -> None:
    """Upsert monthly bond yields from ``since`` onwards, taking each month from the latest download containing it."""
    started = time.monotonic()
    batch = materialize(
        deduplicate_batch(
            monthly_yields(yield_payloads, since), YIELDS.key, PAYLOAD_ORDER
        )
    )
    store.merge(YIELDS, batch, upsert_yields)
    log_yield_load(store, "load_yields", batch, started)


@scratch_scope()
def load_rates(
    store: Store,
    rate_pages: DataFrame,
    fallback: Sequence[FallbackRate] = FALLBACK_RATES,
) -> None:
    """Upsert rates from fetched pages, keeping each month's latest quote, and log each source used."""
    started = time.monotonic()
    batch = materialize(
        deduplicate_batch(incoming_rates(rate_pages, fallback), RATES.key, QUOTE_ORDER)
    )
    store.merge(RATES, batch, upsert_rates)
    log_rate_load(store, "load_rates", batch, started)


def log_yield_load(
    store: Store, job: str, batch: DataFrame, started: float, label: str = ""
) -> None:
    """Log a yield load, summing ``copies`` to count the records submitted before deduplication."""
    append_run_log(
        store,
        job,
        "oat",
        single_source_entry(batch, YIELD_SOURCE, F.sum("copies")),
        started,
        label,
    )


def log_rate_load(
    store: Store, job: str, batch: DataFrame, started: float, label: str = ""
) -> None:
    """Log a rate load with a record count per source."""
    if batch.isEmpty():
        counts = single_source_entry(batch, "none", F.count("*"))
    else:
        counts = batch.groupBy("source").agg(F.sum("copies").alias("records"))
    append_run_log(store, job, "taux", counts, started, label)


def forecast_rates(
    store: Store,
    run_date: date | None = None,
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
    label: str = "",
    calibrated: bool = False,
    memory: int | None = None,
) -> DataFrame:
    """Forecast each term's market rate from the stored rates and yields, then upsert and return the forecasts.

    If ``calibrated``, prediction intervals are derived from past forecast errors instead of from the model.
    Setting ``memory`` does the same using only the errors in a lookback window of that many months.
    If a term violates the table's constraints, its forecasts go to ``rejected_forecasts`` unmodified, with a warning.
    """
    started = time.monotonic()
    horizon = clamp_horizon(horizon)
    run_date = run_date or date.today()
    forecasts = forecast_market_rates(
        store.read(RATES), store.read(YIELDS), terms, horizon, calibrated, memory
    )
    forecasts = forecasts.withColumn("run_date", F.lit(run_date))
    violations = dict(
        forecasts.groupBy("duree_ans")
        .agg(F.count(constraint_violation(forecasts, FORECASTS)))
        .collect()
    )
    for term in sorted(set(terms) - violations.keys()):
        logger.warning(
            "no forecast for %s-year loans: fewer than %s months of rates",
            term,
            MIN_MONTHS,
        )
    if rejected_terms := sorted(term for term, count in violations.items() if count):
        logger.warning(
            "the forecasts for terms %s are out of range, and were set aside",
            rejected_terms,
        )
        store.replace(
            REJECTED_FORECASTS,
            forecasts.filter(F.col("duree_ans").isin(rejected_terms)),
        )

    batch = cast_to_schema(
        forecasts.filter(~F.col("duree_ans").isin(rejected_terms)), FORECASTS
    )
    store.merge(FORECASTS, batch, partial(upsert_forecasts, run_date=run_date))
    counts = single_source_entry(batch, TREND_MODEL, F.count("*"))
    append_run_log(store, "forecast_rates", "prediction", counts, started, label)
    return batch


def upsert_baseline_forecasts(
    store: Store,
    run_date: date | None = None,
    terms: Sequence[int] = TERMS,
    horizon: int = HORIZON,
) -> None:
    """Upsert the no-change baseline forecast alongside the other models' forecasts."""
    batch = baseline_forecasts(store.read(RATES), terms, clamp_horizon(horizon))
    store.merge(
        FORECASTS, batch, partial(upsert_forecasts, run_date=run_date or date.today())
    )


def refresh_rates(
    store: Store,
    rate_pages: DataFrame,
    yield_payloads: DataFrame,
    run_date: date | None = None,
    horizon: int = HORIZON,
) -> None:
    """Run the monthly refresh: load rates and yields, then forecast every term only if both loads succeed."""
    horizon = clamp_horizon(horizon)
    load_rates(store, rate_pages)
    load_yields(store, yield_payloads)
    forecast_rates(store, run_date, horizon=horizon)


def clamp_horizon(horizon: int) -> int:
    """Cap the horizon at the maximum the model supports, logging a warning if it is exceeded."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1 month, got {horizon}")
    if horizon > HORIZON:
        logger.warning(
            "a trend says little about rates %s months ahead; forecasting %s",
            horizon,
            HORIZON,
        )
    return min(horizon, HORIZON)
