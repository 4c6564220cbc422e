"""Insert, upsert and delete logic for each stored table. A batch has one row per key."""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.operators.constraints import cast_to_schema
from maisonry.operators.frames import null_safe_join
from maisonry.operators.merge import missing_rows, deduplicate_batch, upsert
from maisonry.places.identity import OPTIONAL_DETAILS
from maisonry.prices.stored import latest_prices
from maisonry.schemas import COMMUNES, FORECASTS, PRICES, RATES, YIELDS, Table
from maisonry.sources.bond_yields import YIELD_SOURCE
from maisonry.store import Store

_UPDATE_COLUMNS = ("prix_m2_moyen", "prix_m2_median", "nb_transactions", "loaded_at")


def insert_missing(store: Store, table: Table, batch: DataFrame) -> None:
    """Append rows whose key is not in the table. Existing rows are never updated or rewritten.

    The batch is deduplicated by key, keeping the first row when sorted by the table's columns.
    """
    batch = deduplicate_batch(
        cast_to_schema(batch, table), table.key, list(table.columns), keep="first"
    )
    store.append(table, lambda existing: missing_rows(existing, batch, table.key))


def merge_prices(store: Store, batch: DataFrame) -> None:
    """Upsert prices into the affected years. A table that may have duplicate keys is fully deduplicated once."""
    store.merge(PRICES, batch, _upsert_compact_prices, deduplicate=_deduplicate_prices)


def delete_prices(store: Store, table: Table, batch: DataFrame) -> None:
    """Delete the keys in ``batch`` from a price table, rewriting only the affected years."""
    store.merge(
        table,
        batch,
        lambda existing, deletes: null_safe_join(
            existing, deletes, PRICES.key, "left_anti"
        ),
        deduplicate=_deduplicate_prices,
    )


def upsert_places(communes: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert communes, updating the name and non-null optional details but not department, region or income."""
    batch = cast_to_schema(batch, COMMUNES)
    return upsert(
        communes,
        batch,
        COMMUNES.key,
        overwrite=("nom", "updated_at"),
        patch=OPTIONAL_DETAILS,
    )


def upsert_prices(
    prices: DataFrame,
    batch: DataFrame,
    now: datetime | None = None,
    null_keys: Literal["equal", "distinct"] = "equal",
) -> DataFrame:
    """Deduplicate stored prices to the latest row per key, then upsert the batch and set ``loaded_at``.

    With ``null_keys="distinct"``, annual keys (null ``trimestre``) never match, as under a SQL unique
    constraint, so every load appends its annual rows to the existing ones.
    """
    batch = to_price_rows(batch, now)
    if null_keys == "equal":
        return upsert(_deduplicate_prices(prices), batch, PRICES.key, _UPDATE_COLUMNS)
    if null_keys != "distinct":
        raise ValueError(f"null_keys must be 'equal' or 'distinct', got {null_keys!r}")
    is_annual = F.isnull("trimestre")
    annual_inserts = batch.filter(is_annual).withColumn(
        "id", F.shiftrightunsigned(F.xxhash64("id", "loaded_at"), 1)
    )
    return (
        upsert_prices(prices.filter(~is_annual), batch.filter(~is_annual), now)
        .union(prices.filter(is_annual))
        .union(annual_inserts)
    )


def to_price_rows(batch: DataFrame, now: datetime | None = None) -> DataFrame:
    """Convert a batch to the price table schema. The id is a hash of the key, so it is stable across retries."""
    rows = cast_to_schema(
        batch.withColumn("loaded_at", F.lit(now) if now else F.current_timestamp()),
        PRICES,
    )
    return rows.withColumn("id", F.shiftrightunsigned(F.xxhash64(*PRICES.key), 1))


def upsert_rates(rates: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert rates, overwriting all four even with nulls so that a row never mixes values from several pages."""
    batch = cast_to_schema(batch.withColumnRenamed("fetched_at", "scraped_at"), RATES)
    return upsert(rates, batch, RATES.key, overwrite=RATES.columns)


def upsert_yields(yields: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert yields, overwriting value and source so that published figures replace provisional ones."""
    batch = batch.withColumnRenamed("fetched_at", "updated_at").withColumn(
        "source", F.lit(YIELD_SOURCE)
    )
    return upsert(
        yields, cast_to_schema(batch, YIELDS), YIELDS.key, overwrite=YIELDS.columns
    )


def upsert_forecasts(
    forecasts: DataFrame, batch: DataFrame, run_date: date
) -> DataFrame:
    """Upsert point estimates, bounds and run date. Months and models not in the batch are kept for later scoring."""
    batch = cast_to_schema(batch.withColumn("run_date", F.lit(run_date)), FORECASTS)
    return upsert(forecasts, batch, FORECASTS.key, overwrite=FORECASTS.columns)


def _deduplicate_prices(prices: DataFrame) -> DataFrame:
    return cast_to_schema(latest_prices(prices), PRICES)


def _upsert_compact_prices(prices: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(prices, to_price_rows(batch), PRICES.key, _UPDATE_COLUMNS)
