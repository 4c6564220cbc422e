"""Jobs that initialise a store and export its tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from maisonry.market import DEFAULT_YEAR
from maisonry.plans.places import load_places
from maisonry.plans.prices import load_prices
from maisonry.plans.rates import forecast_rates, load_rates, load_yields
from maisonry.plans.upserts import insert_missing
from maisonry.schemas import COMMUNES, RATES, STORED_TABLES, YIELDS
from maisonry.sources.tables import read_table, table_path
from maisonry.store import Store
from maisonry.views import list_published_tables


def read_seeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the communes, rates and yields seed data from ``folder``, keyed by table name."""
    return {
        table.name: read_table(spark, folder, table)
        for table in (COMMUNES, RATES, YIELDS)
    }


def seed_tables(store: Store, seeds: Mapping[str, DataFrame]) -> None:
    """Create any missing stored tables and insert the seed rows whose key does not exist yet.

    ``seeds`` maps table names to DataFrames.
    """
    unknown_tables = set(seeds) - {table.name for table in STORED_TABLES}
    if unknown_tables:
        raise ValueError(f"seeds for unknown tables: {sorted(unknown_tables)}")
    for table in STORED_TABLES:
        if table.name in seeds:
            insert_missing(store, table, seeds[table.name])
        elif not store.exists(table):
            store.rewrite(table, lambda df: df)


def first_load(
    store: Store,
    seeds: Mapping[str, DataFrame],
    place_payloads: DataFrame,
    sale_files: DataFrame,
    yield_payloads: DataFrame,
    rate_pages: DataFrame,
    year: int = DEFAULT_YEAR,
    run_date: date | None = None,
) -> None:
    """Run the initial load of an empty store: seeds, places, one year of prices, yields, rates and forecasts.

    Each stage is logged after its table is written. A failed stage is not logged and aborts the job.
    """
    seed_tables(store, seeds)
    load_places(store, place_payloads)
    load_prices(store, sale_files, years=[year])
    load_yields(store, yield_payloads)
    load_rates(store, rate_pages)
    forecast_rates(store, run_date)


def export_tables(store: Store, output: str) -> None:
    """Export the stored tables, and the register if present, to ``output`` as plain Parquet for other engines.

    The job fails rather than overwrite a table that already exists in the output folder.
    """
    for table in list_published_tables(store):
        store.read(table).write.parquet(table_path(output, table))
