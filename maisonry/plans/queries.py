"""Trial runs of the jobs. Each works on a scratch store that starts from a folder's tables and leaves them be."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry import views
from maisonry.audits.tables import sale_outcomes
from maisonry.market import COVERED_DEPARTMENTS
from maisonry.operators.frames import null_safe_join, spread, union_all
from maisonry.plans import bootstrap, compaction, migration, places, prices, rates
from maisonry.plans.run_log import (
    append_monthly_batches,
    monthly_batches,
    run_month,
    totals_by_type,
)
from maisonry.rates.forecasts import history_and_forecasts
from maisonry.reporting import cast_to_report_types, read_with_keys_first
from maisonry.schemas import (
    COMMUNES,
    FORECASTS,
    MUTATION_FILES,
    MUTATIONS,
    PLACE_PAYLOADS,
    PORTAL_PAGES,
    PRICES,
    RATE_PAGES,
    RATES,
    RUN_LOG,
    STORED_TABLES,
    YIELD_PAYLOADS,
    YIELDS,
    Table,
)
from maisonry.sources.tables import read_table, read_tables
from maisonry.store import Store

# Trial runs date their forecasts alike, so that they can be compared.
RUN_DATE = date(2026, 1, 1)
# The first and last department of each of the loads that share a backfill. Corsica sorts between 29 and 30.
BACKFILL_SHARES = (("01", "19"), ("21", "56"), ("58", "74"), ("75", "974"))


def init_store(spark: SparkSession, folder: str) -> DataFrame:
    """Seed an empty store twice, and count what each run added: the second adds nothing."""
    store, counts = Store.scratch(spark), []
    before = {table.name: store.read(table) for table in STORED_TABLES}
    for run_no in (1, 2):
        bootstrap.seed_tables(store, bootstrap.read_seeds(spark, folder))
        after = {table.name: store.read(table) for table in STORED_TABLES}
        counts += [
            rows.agg(
                F.lit(run_no).alias("run_no"),
                F.lit(name).alias("table_name"),
                (F.count("*") - before[name].agg(F.count("*")).scalar()).alias(
                    "rows_added"
                ),
                F.count("*").alias("rows_stored"),
            )
            for name, rows in after.items()
        ]
        before = after
    return union_all(counts)


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fill an empty store end to end, and sum up its run log."""
    store = Store.scratch(spark)
    landed = _read_landed_tables(
        spark, folder, PLACE_PAYLOADS, MUTATION_FILES, YIELD_PAYLOADS, RATE_PAGES
    )
    bootstrap.first_load(
        store, bootstrap.read_seeds(spark, folder), *landed, run_date=RUN_DATE
    )
    return totals_by_type(store.read(RUN_LOG))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables and views, and report the size of each as SQL sees it."""
    return union_all(
        spark.table(name).agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("n_rows"),
            F.lit(len(spark.table(name).columns)).alias("n_columns"),
        )
        for name, kind in views.register_views(
            Store.scratch(spark, base=folder)
        ).items()
    )


def import_store(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of the six stored tables, on importing them into an empty store."""
    given = {table.name: read_table(spark, folder, table) for table in STORED_TABLES}
    return migration.import_store(Store.scratch(spark), given)


def watch_views(spark: SparkSession, folder: str) -> DataFrame:
    """How three loads change each view, as seen by a reader that was opened before them and is told nothing."""
    reader = Store.scratch(spark, base=folder)
    names = [
        name for name, kind in views.register_views(reader).items() if kind == "view"
    ]

    def look() -> dict[str, DataFrame]:
        return {
            name: spark.sql(f"SELECT * FROM {name}").drop("derniere_maj")
            for name in names
        }

    loads = {
        prices.load_prices: MUTATION_FILES,
        rates.load_yields: YIELD_PAYLOADS,
        rates.load_rates: RATE_PAGES,
    }
    before, after = look(), {}
    for load, landed in loads.items():
        load(
            Store(spark, reader.root, reader.base),
            *_read_landed_tables(spark, folder, landed),
        )
        after[load.__name__] = look()
    changes = {
        name: views.diff_view_snapshots(
            before[name], {job: after[job][name] for job in after}
        )
        for name in names
    }
    named = union_all(
        rows.withColumn("view_name", F.lit(name)) for name, rows in changes.items()
    )
    return named.select("job", "view_name", "n_rows", "n_added", "n_removed")


def concurrent_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The price table, with commune names, after four loads of different departments have backfilled it at once."""
    store = Store.scratch(spark, base=folder)
    shares = [
        [code for code in COVERED_DEPARTMENTS if first <= code <= last]
        for first, last in BACKFILL_SHARES
    ]
    prices.backfill_concurrently(store, folder, shares)
    return _read_price_report(store).join(
        store.read(COMMUNES).select("code_insee", "nom"), "code_insee", "left"
    )


def compact_store(
    spark: SparkSession, folder: str, before: date = date(2025, 7, 1)
) -> DataFrame:
    """Deliver the run log's months ``before`` a day, then all to the reopened store, and compact after each pass.

    Each delivery is reported with its ``outcome``, and with what the store holds of that month after the pass.
    """
    root = Store.scratch(spark).root
    batches = monthly_batches(read_table(spark, folder, RUN_LOG))
    early = {month: rows for month, rows in batches.items() if month and month < before}
    reports = []
    for pass_no, due in enumerate((early, batches), 1):
        store = Store(spark, root)
        appended = append_monthly_batches(store, due)
        compaction.compact_store(store)
        outcomes = spark.createDataFrame(
            [
                (pass_no, month, "appended" if appended[month] else "skipped")
                for month in due
            ],
            "pass_no int, mois date, outcome string",
        )
        held = store.read(RUN_LOG).groupBy(run_month().alias("mois"))
        counts = held.agg(
            F.count("*").alias("n_runs"),
            F.sum(F.zeroifnull("records")).alias("total_records"),
        )
        reports.append(null_safe_join(outcomes, counts, ["mois"], "left"))
    return union_all(reports)


def load_places(spark: SparkSession, folder: str) -> DataFrame:
    """The communes after loading the gazetteer's answers."""
    store = Store.scratch(spark, base=folder)
    places.load_places(store, *_read_landed_tables(spark, folder, PLACE_PAYLOADS))
    return store.read(COMMUNES).drop("revenu_median_annuel", "revenu_annee_ref")


def validate_places(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every gazetteer entry."""
    judged = places.validate_places(
        Store.scratch(spark), *_read_landed_tables(spark, folder, PLACE_PAYLOADS)
    )
    return judged.select(
        "payload_id", "entry_no", F.col("code_insee").alias("code"), "verdict"
    )


def register_communes(spark: SparkSession, folder: str) -> DataFrame:
    """The communes after adding those that only the register knows."""
    store = Store.scratch(spark, base=folder)
    known = store.read(COMMUNES).select("code_insee", F.lit(True).alias("was_known"))
    places.register_communes(store, read_table(spark, folder, MUTATIONS))
    communes = store.read(COMMUNES).join(known, "code_insee", "left")
    return communes.select(
        "code_insee", "nom", "departement", F.isnull("was_known").alias("is_new")
    )


def delete_communes(spark: SparkSession, folder: str) -> DataFrame:
    """The prices left after deleting the communes of departments that the register does not cover."""
    store = Store.scratch(spark, base=folder)
    places.delete_communes(store)
    remaining = store.read(PRICES).join(store.read(COMMUNES), "code_insee", "left")
    return remaining.select("id", *PRICES.key, "prix_m2_median", "departement")


def load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after loading every fetched sale file."""
    store = Store.scratch(spark, base=folder)
    prices.load_prices(store, *_read_landed_tables(spark, folder, MUTATION_FILES))
    return _read_price_report(store)


def reload_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after reloading the default year and departments from the register."""
    store = Store.scratch(spark, base=folder)
    prices.reload_departments(store, read_table(spark, folder, MUTATIONS))
    return _read_price_report(store)


def rebuild_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table built afresh from the whole register."""
    store = Store.scratch(spark)
    prices.rebuild_prices(store, read_table(spark, folder, MUTATIONS))
    return _read_price_report(store)


def refresh_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The latest prices after the half-yearly refresh."""
    store = Store.scratch(spark, base=folder)
    prices.refresh_prices(
        store,
        *_read_landed_tables(
            spark, folder, PORTAL_PAGES, PLACE_PAYLOADS, MUTATION_FILES
        ),
    )
    return cast_to_report_types(
        views.latest_prices(store.read(PRICES), store.read(COMMUNES))
    )


def compact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price rows that survive compaction."""
    return prices.compact_prices(Store.scratch(spark, base=folder))


def orphan_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The prices set aside for lack of a commune."""
    store = Store.scratch(spark, base=folder)
    prices.quarantine_orphans(store)
    return store.read(prices.ORPHAN_PRICES).select("id", *PRICES.key, "nb_transactions")


def sale_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside the register's rejected lines, and count all lines by outcome."""
    lines = read_table(spark, folder, MUTATIONS)
    prices.quarantine_sales(Store.scratch(spark), lines)
    return sale_outcomes(lines)


def load_yields(spark: SparkSession, folder: str) -> DataFrame:
    """The bond yields after loading every download."""
    store = Store.scratch(spark, base=folder)
    rates.load_yields(store, *_read_landed_tables(spark, folder, YIELD_PAYLOADS))
    return store.read(YIELDS)


def load_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The mortgage rates after loading every page."""
    store = Store.scratch(spark, base=folder)
    rates.load_rates(store, *_read_landed_tables(spark, folder, RATE_PAGES))
    return read_with_keys_first(store, RATES)


def forecast_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The market forecasts that a run stores."""
    return rates.forecast_rates(Store.scratch(spark, base=folder), RUN_DATE)


def upsert_baseline_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast table after adding the no-change forecast."""
    store = Store.scratch(spark, base=folder)
    rates.upsert_baseline_forecasts(store, RUN_DATE)
    return read_with_keys_first(store, FORECASTS)


def refresh_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and forecasts after the monthly refresh."""
    store = Store.scratch(spark, base=folder)
    rates.refresh_rates(
        store, *_read_landed_tables(spark, folder, RATE_PAGES, YIELD_PAYLOADS), RUN_DATE
    )
    return history_and_forecasts(
        store.read(RATES), store.read(FORECASTS), store.read(YIELDS)
    )


def _read_landed_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> list[DataFrame]:
    return [spread(rows) for rows in read_tables(spark, folder, *tables)]


def _read_price_report(store: Store) -> DataFrame:
    return cast_to_report_types(store.read(PRICES).drop("id", "loaded_at"))
