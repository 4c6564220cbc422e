"""Streaming aggregates and alerts, written to the store as register lines and rates arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.dates import utc_date
from maisonry.operators.frames import broadcast_if_small, top_k, union_all
from maisonry.operators.merge import deduplicate_batch, upsert
from maisonry.prices.cleaning import clean_sales, line_department
from maisonry.prices.statistics import filter_dated_sales
from maisonry.prices.stored import current_prices
from maisonry.rates.series import PUBLISHER_KEYS
from maisonry.schemas import MONEY, MUTATIONS, PRICES, RATE, Table
from maisonry.store import Store
from maisonry.streaming.runner import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    run_available_batches,
)

MONTHLY_SALES = Table(
    "monthly_sales",
    {
        "departement": "string",
        "type_bien": "string",
        "mois": "date",
        "nb_transactions": "bigint",
        "prix_m2_moyen": "double",
        "n_late": "bigint",
        "last_received_at": "timestamp",
    },
    key=("departement", "type_bien", "mois"),
)

DUPLICATE_LINES = Table(
    "repeated_lines",
    {
        "fingerprint": "binary",
        "first_line_id": "bigint",
        "id_mutation": "string",
        "copies": "bigint",
        "first_received_at": "timestamp",
        "last_received_at": "timestamp",
    },
    key=("fingerprint",),
)

PRICE_ALERTS = Table(
    "price_alerts",
    {
        "line_id": "bigint",
        "code_insee": "string",
        "type_bien": "string",
        "prix_m2": "double",
        "benchmark_annee": "smallint",
        "benchmark_median": MONEY,
        "ratio": "double",
    },
    key=("line_id",),
)

LATEST_RATES = Table(
    "rate_board",
    {
        "source": "string",
        "duree_ans": "smallint",
        "date_obs": "date",
        "taux_moyen": RATE,
        "previous_date": "date",
        "previous_taux": RATE,
        "rate_change": "decimal(6,3)",
        "n_obs": "bigint",
    },
    key=PUBLISHER_KEYS,
)


def stream_monthly_sales(
    store: Store, lines: DataFrame, late_after_days: int = 90
) -> None:
    """Maintain ``monthly_sales``: volume and mean price per department, type and month, including late data."""
    is_late = F.datediff(utc_date("received_at"), "date_mutation") > late_after_days
    monthly_stats = (
        filter_dated_sales(clean_sales(lines))
        .groupBy(line_department().alias("departement"), "type_bien", "mois")
        .agg(
            F.count("*").alias("nb_transactions"),
            F.avg("prix_m2").alias("prix_m2_moyen"),
            F.count_if(is_late).alias("n_late"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.merge(
            MONTHLY_SALES,
            batch_df,
            partial(upsert, keys=MONTHLY_SALES.key, overwrite=MONTHLY_SALES.columns),
        )

    run_available_batches(
        store, MONTHLY_SALES.name, monthly_stats, process_batch, SMALL_STATE_CONF
    )


def stream_repeated_lines(store: Store, lines: DataFrame) -> None:
    """Maintain ``repeated_lines``: groups of duplicate lines that differ only in their ID and arrival time.

    A duplicate can arrive at any time, so the state retains a hash of every line. Each micro-batch appends only
    the groups that grew; use :func:`read_duplicate_lines` to read the latest version of each group.
    """
    content = F.struct(
        *(name for name in MUTATIONS.columns if name not in ("line_id", "received_at"))
    )
    # Add zero to normalize -0.0 to 0.0: they compare equal but serialize differently.
    lines = lines.withColumns(
        {name: F.col(name) + 0.0 for name in ("longitude", "latitude")}
    )
    groups = lines.groupBy(
        F.unhex(F.sha2(F.to_json(content), 256)).alias("fingerprint"), "id_mutation"
    ).agg(
        F.min("line_id").alias("first_line_id"),
        F.count("*").alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.append(DUPLICATE_LINES, batch_df.filter(F.col("copies") > 1))

    run_available_batches(
        store, DUPLICATE_LINES.name, groups, process_batch, LARGE_STATE_CONF
    )


def read_duplicate_lines(store: Store) -> DataFrame:
    """Return one row per duplicate group found so far. Groups only grow, so the highest count is the latest."""
    group_versions = store.read(DUPLICATE_LINES).withColumnRenamed("copies", "size")
    return deduplicate_batch(group_versions, DUPLICATE_LINES.key, ["size"]).select(
        "first_line_id",
        "id_mutation",
        F.col("size").alias("copies"),
        "first_received_at",
        "last_received_at",
    )


def stream_price_alerts(
    store: Store, lines: DataFrame, low: float = 0.5, high: float = 2.0
) -> None:
    """Append outlier sales to ``price_alerts``, based on the commune's latest stored median from an earlier year."""
    year_window = Window.partitionBy("code_insee", "type_bien").orderBy("annee")
    benchmarks = current_prices(store.read(PRICES)).select(
        "code_insee",
        "type_bien",
        F.col("annee").alias("benchmark_annee"),
        F.col("prix_m2_median").alias("benchmark_median"),
        F.lead("annee").over(year_window).alias("serves_until"),
    )
    year = F.col("annee")
    ratio = F.col("prix_m2") / F.col("benchmark_median")
    alerts = (
        clean_sales(lines)
        .join(broadcast_if_small(benchmarks), ["code_insee", "type_bien"])
        .filter(
            (F.col("benchmark_annee") < year)
            & (year <= F.coalesce("serves_until", year))
        )
        .filter((ratio < low) | (ratio > high))
        .withColumn("ratio", ratio)
        .select(*PRICE_ALERTS.columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(PRICE_ALERTS, batch_df, label=str(batch_id))

    run_available_batches(store, PRICE_ALERTS.name, alerts, process_batch)


def stream_rate_moves(store: Store, rates: DataFrame) -> None:
    """Maintain ``rate_board``: the latest rate and rate change of each series, by observation date.

    The table doubles as the streaming state: later micro-batches need only its last two observations per series.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(LATEST_RATES, batch_df, _update_latest_rates, label=str(batch_id))

    run_available_batches(
        store,
        LATEST_RATES.name,
        rates.select(*PUBLISHER_KEYS, "date_obs", "taux_moyen"),
        process_batch,
    )


def _update_latest_rates(board: DataFrame, arrivals: DataFrame) -> DataFrame:
    columns = (*PUBLISHER_KEYS, "date_obs", "taux_moyen", "n_obs")
    previous_rates = board.dropna(subset="previous_date").select(
        *PUBLISHER_KEYS, "previous_date", "previous_taux", F.lit(0)
    )
    observations = union_all(
        [
            board.select(*columns),
            previous_rates.toDF(*columns),
            arrivals.withColumn("n_obs", F.lit(1)),
        ]
    )

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(col_name)))

    latest_two = top_k(
        observations.drop("n_obs"), PUBLISHER_KEYS, [F.desc("date_obs")], 2
    )
    totals = observations.groupBy(*PUBLISHER_KEYS).agg(F.sum("n_obs").alias("n_obs"))
    by_series = union_all([latest_two, totals]).groupBy(*PUBLISHER_KEYS)
    return by_series.agg(
        value_at_rank(1, "date_obs").alias("date_obs"),
        value_at_rank(1, "taux_moyen").alias("taux_moyen"),
        value_at_rank(2, "date_obs").alias("previous_date"),
        value_at_rank(2, "taux_moyen").alias("previous_taux"),
        F.max("n_obs").alias("n_obs"),
    ).withColumn("rate_change", F.col("taux_moyen") - F.col("previous_taux"))
