"""The five SQL views used by dashboards.

The views reference the stored tables by name and are not materialized, so every query sees the loads committed by any
process. The functions below run the same SQL against DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.market import DEFAULT_YEAR
from maisonry.operators.frames import union_all
from maisonry.schemas import REGISTER, STORED_TABLES, Table
from maisonry.store import Store

MONITORED_YEARS = (DEFAULT_YEAR, DEFAULT_YEAR - 1)

_LATEST_PRICES_SQL = """
    WITH latest AS (
        SELECT code_insee, type_bien,
               max_by(struct(annee, prix_m2_median, prix_m2_moyen, nb_transactions),
                      struct(annee, loaded_at, id)) AS price
        FROM {prix_immobilier}
        WHERE trimestre IS NULL
        GROUP BY ALL
    )
    SELECT code_insee, nom, departement, region, population, latitude, longitude, type_bien, price.*
    FROM latest JOIN {communes} USING (code_insee)
    ORDER BY code_insee, type_bien
"""

_DEPARTMENT_PRICES_SQL = """
    WITH per_commune AS (
        SELECT code_insee, type_bien, annee,
               count(*) AS copies, sum(prix_m2_median) AS total, sum(nb_transactions) AS sales,
               min(prix_m2_median) AS lowest, max(prix_m2_median) AS highest
        FROM {prix_immobilier}
        WHERE trimestre IS NULL AND prix_m2_median IS NOT NULL
        GROUP BY ALL
    )
    SELECT departement, region, type_bien, annee,
           count(*) AS nb_communes,
           CAST(sum(total) / sum(copies) AS DECIMAL(10, 0)) AS prix_m2_median_moyen,
           CAST(min(lowest) AS DECIMAL(10, 0)) AS prix_m2_min,
           CAST(max(highest) AS DECIMAL(10, 0)) AS prix_m2_max,
           sum(sales) AS total_transactions
    FROM per_commune JOIN {communes} USING (code_insee)
    GROUP BY ALL
"""

_RATE_SPREAD_SQL = """
    WITH market AS (
        SELECT date_obs, duree_ans,
               sum(taux_moyen) / count(*) AS mean, min(taux_min) AS taux_min, max(taux_max) AS taux_max
        FROM {taux_nationaux}
        GROUP BY ALL
    ),
    bond AS (SELECT DISTINCT trunc(date_obs, 'month') AS mois, valeur AS oat_10ans FROM {oat_historique})
    SELECT date_obs, duree_ans, CAST(mean AS DECIMAL(5, 3)) AS taux_moyen, taux_min, taux_max,
           oat_10ans, CAST(mean - oat_10ans AS DECIMAL(7, 3)) AS spread_oat
    FROM market LEFT JOIN bond ON trunc(date_obs, 'month') = mois
    ORDER BY date_obs DESC, duree_ans
"""

_RATE_TIMELINE_SQL = """
    WITH timeline (date_obs, duree_ans, valeur, valeur_lower, valeur_upper, type) AS (
        SELECT date_obs, duree_ans, taux_moyen, taux_min, taux_max, 'historique' FROM {taux_nationaux}
        UNION ALL
        SELECT date_prediction, duree_ans, taux_predit, taux_lower, taux_upper, 'prediction'
        FROM {predictions_taux}
    )
    SELECT * FROM timeline ORDER BY date_obs, duree_ans
"""

# Each UNION branch is a global aggregate, so an empty source still produces a row.
_REGISTER_FRESHNESS_SQL = """
    SELECT 'DVF {year}' AS source, max(loaded_at) AS derniere_maj,
           count(DISTINCT code_insee) AS communes, sum(nb_transactions) AS transactions
    FROM {{prix_immobilier}}
    WHERE annee = {year} AND source = 'DVF'
"""
_SERIES_FRESHNESS_SQL = (
    "SELECT '{label}', max({stamp}), NULL, count(*) FROM {{{table}}}"
)


def latest_prices(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the latest annual price per commune and property type, even if its metrics are null."""
    return prices.sparkSession.sql(
        _LATEST_PRICES_SQL, prix_immobilier=prices, communes=communes
    )


def department_prices(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the unweighted mean, min and max of the commune medians per department, type and year, in euros."""
    return prices.sparkSession.sql(
        _DEPARTMENT_PRICES_SQL, prix_immobilier=prices, communes=communes
    )


def rate_spread(rates: DataFrame, yields: DataFrame) -> DataFrame:
    """Return the market rate per date and term, with its spread over each distinct bond yield of that month."""
    return rates.sparkSession.sql(
        _RATE_SPREAD_SQL, taux_nationaux=rates, oat_historique=yields
    )


def rate_timeline(rates: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union observed rates and stored forecasts into a single time series for charts."""
    return rates.sparkSession.sql(
        _RATE_TIMELINE_SQL, taux_nationaux=rates, predictions_taux=forecasts
    )


def data_freshness(
    prices: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    years: Sequence[int] = MONITORED_YEARS,
) -> DataFrame:
    """Return the last load time and record counts for each source."""
    query = _build_data_freshness_sql(years)
    return prices.sparkSession.sql(
        query, prix_immobilier=prices, oat_historique=yields, taux_nationaux=rates
    )


def list_published_tables(store: Store) -> list[Table]:
    """Return the tables exposed to consumers: the six stored tables, plus the register if it has been loaded."""
    return (
        [*STORED_TABLES, REGISTER] if store.version(REGISTER) else list(STORED_TABLES)
    )


def register_views(
    store: Store, years: Sequence[int] = MONITORED_YEARS
) -> dict[str, str]:
    """Register the published tables and the views in the session catalog, and return each name with its type."""
    views = {
        "v_prix_recents": _LATEST_PRICES_SQL,
        "v_prix_departement": _DEPARTMENT_PRICES_SQL,
        "v_taux_avec_oat": _RATE_SPREAD_SQL,
        "v_taux_et_predictions": _RATE_TIMELINE_SQL,
        "v_data_freshness": _build_data_freshness_sql(years),
    }
    published_tables = list_published_tables(store)
    table_names = {table.name: table.name for table in published_tables}
    for table in published_tables:
        store.publish(table)
    for name, query in views.items():
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format_map(table_names)}"
        )
    return dict.fromkeys(table_names, "table") | dict.fromkeys(views, "view")


def diff_view_snapshots(before: DataFrame, after: Mapping[str, DataFrame]) -> DataFrame:
    """Return a view's row count after each ``job``, and the rows added and removed since the previous snapshot.

    ``after`` maps each job to its snapshot, in run order. Rows are compared on all columns, and duplicates count.
    """
    snapshots = union_all(
        df.withColumn("_state", F.lit(i))
        for i, df in enumerate([before, *after.values()])
    )
    snapshot_counts = (
        F.count_if(F.col("_state") == i).alias(f"_{i}") for i in range(len(after) + 1)
    )

    def build_diff(job: str, old: Column, new: Column) -> Column:
        counts = {
            "n_rows": new,
            "n_added": new - F.least(old, new),
            "n_removed": old - F.least(old, new),
        }
        totals = (
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        )
        return F.struct(F.lit(job).alias("job"), *totals)

    diffs = F.array(
        *(
            build_diff(job, F.col(f"_{i}"), F.col(f"_{i + 1}"))
            for i, job in enumerate(after)
        )
    )
    return (
        snapshots.groupBy(*before.columns)
        .agg(*snapshot_counts)
        .agg(diffs.alias("changes"))
        .select(F.inline("changes"))
    )


def _build_data_freshness_sql(years: Sequence[int]) -> str:
    if not years:
        raise ValueError("at least one register year must be monitored")
    subqueries = [
        *(_REGISTER_FRESHNESS_SQL.format(year=int(year)) for year in years),
        _SERIES_FRESHNESS_SQL.format(
            label="OAT", stamp="updated_at", table="oat_historique"
        ),
        _SERIES_FRESHNESS_SQL.format(
            label="Taux crédit", stamp="scraped_at", table="taux_nationaux"
        ),
    ]
    return " UNION ALL ".join(subqueries)
