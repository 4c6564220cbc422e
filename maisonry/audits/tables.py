"""Audits of the register and the stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start, calendar_months_between
from maisonry.operators.frames import null_safe_join
from maisonry.operators.quantiles import exact_quantiles
from maisonry.prices.cleaning import assess_lines, clean_sales, line_department
from maisonry.prices.statistics import COMMUNE_YEAR, MIN_SALES, median_prices
from maisonry.prices.stored import current_prices
from maisonry.rates.series import PUBLISHER_KEYS
from maisonry.schemas import FOLDER_DEPARTMENT, SUCCESS


def sale_outcomes(lines: DataFrame) -> DataFrame:
    """Count register lines by cleaning outcome per year and department, showing how many each rule rejects."""
    counts = (
        assess_lines(lines)
        .groupBy("annee", line_department().alias("departement"), "outcome")
        .agg(F.count("*").alias("n_lines"))
    )
    total = F.sum("n_lines").over(Window.partitionBy("annee", "departement"))
    return counts.withColumn("share", F.col("n_lines") / total)


def register_contents(register: DataFrame) -> DataFrame:
    """Return file, line and valid sale counts and the median price per year and department directory."""
    keys = ["annee", "departement"]
    lines = register.withColumn("departement", F.expr(FOLDER_DEPARTMENT))
    counts = lines.groupBy(*keys).agg(
        F.count_distinct("path").alias("n_files"), F.count("*").alias("n_lines")
    )
    return null_safe_join(
        counts, median_prices(clean_sales(lines), keys), keys, "left"
    ).fillna(0, "nb_transactions")


def price_drift(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare stored yearly medians with those recomputed from the current register to find what needs reloading."""
    stored = current_prices(prices).withColumnRenamed("prix_m2_median", "stored_median")
    recomputed = median_prices(sales, COMMUNE_YEAR, MIN_SALES).select(
        *COMMUNE_YEAR,
        F.col("prix_m2_median").alias("fresh_median"),
        F.col("nb_transactions").alias("fresh_count"),
    )
    status = (
        F.when(F.isnull("fresh_median"), "stored_only")
        .when(F.isnull("stored_median"), "fresh_only")
        .otherwise("both")
    )
    return stored.join(recomputed, list(COMMUNE_YEAR), "full").withColumns(
        {"ratio": F.col("fresh_median") / F.col("stored_median"), "status": status}
    )


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Find ranges of missing months in each publisher's series. An open gap means the series has stopped updating."""
    end_month_exclusive = rates.select(
        F.add_months(month_start(F.max("date_obs")), 1)
    ).scalar()
    observed_months = (
        rates.select(*PUBLISHER_KEYS, month_start("date_obs").alias("mois"))
        .distinct()
        .withColumn(
            "resumed",
            F.lead("mois").over(Window.partitionBy(*PUBLISHER_KEYS).orderBy("mois")),
        )
        .withColumn("until", F.coalesce("resumed", end_month_exclusive))
    )
    return observed_months.select(
        *PUBLISHER_KEYS,
        F.add_months("mois", 1).alias("gap_start"),
        F.add_months("until", -1).alias("gap_end"),
        (calendar_months_between("until", "mois") - 1).alias("n_months"),
        F.isnull("resumed").alias("is_open"),
    ).filter(F.col("n_months") > 0)


def run_log_summary(run_log: DataFrame) -> DataFrame:
    """Return run counts, metrics for successful runs and the latest status per job and source."""
    keys = ["dag_id", "source"]
    is_success = F.col("status") == SUCCESS
    durations = exact_quantiles(
        run_log.filter(is_success), keys, "duration_s", {"median_duration_s": 0.5}
    )
    run_stats = run_log.groupBy(*keys).agg(
        F.count("*").alias("n_runs"),
        F.count_if(is_success).alias("n_success"),
        F.coalesce(F.sum(F.when(is_success, F.col("records"))), F.lit(0)).alias(
            "total_records"
        ),
        F.max(F.when(is_success, F.col("ran_at"))).alias("last_success_at"),
        F.max_by("status", F.struct("ran_at", "id")).alias("last_status"),
    )
    return run_stats.join(durations, keys, "left").select(
        *keys,
        "n_runs",
        "n_success",
        "total_records",
        "median_duration_s",
        "last_success_at",
        "last_status",
    )
