"""Publisher rate comparisons: across terms, between publishers, and against the usury rate and bond yield."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.columns import any_of
from maisonry.functions.numbers import clamp, round_decimal
from maisonry.market import TERMS
from maisonry.operators.frames import top_k
from maisonry.rates.series import PUBLISHER_KEYS, monthly_rates, yields_by_month
from maisonry.sources.rate_pages import FALLBACK_SUFFIX

MIN_PAIRS = 12


def term_curve(rates: DataFrame) -> DataFrame:
    """Pivot each publisher's monthly rates by term and add the slope from 15 to 25 years.

    ``inverted`` flags months in which any longer term has a lower rate than a shorter one.
    """
    term_columns = {term: f"taux_{term}" for term in TERMS}
    curves = (
        monthly_rates(rates.filter(F.col("duree_ans").isin(*TERMS)))
        .groupBy("source", "mois")
        .agg(
            *(
                F.max(F.when(F.col("duree_ans") == term, F.col("taux"))).alias(c)
                for term, c in term_columns.items()
            )
        )
    )
    is_inverted = any_of(
        F.col(longer) < F.col(shorter)
        for shorter, longer in combinations(term_columns.values(), 2)
    )
    return curves.withColumns(
        {
            "slope": F.col("taux_25") - F.col("taux_15"),
            "inverted": F.coalesce(is_inverted, F.lit(False)),
        }
    )


def cheapest_sources(rates: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the cheapest publishers per month and term, with their saving relative to the market median.

    Fallback rows are excluded because they are not real offers.
    """
    group_keys = ["mois", "duree_ans"]
    offers = monthly_rates(rates.filter(~F.col("source").endswith(FALLBACK_SUFFIX)))
    # The built-in median keeps a count per distinct value, and rates have under 200,000 possible values.
    median_thousandths = F.median(F.col("taux") * 1000).cast("decimal(6,1)")
    market_stats = offers.groupBy(*group_keys).agg(
        F.count("*").alias("n_sources"),
        (median_thousandths / 1000).cast("decimal(6,4)").alias("market_median"),
    )
    saving = (F.col("market_median") - F.col("taux")).alias("saving")
    cheapest = top_k(offers, group_keys, ["taux", "source"], top_n).join(
        market_stats, group_keys
    )
    return cheapest.select(
        *group_keys, "place", "source", "taux", "n_sources", "market_median", saving
    )


def usury_headroom(rates: DataFrame) -> DataFrame:
    """Compute the headroom between each quote's maximum rate and the last known usury rate in its series.

    Loads overwrite the usury rate with null, so it is forward-filled. A series has at most one row per day.
    """
    running_window = (
        Window.partitionBy(*PUBLISHER_KEYS)
        .orderBy("date_obs")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ceiling_date = F.when(F.isnotnull("taux_usure"), F.col("date_obs"))
    quotes = rates.select(
        *(*PUBLISHER_KEYS, "date_obs"),
        F.coalesce("taux_max", "taux_moyen").alias("top_rate"),
        F.last("taux_usure", ignorenulls=True)
        .over(running_window)
        .alias("ceiling_rate"),
        F.last(ceiling_date, ignorenulls=True)
        .over(running_window)
        .alias("ceiling_date"),
    )
    headroom = F.col("ceiling_rate") - F.col("top_rate")
    return quotes.withColumns({"headroom": headroom, "breach": headroom < 0})


def yield_lag_correlation(
    rates: DataFrame,
    yields: DataFrame,
    lags: Sequence[int] = range(7),
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Correlate each series' month-over-month changes with those of the bond yield, at each lag in months."""
    series_window = Window.partitionBy(*PUBLISHER_KEYS).orderBy("mois")
    is_consecutive = F.add_months(F.lag("mois").over(series_window), 1) == F.col("mois")
    rate_changes = (
        monthly_rates(rates)
        .withColumn(
            "rate_move",
            F.when(
                is_consecutive, F.col("taux") - F.lag("taux").over(series_window)
            ).cast("double"),
        )
        .filter(F.isnotnull("rate_move"))
    )
    yield_changes = (
        _lagged_yields(yields)
        .join(
            _lagged_yields(yields, months_before=1).withColumnRenamed("oat", "before"),
            "mois",
        )
        .withColumn("lag_months", F.explode(F.lit(list(lags))))
        .select(
            F.add_months("mois", "lag_months").alias("mois"),
            "lag_months",
            (F.col("oat") - F.col("before")).cast("double").alias("yield_move"),
        )
    )
    stddev_product = F.stddev_pop("rate_move") * F.stddev_pop("yield_move")
    pearson = clamp(
        F.try_divide(F.covar_pop("rate_move", "yield_move"), stddev_product), -1.0, 1.0
    )
    return (
        rate_changes.join(yield_changes, "mois")
        .groupBy(*PUBLISHER_KEYS, "lag_months")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(stddev_product > 0, pearson).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def rate_pass_through(
    rates: DataFrame, yields: DataFrame, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Regress each series on the prior month's bond yield: ``margin`` is the intercept, ``pass_through`` the slope."""
    pairs = monthly_rates(rates).join(_lagged_yields(yields, months_before=1), "mois")
    regressions = pairs.groupBy(*PUBLISHER_KEYS).agg(
        F.count("*").alias("n_months"),
        F.regr_intercept("taux", "oat").alias("margin"),
        F.regr_slope("taux", "oat").alias("pass_through"),
        F.try_divide(
            F.covar_pop("taux", "oat") ** 2, F.var_pop("taux") * F.var_pop("oat")
        ).alias("r2"),
        (F.min("oat") < F.max("oat")).alias("yield_moved"),
    )
    return regressions.filter(
        (F.col("n_months") >= min_pairs) & F.col("yield_moved")
    ).drop("yield_moved")


def _lagged_yields(yields: DataFrame, months_before: int = 0) -> DataFrame:
    """Return monthly yields lagged by ``months_before`` months, rounded to three decimals."""
    return yields_by_month(yields).select(
        F.add_months("mois", months_before).alias("mois"),
        round_decimal("oat", 6, 3).alias("oat"),
    )
