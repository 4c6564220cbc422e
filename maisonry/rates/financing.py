"""Financing cost and affordability metrics that combine mortgage rates with property prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start
from maisonry.functions.loans import annuity_factor
from maisonry.functions.numbers import exact_mean
from maisonry.market import STANDARD_TERM
from maisonry.operators.frames import broadcast_if_small
from maisonry.prices.statistics import COMMUNE_YEAR, filter_dated_sales, median_prices
from maisonry.prices.stored import current_prices
from maisonry.rates.series import rates_with_yields
from maisonry.session import materialize


def purchasing_power(
    prices: DataFrame,
    communes: DataFrame,
    rates: DataFrame,
    income_share: float = 0.35,
    term: int = STANDARD_TERM,
) -> DataFrame:
    """Compute the square metres that a commune's median household can afford with ``income_share`` of its income.

    Assumes a loan at the year's mean rate, with no deposit, fees or insurance.
    """
    yearly_rates = _market_rate(rates, term, F.year("date_obs").alias("annee"))
    incomes = communes.filter(F.col("revenu_median_annuel") > 0)
    monthly_payment = F.col("revenu_median_annuel").cast("double") / 12 * income_share
    loan = monthly_payment * annuity_factor("taux", term)
    return (
        current_prices(prices)
        .join(incomes, "code_insee")
        .join(yearly_rates, "annee")
        .select(
            *COMMUNE_YEAR,
            "taux",
            loan.alias("loan"),
            (loan / F.col("prix_m2_median")).alias("affordable_m2")
        )
    )


def sale_financing_cost(
    sales: DataFrame, rates: DataFrame, term: int = STANDARD_TERM
) -> DataFrame:
    """Compute the monthly payment on each sale's full price, at the latest market rate as of the sale date.

    Rates are forward-filled to one row per day, so the as-of join becomes an equi-join and sales need no sort.
    """
    valid_until = F.date_sub(
        F.lead("rate_date").over(Window.partitionBy("duree_ans").orderBy("rate_date")),
        1,
    )
    daily_rates = broadcast_if_small(
        _market_rate(rates, term, F.col("date_obs").alias("rate_date"))
        .withColumn("days", F.coalesce(F.datediff(valid_until, "rate_date"), F.lit(0)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "days")))
        .select(F.date_add("rate_date", "age").alias("day"), "rate_date", "taux")
    )
    last_rate_date = daily_rates.select(F.max("day")).scalar()
    lookup_date = F.when(
        F.isnotnull("date_mutation"), F.least("date_mutation", last_rate_date)
    )
    monthly_payment = F.col("valeur") / annuity_factor("taux", term)
    sales_with_rates = sales.withColumn("day", lookup_date).join(
        daily_rates, "day", "left"
    )
    return sales_with_rates.select(
        "line_id",
        "valeur",
        "rate_date",
        "taux",
        monthly_payment.alias("monthly_payment"),
    )


def market_monthly(sales: DataFrame, rates: DataFrame, yields: DataFrame) -> DataFrame:
    """Return sales volume, median price, twenty-year rate and bond yield for every month the register spans."""
    monthly_sales = materialize(median_prices(filter_dated_sales(sales), ["mois"]))
    month_spine = monthly_sales.select(
        F.explode(
            F.sequence(F.min("mois"), F.max("mois"), F.expr("INTERVAL 1 MONTH"))
        ).alias("mois")
    )
    prior_year_sales = monthly_sales.select(
        F.add_months("mois", 12).alias("mois"), F.col("nb_transactions").alias("before")
    )
    monthly_rates = _market_rate(
        rates, STANDARD_TERM, month_start("date_obs").alias("mois")
    )

    joined = (
        month_spine.join(monthly_sales, "mois", "left")
        .join(prior_year_sales, "mois", "left")
        .join(monthly_rates, "mois", "left")
    )
    sale_count = F.coalesce("nb_transactions", F.lit(0))
    return rates_with_yields(joined, yields, "mois").select(
        "mois",
        sale_count.alias("nb_transactions"),
        "prix_m2_median",
        (sale_count / F.col("before")).alias("volume_ratio"),
        F.col("taux").alias("taux_20"),
        "oat",
    )


def _market_rate(rates: DataFrame, term: int, period: Column) -> DataFrame:
    """Compute the mean rate ``taux`` across all publishers for the given loan term, per period."""
    term_rates = rates.filter(F.col("duree_ans") == term)
    return term_rates.groupBy("duree_ans", period).agg(
        exact_mean("taux_moyen").cast("double").alias("taux")
    )
