"""Extract mortgage rates from broker and bank web pages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start, utc_date
from maisonry.functions.numbers import extract_percent, first_min_max
from maisonry.market import TERMS
from maisonry.operators.frames import with_columns_no_inline
from maisonry.schemas import RATES
from maisonry.sources.html_tables import table_rows


class FallbackRate(NamedTuple):
    """Manually maintained rates for one loan term, in percent."""

    duree_ans: int
    taux_moyen: float
    taux_min: float | None
    taux_max: float | None
    taux_usure: float | None


# Default rates, used when no quotes can be extracted from a page.
FALLBACK_RATES = (
    FallbackRate(10, 2.99, 2.70, 3.20, 5.19),
    FallbackRate(15, 3.20, 2.90, 3.45, 5.19),
    FallbackRate(20, 3.33, 3.05, 3.55, 5.19),
    FallbackRate(25, 3.43, 3.20, 3.65, 5.19),
)
FALLBACK_SUFFIX = "_manual"
QUOTE_ORDER = ("fetched_at", "page_id", "table_no", "row_no")


def filter_rate_tables(rows: DataFrame) -> DataFrame:
    """Keep the rows of tables that mention a loan term."""
    return rows.filter("is_rate_table").drop("is_rate_table")


def match_terms(rows: DataFrame, terms: Sequence[int] = TERMS) -> DataFrame:
    """Explode each row by the loan terms whose digits occur in its first cell, so ``20-25 ans`` yields two rows."""
    label = F.get("cells", 0)
    matches = F.filter(
        F.lit(list(terms)).cast("array<smallint>"),
        lambda term: label.contains(term.cast("string")),
    )
    return rows.withColumn("duree_ans", F.explode(matches))


def rate_quotes(pages: DataFrame, terms: Sequence[int] = TERMS) -> DataFrame:
    """Return one row per loan term and table row that quotes a rate, deduplicating redelivered pages.

    Publishers list their typical rate first, so it is used as ``taux_moyen``. The minimum and maximum are taken over
    all rates in the row.
    """
    rows = match_terms(
        filter_rate_tables(table_rows(pages.select("page_id", "source", "html"))), terms
    )
    rates = F.array_compact(
        F.transform(F.slice("cells", 2, F.size("cells")), extract_percent)
    )
    summary = first_min_max("rates")
    return (
        with_columns_no_inline(rows, {"rates": rates})
        .filter(F.size("rates") > 0)
        .select(
            *("page_id", "table_no", "row_no", "duree_ans", "source"),
            summary["first"].alias("taux_moyen"),
            summary["min"].alias("taux_min"),
            summary["max"].alias("taux_max"),
        )
        .distinct()
    )


def with_fallback(
    quotes: DataFrame,
    pages: DataFrame,
    fallback: Sequence[FallbackRate] = FALLBACK_RATES,
) -> DataFrame:
    """Return each page's quotes or, if it has none, the fallback rates with ``_manual`` appended to the source."""
    types = {name: RATES.columns[name] for name in FallbackRate._fields}
    fallback_structs = [
        F.struct(
            *(
                F.lit(value).cast(types[name]).alias(name)
                for name, value in zip(types, rate, strict=True)
            )
        )
        for rate in fallback
    ]
    quotes = quotes.withColumn(
        "taux_usure", F.lit(None).cast(types["taux_usure"])
    ).select("page_id", "table_no", "row_no", F.struct(*types).alias("quote"))
    fetches = pages.select("page_id", "source", "fetched_at").distinct()
    no_quotes = F.isnull("quote")
    return fetches.join(quotes, "page_id", "left").select(
        *("page_id", "fetched_at", "table_no", "row_no"),
        F.when(no_quotes, F.concat("source", F.lit(FALLBACK_SUFFIX)))
        .otherwise(F.col("source"))
        .alias("source"),
        F.inline(
            F.when(no_quotes, F.array(*fallback_structs)).otherwise(F.array("quote"))
        ),
    )


def incoming_rates(
    pages: DataFrame, fallback: Sequence[FallbackRate] = FALLBACK_RATES
) -> DataFrame:
    """Return each page's quoted or fallback rates, with ``date_obs`` set to the first day of the fetch month."""
    rates = with_fallback(rate_quotes(pages), pages, fallback)
    return rates.withColumn("date_obs", month_start(utc_date("fetched_at")))
