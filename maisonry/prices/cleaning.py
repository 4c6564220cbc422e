"""Validation rules that select residential sales with a plausible price per square metre.

Each register line is validated independently: duplicate lines, and multiple lines of one deed, each count as a sale.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, any_of, as_column
from maisonry.functions.numbers import parse_decimal
from maisonry.functions.text import (
    is_not_blank,
    equals_stripped,
    pad_department,
    strip_text,
    strip_to_null,
)
from maisonry.market import (
    COVERED_DEPARTMENTS,
    EXCLUDED_DEPARTMENTS,
    normalise_departments,
)
from maisonry.operators.frames import with_columns_no_inline

PLAIN_SALE = "Vente"
DWELLING_TYPES = ("Appartement", "Maison")
# Valid ranges for built area (square metres) and unit price (euros per square metre).
MIN_AREA, MAX_AREA = 9, 1000
MIN_UNIT_PRICE, MAX_UNIT_PRICE = 300, 50_000
VALID = "valid"


def line_department() -> Column:
    """Return a register line's zero-padded department code, or null if it is blank."""
    return pad_department(strip_to_null("code_departement"))


def commune_department() -> Column:
    """Extract the department prefix of the commune code: three characters overseas, otherwise two."""
    code = strip_text("code_commune")
    return F.left(code, F.when(code.startswith("97"), 3).otherwise(2))


def select_departments(
    df: DataFrame,
    department_col: ColumnOrName,
    departments: Iterable[str] | None = None,
) -> DataFrame:
    """Filter rows to the given departments, defaulting to all those covered by the register.

    Departments outside the register are excluded even if requested.
    """
    requested = (
        COVERED_DEPARTMENTS
        if departments is None
        else normalise_departments(departments)
    )
    return df.filter(
        as_column(department_col).isin(
            [code for code in requested if code not in EXCLUDED_DEPARTMENTS]
        )
    )


def residential_sales(lines: DataFrame) -> DataFrame:
    """Filter to ordinary sales of flats and houses with a commune code, and add ``code_insee`` and ``type_bien``."""
    return lines.filter(
        _is_plain_sale() & _is_dwelling() & is_not_blank("code_commune")
    ).withColumns(_identity_columns())


def valid_measures(
    sales: DataFrame, min_area: float = MIN_AREA, max_area: float = MAX_AREA
) -> DataFrame:
    """Parse the price into ``valeur`` and the built area into ``surface``, and drop out-of-range rows."""
    parsed = with_columns_no_inline(sales, _measure_columns())
    return parsed.filter(
        (F.col("valeur") > 0) & F.col("surface").between(min_area, max_area)
    )


def unit_prices(
    sales: DataFrame, lowest: float = MIN_UNIT_PRICE, highest: float = MAX_UNIT_PRICE
) -> DataFrame:
    """Add ``prix_m2`` and drop outliers, such as token prices and whole buildings priced as one dwelling."""
    return sales.withColumn("prix_m2", _unit_price()).filter(
        F.col("prix_m2").between(lowest, highest)
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Filter register lines to valid sales, preserving all input columns."""
    return (
        lines.transform(residential_sales)
        .transform(valid_measures)
        .transform(unit_prices)
    )


def assess_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`clean_sales`, but keep every line and record its first failed rule in ``outcome``."""
    rules = {
        "no_commune": is_not_blank("code_commune"),
        "not_sale": _is_plain_sale(),
        "not_dwelling": _is_dwelling(),
        "unreadable": F.isnotnull("valeur") & F.isnotnull("surface"),
        "price": F.col("valeur") > 0,
        "area": F.col("surface").between(MIN_AREA, MAX_AREA),
        "unit_price": F.col("prix_m2").between(MIN_UNIT_PRICE, MAX_UNIT_PRICE),
    }
    failures = (
        F.when(condition, None).otherwise(outcome)
        for outcome, condition in rules.items()
    )
    parsed = with_columns_no_inline(
        lines, _identity_columns() | _measure_columns()
    ).withColumn("prix_m2", _unit_price())
    return parsed.withColumn("outcome", F.coalesce(*failures, F.lit(VALID)))


def dwelling_lines(lines: DataFrame) -> DataFrame:
    """Filter to ordinary sales of flats and houses with a positive price and area; the commune code is optional."""
    parsed = with_columns_no_inline(
        lines.filter(_is_plain_sale() & _is_dwelling()).withColumns(
            _identity_columns()
        ),
        _measure_columns(),
    )
    return parsed.filter((F.col("valeur") > 0) & (F.col("surface") > 0))


def _measure_columns() -> dict[str, Column]:
    return {
        "valeur": parse_decimal("valeur_fonciere"),
        "surface": parse_decimal("surface_reelle_bati"),
    }


def _identity_columns() -> dict[str, Column]:
    """Build the commune code and property type columns; ``type_bien`` is only meaningful for dwellings."""
    type_cases = (
        F.when(F.col("type_local").contains(dwelling_type), dwelling_type.lower())
        for dwelling_type in DWELLING_TYPES
    )
    return {
        "code_insee": strip_text("code_commune"),
        "type_bien": F.coalesce(*type_cases),
    }


def _is_plain_sale() -> Column:
    return equals_stripped("nature_mutation", PLAIN_SALE)


def _is_dwelling() -> Column:
    return any_of(
        equals_stripped("type_local", dwelling_type) for dwelling_type in DWELLING_TYPES
    )


def _unit_price() -> Column:
    return F.try_divide("valeur", "surface")
