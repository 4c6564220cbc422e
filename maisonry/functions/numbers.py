"""Reading numbers from text, and the two rounding rules of the stored tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, as_column

# A cast alone would also take '12d', 'nan' and 'Infinity'.
_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
# A quoted rate: one or two digits, a decimal mark, two or three digits and a percent sign.
_PERCENT_PATTERN = r"(?U)([0-9]{1,2}[,.][0-9]{2,3})\s*%"
_SUM_SPLIT_SCALE = 2.0**14


def _extract_number(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    found = F.replace(F.regexp_extract(text, pattern, 1), F.lit(","), F.lit("."))
    return F.nullif(found, F.lit("")).cast(data_type)


def parse_decimal(text: ColumnOrName) -> Column:
    """Read a double written with a decimal point or comma; units and thousands separators give null."""
    return _extract_number(text, _NUMBER_PATTERN, "double")


def extract_percent(text: ColumnOrName) -> Column:
    """The first rate quoted in a text, such as ``3,41 %``, as ``decimal(5,3)``."""
    return _extract_number(text, _PERCENT_PATTERN, "decimal(5,3)")


def first_min_max(values: ColumnOrName) -> Column:
    """Summarise an array without nulls as ``first``, ``min`` and ``max``; a lone value has no range."""
    several = F.size(values) > 1
    return F.struct(
        F.get(values, 0).alias("first"),
        F.when(several, F.array_min(values)).alias("min"),
        F.when(several, F.array_max(values)).alias("max"),
    )


def clamp(value: ColumnOrName, lowest: float, highest: float) -> Column:
    """Hold a value that is never null within bounds."""
    return F.greatest(F.least(value, F.lit(highest)), F.lit(lowest))


def round_float(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Turn a double into a decimal by its exact binary value, ties to even, as Python's ``round`` does.

    ``round`` and ``bround`` start from the shortest printed form instead, and so take 2.675 up to 2.68.
    """
    digits = F.replace(F.format_number(value, scale), F.lit(","), F.lit(""))
    return digits.try_cast(f"decimal({precision},{scale})")


def round_decimal(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Shorten a decimal, halves away from zero."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: the mean of a decimal column, with enough digits to be rounded safely afterwards.

    ``avg`` keeps only four more digits than its input, which can push a mean over a half.
    """
    return F.try_divide(F.sum(value), F.count(value))


def split_for_exact_sum(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a double into its leading and trailing bits.

    Millions of prices add up without rounding error part by part, so their mean is the same in any row order.
    """
    value = as_column(value)
    coarse = F.rint(value * _SUM_SPLIT_SCALE) / _SUM_SPLIT_SCALE
    return coarse, value - coarse
