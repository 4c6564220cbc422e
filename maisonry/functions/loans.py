"""Fixed-rate loan arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, as_column


def annuity_factor(annual_rate_pct: ColumnOrName, years: int) -> Column:
    """Return the principal repaid by a monthly payment of one euro over ``years``."""
    n_months = 12 * years
    monthly_rate = as_column(annual_rate_pct) / 1200
    return F.when(monthly_rate == 0, float(n_months)).otherwise(
        -F.expm1(-n_months * F.log1p(monthly_rate)) / monthly_rate
    )
