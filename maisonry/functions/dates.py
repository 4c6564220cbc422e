"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maisonry.functions.columns import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date, returning null if invalid. Zero-padding of the month and day is optional."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, which is the month key in every time series."""
    return F.trunc(date_col, "month")


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
