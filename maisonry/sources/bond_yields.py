"""Parsers for the statistics API's ten-year government bond yield responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start, parse_date
from maisonry.functions.json import parse_json_objects
from maisonry.functions.numbers import exact_mean, parse_decimal, round_decimal
from maisonry.functions.text import strip_text
from maisonry.operators.frames import with_columns_no_inline

YIELD_SOURCE = "FRED/OCDE"
HISTORY_START = date(2015, 1, 1)
PAYLOAD_ORDER = ("fetched_at", "payload_id")

_MAX_YIELD = 999
_EXACT_DIGITS = 22


def parse_yields(payloads: DataFrame) -> DataFrame:
    """Return one row per valid observation, deduplicating redelivered payloads."""
    return _parse_valid_observations(payloads).drop("written").distinct()


def monthly_yields(payloads: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return the mean yield per payload and month from ``since`` onward, rounded to three decimals.

    The mean uses decimals parsed from the raw text, because floating-point error could round ties either way.
    Duplicate payloads do not change the mean, so no extra shuffle is needed to deduplicate them.
    """
    is_negligible = F.abs("valeur") < 10.0**-_EXACT_DIGITS
    exact_value = (
        F.when(is_negligible, "0")
        .otherwise(strip_text("written"))
        .cast(f"decimal(25,{_EXACT_DIGITS})")
    )
    return (
        _parse_valid_observations(payloads)
        .filter(F.col("date_obs") >= since)
        .select(
            "payload_id",
            "fetched_at",
            month_start("date_obs").alias("date_obs"),
            exact_value.alias("valeur"),
        )
        .groupBy("payload_id", "fetched_at", "date_obs")
        .agg(round_decimal(exact_mean("valeur"), 6, 3).alias("valeur"))
    )


def _parse_valid_observations(payloads: DataFrame) -> DataFrame:
    """Return entries with a valid date and an in-range value. The missing-value marker ``.`` is filtered out."""
    observations = parse_json_objects(
        "payload", "date string, value string", under="observations"
    )
    entries = payloads.select(
        "payload_id", "fetched_at", F.posexplode(observations).alias("offset", "entry")
    )

    raw_value = F.col("entry.value")
    fields = {
        "date_obs": parse_date("entry.date"),
        "valeur": F.when(~raw_value.contains(","), parse_decimal(raw_value)),
    }
    return (
        with_columns_no_inline(entries, fields)
        .filter(
            F.isnotnull("date_obs") & F.col("valeur").between(-_MAX_YIELD, _MAX_YIELD)
        )
        .select(
            "payload_id",
            (F.col("offset") + 1).alias("entry_no"),
            "fetched_at",
            *fields,
            raw_value.alias("written"),
        )
    )
