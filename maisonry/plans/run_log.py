"""Audit log of job runs."""

import time
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maisonry.functions.dates import month_start, utc_date
from maisonry.schemas import RUN_LOG, SUCCESS
from maisonry.session import materialize
from maisonry.store import Store

_MAX_RECORDS = 2**31 - 1
# Beyond this many folders, Spark starts a job just to list them.
_MAX_UNFOLDED_WRITES = 32


def append_run_log(
    store: Store,
    job: str,
    kind: str,
    counts: DataFrame,
    started: float,
    label: str = "",
) -> None:
    """Log a job that has finished writing its tables. ``started`` is its start time from ``time.monotonic()``.

    ``counts`` holds the ``records`` per ``source``: the rows the job submitted, whether or not they changed. A count
    that would overflow the column is split across several entries. A run with a ``label`` is logged only once.
    The log is compacted every few dozen runs, so reads stay fast without separate maintenance.
    """
    chunks = counts.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(records - 1, 0), {_MAX_RECORDS})) AS logged",
    )
    entry_columns = {
        "id": F.shiftrightunsigned(
            F.xxhash64(F.lit(uuid.uuid4().hex), "source", "logged"), 1
        ),
        "records": F.least(F.col("records") - F.col("logged"), F.lit(_MAX_RECORDS)),
        "dag_id": F.lit(job),
        "type": F.lit(kind),
        "status": F.lit(SUCCESS),
        "duration_s": F.lit(time.monotonic() - started),
    }
    store.append(RUN_LOG, chunks.withColumns(entry_columns), label)
    store.compact(RUN_LOG, _MAX_UNFOLDED_WRITES)


def single_source_entry(df: DataFrame, source: str, records: Column) -> DataFrame:
    """Build the log entry for a single-source job, using the ``records`` aggregate as its record count."""
    return df.agg(
        F.lit(source).alias("source"), F.coalesce(records, F.lit(0)).alias("records")
    )


def run_month() -> Column:
    """Return the UTC month of a log entry, or null if it has no timestamp."""
    return month_start(utc_date("ran_at"))


def monthly_batches(log: DataFrame) -> dict[date | None, DataFrame]:
    """Split the log into one batch per month, undated entries first. The log is scanned only once."""
    with_month = materialize(log.withColumn("mois", run_month()), apart="mois")
    months = with_month.select("mois").distinct().orderBy("mois").collect()
    return {
        month: with_month.filter(F.col("mois").eqNullSafe(month)).drop("mois")
        for (month,) in months
    }


def append_monthly_batches(
    store: Store, batches: Mapping[date | None, DataFrame]
) -> dict[date | None, bool]:
    """Append each monthly batch unmodified, skipping months already committed. Return whether each was appended."""
    return {
        month: store.append(RUN_LOG, df, label=f"month {month}")
        for month, df in batches.items()
    }


def totals_by_type(log: DataFrame) -> DataFrame:
    """Sum records and elapsed seconds by load type and status. A multi-source run's duration is counted once."""
    runs = log.groupBy("type", "status", "dag_id", "ran_at").agg(
        F.sum("records").alias("records"), F.max("duration_s").alias("duration_s")
    )
    return runs.groupBy("type", "status").agg(
        F.sum("records").alias("records"),
        F.sum("duration_s").cast(RUN_LOG.columns["duration_s"]).alias("duration_s"),
    )
