"""Commune prices computed directly from fetched sale files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.numbers import round_float, split_for_exact_sum
from maisonry.operators.merge import deduplicate_batch
from maisonry.operators.quantiles import compress_values
from maisonry.prices.cleaning import VALID, assess_lines, select_departments
from maisonry.prices.statistics import COMMUNE_YEAR, MIN_SALES
from maisonry.session import materialize
from maisonry.sources.sale_files import (
    parse_file_paths,
    read_split_file_lines,
    parse_whole_file_lines,
)

FILE_ORDER = ("fetched_at", "file_id")

_FILE_GROUP = (*FILE_ORDER, *COMMUNE_YEAR)
_FIRST_LINE_COLUMNS = ("line_no", "code_commune", "nom_commune", "code_departement")


def select_files(
    files: DataFrame,
    years: Iterable[int] | None = None,
    departments: Iterable[str] | None = None,
) -> DataFrame:
    """Filter files by path before parsing their contents. Defaults to all years and covered departments."""
    files = select_departments(parse_file_paths(files), "departement", departments)
    return files if years is None else files.filter(F.col("annee").isin(list(years)))


def summarise_files(files: DataFrame) -> DataFrame:
    """Read the selected files once, returning price statistics and the first line per file, commune and type.

    Invalid lines are grouped under a null ``type_bien``, because they still provide commune details.
    The built-in median is safe for a file that already fits in one task. For a file split across tasks,
    prices are compressed first so that the exact median never collects them all in a single task.
    """
    summary = _summarise(
        _with_unit_prices(parse_whole_file_lines(files)), median_of="value"
    )
    if (split_lines := read_split_file_lines(files)) is None:
        return summary
    compressed = compress_values(
        materialize(_with_unit_prices(split_lines)), _FILE_GROUP, [0.5]
    )
    return summary.unionByName(_summarise(compressed, median_of="moved"))


def latest_file_prices(summary: DataFrame, min_count: int = MIN_SALES) -> DataFrame:
    """Return statistics from the latest file with enough sales per commune, year and type.

    ``copies`` counts the qualifying files. Each fetch is a full snapshot of the commune's year, so a later
    one replaces an earlier one instead of adding to it.
    """
    prices = summary.filter(F.col("nb_transactions") >= min_count).select(
        *COMMUNE_YEAR, "prix_m2_moyen", "prix_m2_median", "nb_transactions", *FILE_ORDER
    )
    return deduplicate_batch(prices, COMMUNE_YEAR, FILE_ORDER)


def _with_unit_prices(lines: DataFrame) -> DataFrame:
    """Add the price per square metre as ``value``. Invalid lines are kept, with null ``value`` and ``type_bien``."""
    is_valid = F.col("outcome") == VALID
    masked_columns = {
        "type_bien": F.when(is_valid, F.col("type_bien")),
        "value": F.when(is_valid, F.col("prix_m2")),
    }
    return (
        assess_lines(lines)
        .withColumns(masked_columns)
        .select(*_FILE_GROUP, *_FIRST_LINE_COLUMNS, "value")
    )


def _summarise(lines: DataFrame, median_of: str) -> DataFrame:
    coarse, fine = split_for_exact_sum("value")
    summary = lines.groupBy(*_FILE_GROUP).agg(
        round_float(
            F.try_divide(F.sum(coarse) + F.sum(fine), F.count("value")), 10, 2
        ).alias("prix_m2_moyen"),
        round_float(F.median(median_of), 10, 2).alias("prix_m2_median"),
        F.count("value").alias("nb_transactions"),
        F.min(F.struct(*_FIRST_LINE_COLUMNS)).alias("first_line"),
    )
    return summary.select("*", "first_line.*").drop("first_line")
