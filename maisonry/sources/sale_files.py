"""Read the sales register's per-commune and national CSV files.

Spark's CSV reader binds columns by position, so it cannot read files with different schemas together. These functions
resolve each file's columns by name, using built-in expressions. A small file is loaded as one row and needs no shuffle.
A large file is split into byte ranges (see :mod:`maisonry.sources.split_csv`) and produces the same output.
"""

import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename, dirname
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maisonry.folders import glob, literal
from maisonry.market import normalise_departments
from maisonry.operators.frames import (
    broadcast_if_small,
    with_columns_no_inline,
    union_all,
)
from maisonry.schemas import MUTATION_FILES
from maisonry.sources.split_csv import MAX_FIELD_BYTES, QUOTED_TEXT, read_csv_records

logger = logging.getLogger(__name__)

REGISTER_COLUMNS = (
    "code_commune",
    "nom_commune",
    "code_departement",
    "nature_mutation",
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
)
WHOLE_FILE_BYTES = MAX_FIELD_BYTES

_COMMUNE_PATH_PATTERN = r"([0-9]{4})/communes/([^/]+)/([^/]+)\.csv"
_NATIONAL_PATH_PATTERN = r"[0-9]{4}\.csv"
_LOCATION_SCHEMA = "struct<path: string, uri: string>"
# A record ends at the next unquoted line break. A quote opens only at the start of a field, and an
# unterminated quote is treated as literal text so that it cannot consume the rest of the file.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{QUOTED_TEXT}"|"|\r(?!\n|\z))++'
_FIELD_PATTERN = rf',((?:"{QUOTED_TEXT}")?+[^,]*+)'
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


@dataclass(frozen=True)
class Downloads:
    """A cached listing of the CSV files in ``places``. A file's ``path`` is the suffix that matches ``layout``."""

    spark: SparkSession
    places: Sequence[str]
    layout: str

    @classmethod
    def per_commune(
        cls,
        spark: SparkSession,
        root: str,
        years: Sequence[int] | None,
        departments: Sequence[str] | None,
    ) -> "Downloads":
        """List a folder with the layout ``YEAR/communes/DEPT/CODE.csv``.

        Only the folders of the given years and departments are listed. Missing ones are skipped with a warning.
        """
        years = years and [f"{year:04d}" for year in years]
        departments = departments and normalise_departments(departments)
        year_glob, dept_glob = (
            "*" if xs is None else f"{{{literal(','.join(xs))}}}"
            for xs in (years, departments)
        )
        pattern = f"{literal(root.rstrip('/'))}/{year_glob}/communes/{dept_glob}"
        folders = (
            [] if "{}" in (year_glob, dept_glob) else sorted(set(glob(spark, pattern)))
        )
        _warn_missing_files(
            root, [folder.split("/")[-3::2] for folder in folders], years, departments
        )
        return cls(spark, folders, _COMMUNE_PATH_PATTERN)

    @classmethod
    def national(
        cls, spark: SparkSession, root: str, years: Sequence[int] | None
    ) -> "Downloads":
        """List a folder with one ``YEAR.csv`` per year. Missing years are skipped with a warning."""
        files = {
            int(file[-8:-4]): file
            for file in glob(spark, f"{literal(root.rstrip('/'))}/{'[0-9]' * 4}.csv")
        }
        for year in sorted(set(years or ()) - files.keys()) or (
            [] if files else ["any year"]
        ):
            logger.warning("no sale files for %s in %s", year, root)
        return cls(
            spark,
            [file for year, file in files.items() if years is None or year in years],
            _NATIONAL_PATH_PATTERN,
        )

    def paths(self) -> list[str]:
        """Return the sorted paths of all files, including empty ones, which a scan skips."""
        matches = (
            re.search(rf"{self.layout}\Z", unquote(file))
            for file in self._scan.inputFiles()
        )
        return sorted(match[0] for match in matches if match)

    def folders(self) -> list[str]:
        """Return the ``YEAR/communes/DEPT`` suffix of each listed folder."""
        return ["/".join(folder.split("/")[-3:]) for folder in self.places]

    def listing(self) -> DataFrame:
        """Return each file's ``path``, ``length`` and ``modified_at`` (null for an empty file) without opening it."""
        paths = self.spark.createDataFrame(
            pa.table({"path": pa.array(self.paths(), pa.string())})
        )
        non_empty_files = self._scan.selectExpr(
            "path", "length", "fetched_at AS modified_at"
        )
        return paths.join(non_empty_files, "path", "left").fillna(0, "length")

    def only(self, paths: Collection[str]) -> "Downloads":
        """Restrict the listing to ``paths``. A fully selected folder stays a single input path, which lists faster."""
        uris = dict(zip(self.folders(), self.places))
        partial_dirs = set(map(dirname, set(self.paths()).difference(paths)))
        folder_uris = {
            uris[folder] for folder in set(map(dirname, paths)) - partial_dirs
        }
        file_uris = {
            f"{uris[dirname(path)]}/{basename(path)}"
            for path in paths
            if dirname(path) in partial_dirs
        }
        return Downloads(self.spark, sorted(folder_uris | file_uris), self.layout)

    def files(self, whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Return one row per file, with the ``mutation_files`` columns.

        A file larger than ``whole_bytes`` is not opened: its row has a ``location`` instead of ``content``.
        """
        is_large = F.col("length") > whole_bytes
        small_df = self._scan.filter(~is_large).drop("location")
        large_df = self._scan.filter(is_large).drop("content")
        return union_all([small_df, large_df]).drop("length")

    def lines(
        self,
        columns: Sequence[str] = REGISTER_COLUMNS,
        whole_bytes: int = WHOLE_FILE_BYTES,
    ) -> DataFrame:
        """Parse the files with :func:`parse_sale_lines`. Files larger than ``whole_bytes`` are split across tasks."""
        return parse_sale_lines(self.files(whole_bytes), columns)

    @cached_property
    def _scan(self) -> DataFrame:
        if not self.places:
            return self.spark.createDataFrame(
                [], f"{MUTATION_FILES.ddl}, length long, location {_LOCATION_SCHEMA}"
            )
        reader = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
        files = reader.load(list(map(literal, self.places))).select(
            F.xxhash64("path", "modificationTime").alias("file_id"),
            F.regexp_extract("path", rf"{self.layout}\z", 0).alias("path"),
            F.col("modificationTime").alias("fetched_at"),
            *(
                "content",
                "length",
                F.struct("path", F.col("_metadata.file_path").alias("uri")).alias(
                    "location"
                ),
            ),
        )
        return files.filter("path != ''")


def read_sale_files(
    spark: SparkSession,
    root: str,
    years: Sequence[int] | None = None,
    departments: Sequence[str] | None = None,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a ``YEAR/communes/DEPT/CODE.csv`` download folder as input for the price loads. Files may be any size."""
    return Downloads.per_commune(spark, root, years, departments).files(whole_bytes)


def read_sales(
    spark: SparkSession,
    root: str,
    years: Sequence[int] | None = None,
    departments: Sequence[str] | None = None,
    whole_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the sale lines from a download folder. Files may be any size."""
    return parse_file_paths(
        Downloads.per_commune(spark, root, years, departments).lines(
            whole_bytes=whole_bytes
        )
    )


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Extract ``annee``, ``departement`` and ``code`` from each path, dropping paths that do not match the layout."""
    pattern = rf"\A{_COMMUNE_PATH_PATTERN}\z"
    year, department, code = (
        F.regexp_extract("path", pattern, group) for group in (1, 2, 3)
    )
    return files.filter(F.col("path").rlike(pattern)).withColumns(
        {"annee": year.try_cast("smallint"), "departement": department, "code": code}
    )


def parse_sale_lines(
    files: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS
) -> DataFrame:
    """Explode each file's ``content`` into one row per record, with ``line_no`` and ``columns`` as strings.

    Invalid UTF-8 bytes become U+FFFD. Empty or missing fields are null. A file whose header lacks ``code_commune``,
    such as an error page, yields no rows. A file that has a ``location`` is read from that location.
    """
    whole_df = parse_whole_file_lines(files, columns)
    split_df = read_split_file_lines(files, columns)
    return whole_df if split_df is None else whole_df.unionByName(split_df)


def read_split_file_lines(
    files: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS
) -> DataFrame | None:
    """Read the lines of files that have a ``location``, in byte ranges. Return None if there are no such files."""
    if "location" not in files.columns:
        return None
    large_files = files.filter(F.isnotnull("location")).drop("content")
    if not (
        paths := [path for (path,) in large_files.select("location.path").collect()]
    ):
        return None
    records = read_csv_records(
        files.sparkSession, sorted(set(paths))
    ).withColumnRenamed("record_no", "line_no")
    headers = records.filter("is_header").select(
        "file", _column_positions(F.col("record"), columns).alias("slots")
    )
    metadata = large_files.withColumn("file", F.col("location.uri")).drop("location")
    body = (
        records.filter("NOT is_header")
        .drop("is_header")
        .withColumn("line_no", F.col("line_no").cast("int"))
    )
    return _extract_named_fields(
        body.join(
            broadcast_if_small(metadata.join(headers.dropna(), "file")), "file"
        ).drop("file"),
        columns,
    )


def parse_whole_file_lines(
    files: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS
) -> DataFrame:
    """Parse the lines of files that have inline ``content``, without a shuffle."""
    if "location" in files.columns:
        files = files.filter(F.isnull("location")).drop("location")
    passthrough_cols = [name for name in files.columns if name != "content"]
    content = F.col("content")
    bom_len = len(_BYTE_ORDER_MARK)
    no_bom = F.when(
        F.substring(content, 1, bom_len) == F.lit(_BYTE_ORDER_MARK),
        F.substr(content, F.lit(bom_len + 1)),
    )
    text = F.make_valid_utf8(F.coalesce(no_bom, content).cast("string"))

    files = files.select(
        *passthrough_cols,
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    files = files.withColumn("slots", _column_positions(F.get("records", 0), columns))
    body = F.when(F.isnotnull("slots"), F.slice("records", 2, F.size("records")))
    records = files.select(
        *passthrough_cols, "slots", F.posexplode(body).alias("line_no", "record")
    )
    return _extract_named_fields(
        records.withColumn("line_no", F.col("line_no") + 1), columns
    )


def _column_positions(header: Column, columns: Sequence[str]) -> Column:
    """Return each column's index in the header (-1 if missing), or null if it is not a sale file header."""

    def find_positions(names: Column) -> Column:
        positions = F.transform(
            F.lit(list(columns)),
            lambda name: F.array_position(names, name).cast("int") - 1,
        )
        return F.when(F.array_contains(names, "code_commune"), positions)

    return F.transform(F.array(F.transform(_fields(header), _unquote)), find_positions)[
        0
    ]


def _extract_named_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``record`` and ``slots`` with one column per requested field."""
    passthrough_cols = [
        name for name in records.columns if name not in ("record", "slots")
    ]
    values = F.transform(
        F.transform("slots", lambda position: F.get("fields", position)), _unquote
    )
    lines = with_columns_no_inline(
        records.withColumn("fields", _fields(F.col("record"))), {"picked": values}
    )
    return lines.selectExpr(
        *passthrough_cols,
        *(f"picked[{index}] AS {name}" for index, name in enumerate(columns)),
    )


def _warn_missing_files(
    root: str,
    present: list[list[str]],
    years: Sequence[str] | None,
    departments: Sequence[str] | None,
) -> None:
    for year in years or [None]:
        found = {
            department
            for folder_year, department in present
            if year in (None, folder_year)
        }
        if not found:
            logger.warning("no sale files for %s in %s", year or "any year", root)
        elif missing := sorted(set(departments or ()) - found):
            logger.warning(
                "no sale files for %s in departments %s",
                year or "any year",
                ", ".join(missing),
            )


def _fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({QUOTED_TEXT})"', "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
