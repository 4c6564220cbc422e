"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maisonry import statements
from maisonry.schemas import LANDED_TABLES, MUTATIONS, STORED_TABLES, Table
from maisonry.sources.tables import table_path
from maisonry.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


class CrashingStore(Store):
    """A store over the same tables as ``store`` that raises ``SimulatedCrash`` right after ``writes`` commits."""

    def __init__(self, store: Store, writes: int):
        super().__init__(store.spark, store.root, store.base)
        self.writes_left = writes

    def _commit(self, *args) -> bool:
        self.writes_left -= 1
        committed = self.writes_left >= 0 and super()._commit(*args)
        if self.writes_left <= 0:
            raise SimulatedCrash
        return committed


def parametrize_sample_queries(*query_names: str):
    """Run a test once per query, passing the query's output on the sample data as the ``result`` fixture."""
    return pytest.mark.parametrize("result", query_names, indirect=True)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(
    schema: Table | str, records: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become null; decimals may be given as floats."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    )
    rows = [
        (
            dict(r)
            if isinstance(r, Mapping)
            else dict(zip(arrow_schema.names, r, strict=True))
        )
        for r in records
    ]
    for row in rows:
        for name, value in row.items():
            if pa.types.is_decimal(arrow_schema.field(name).type) and value is not None:
                row[name] = Decimal(str(value))
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(
    spark: SparkSession, schema: Table | str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_register_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build one register row per override, defaulting to a valid 100 m² house sale at 2,000 euros per m²."""
    defaults = {
        "annee": 2025,
        "nature_mutation": "Vente",
        "valeur_fonciere": "200000",
        "code_commune": "01001",
        "nom_commune": "Alpha",
        "code_departement": "01",
        "type_local": "Maison",
        "surface_reelle_bati": "100",
        "received_at": timestamp_at(0),
    }
    return make_df(
        spark,
        MUTATIONS,
        (
            {"line_id": n, **defaults, **override}
            for n, override in enumerate(overrides, 1)
        ),
    )


def make_sale_file(
    file_id: int, hour: int, unit_price: int, year: int = 2025, code: str = "01001"
) -> tuple:
    """Build the row for a downloaded CSV file containing three identical sales."""
    header = (
        "code_commune,nature_mutation,type_local,valeur_fonciere,surface_reelle_bati\n"
    )
    content = header + 3 * f"{code},Vente,Maison,{100 * unit_price},100\n"
    return (
        file_id,
        f"{year}/communes/01/{code}.csv",
        timestamp_at(hour),
        content.encode(),
    )


def make_rate_page(page_id: int, hour: int, rate: str) -> tuple:
    """Build the row for a downloaded HTML page that quotes one 20-year rate."""
    return (
        page_id,
        "bank",
        timestamp_at(hour),
        f"<table><tr><td>20 ans<td>{rate} %</table>",
    )


def make_yield_payload(payload_id: int, hour: int, value: str) -> tuple:
    """Build the row for a JSON payload with one yield observation in January 2020."""
    return (
        payload_id,
        timestamp_at(hour),
        json.dumps({"observations": [{"date": "2020-01-15", "value": value}]}),
    )


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, converting decimals to floats."""
    records = collect_dicts(data.select(list(columns)) if columns else data)
    rows = (
        tuple(float(v) if isinstance(v, Decimal) else v for v in record.values())
        for record in records
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_stored_records(folder: str, table: Table) -> list[dict]:
    return pq.read_table(table_path(folder, table)).to_pylist()


def last_written_partitions(store: Store, table: Table) -> list[int | str]:
    """Return the partition values (years, months or ``YEAR_DEPT`` names) in the table's latest write."""
    folder = Path(table_path(store.root, table), store.manifest(table).write)
    names = sorted(
        partition.name.removeprefix("part=") for partition in folder.glob("part=*")
    )
    return [int(name) if name.isdigit() else name for name in names]


def write_landing_file(folder: Path, path: str, content: str | bytes) -> None:
    """Write a file to the landing folder, creating parent directories as needed."""
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(
        content.encode() if isinstance(content, str) else content
    )


def run_statement(name: str, folder: str) -> pa.Table:
    """Run one of the library's DuckDB statements against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in (*LANDED_TABLES, *STORED_TABLES):
            connection.read_parquet(table_path(folder, table)).create_view(table.name)
        return connection.sql(statements.load(name)).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""

    def sort_key(record: Mapping) -> tuple:
        values = [record[name] for name in sorted(record)]
        non_floats = [
            v.timestamp() if isinstance(v, datetime) else v
            for v in values
            if not isinstance(v, float)
        ]
        return str(
            [v.normalize() if isinstance(v, Decimal) else v for v in non_floats]
        ), str(values)

    def values_match(a, b) -> bool:
        return a == b or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, abs_tol=1e-9)
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row.keys() != expected_row.keys() or not all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)
