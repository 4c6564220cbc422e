"""The command line: run a job on a store, a report on a folder of tables, or SQL on the published views."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from maisonry import schemas
from maisonry.catalog import QUERIES
from maisonry.plans import (
    bootstrap,
    compaction,
    migration,
    places,
    prices,
    rates,
    register,
)
from maisonry.plans.price_updates import update_prices
from maisonry.plans.register_sync import sync_register
from maisonry.session import build_session, scratch_scope
from maisonry.sources.sale_files import read_sale_files
from maisonry.sources.tables import read_table, stream_table
from maisonry.store import Store
from maisonry.streaming import loads, monitors
from maisonry.views import register_views

_BATCH_JOBS = (
    bootstrap.seed_tables,
    bootstrap.first_load,
    bootstrap.export_tables,
    migration.import_store,
    compaction.compact_store,
    register.build_register,
    register.load_national_files,
    sync_register,
    update_prices,
    places.load_places,
    places.validate_places,
    places.register_communes,
    places.delete_communes,
    prices.load_prices,
    prices.refresh_prices,
    prices.reload_departments,
    prices.backfill_prices,
    prices.rebuild_prices,
    prices.compact_prices,
    prices.quarantine_orphans,
    prices.quarantine_sales,
    rates.load_yields,
    rates.load_rates,
    rates.forecast_rates,
    rates.upsert_baseline_forecasts,
    rates.refresh_rates,
)
_INCREMENTAL_JOBS = (
    loads.stream_rates,
    loads.stream_yields,
    loads.stream_price_files,
    loads.refresh_incremental,
    monitors.stream_monthly_sales,
    monitors.stream_repeated_lines,
    monitors.stream_price_alerts,
    monitors.stream_rate_moves,
)

# Job parameters are bound by name. These are read as tables from the landing directory.
_INPUTS = {
    "lines": schemas.MUTATIONS,
    "sale_files": schemas.MUTATION_FILES,
    "portal_pages": schemas.PORTAL_PAGES,
    "place_payloads": schemas.PLACE_PAYLOADS,
    "yield_payloads": schemas.YIELD_PAYLOADS,
    "rate_pages": schemas.RATE_PAGES,
    "rates": schemas.RATES,
}
# These parameters are exposed as CLI flags. Omitted flags fall back to the job's default.
_OPTIONS = {
    "year": {"type": int},
    "years": {"type": int, "nargs": "+"},
    "default_year": {"type": int},
    "departments": {"nargs": "+"},
    "skip_places": {"action": "store_true"},
    "drop_withdrawn": {
        "action": "store_true",
        "help": "remove the lines of files that have gone from their folder",
    },
    "since": {"type": date.fromisoformat},
    "run_date": {"type": date.fromisoformat},
    "run_name": {
        "help": "keep finished work under this name, so that a stopped run can go on"
    },
    "terms": {"type": int, "nargs": "+"},
    "horizon": {"type": int},
    "calibrated": {"action": "store_true"},
    "memory": {
        "type": int,
        "metavar": "MONTHS",
        "help": "size the intervals by the errors of the last so many months",
    },
    "output": {"required": True},
    "folder": {"required": True, "help": "folder of downloaded CSV files"},
    "names": {"nargs": "+", "metavar": "TABLE"},
    "whole": {"action": "store_true"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    with scratch_scope():
        args.run(build_session(), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="maisonry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*_BATCH_JOBS, *_INCREMENTAL_JOBS):
        docstring = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )

    report = subparsers.add_parser(
        "report", help="Run a ready-made query on a folder of tables."
    )
    report.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "--tables", required=True, help="a store, or any folder of NAME.parquet tables"
    )
    report.set_defaults(
        run=lambda spark, given: _write_or_show(
            QUERIES[given.name](spark, given.tables), given.output
        )
    )

    sql = subparsers.add_parser("sql", help="Run SQL on a store's tables and views.")
    sql.add_argument("text")
    _add_store_arguments(sql)
    sql.set_defaults(run=_run_sql)
    for command in (report, sql):
        command.add_argument(
            "--output",
            help="new folder to write the result to; without it, the first rows are shown",
        )
    return parser


def _add_store_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("--store", required=True, help="folder of the stored tables")
    command.add_argument(
        "--base", help="folder of NAME.parquet tables that the store starts from"
    )


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    _add_store_arguments(command)
    if parameters.keys() & _INPUTS.keys():
        command.add_argument(
            "--landing",
            required=True,
            help="folder of NAME.parquet tables; a store has the register",
        )
    if "sale_files" in parameters and job in _BATCH_JOBS:
        command.add_argument(
            "--csv",
            action="store_true",
            help="the landing folder holds YEAR/communes/DEPT/CODE.csv",
        )
    if "seeds" in parameters:
        command.add_argument(
            "--seeds", help="folder of communes, rates and yields to start with"
        )
    if "tables" in parameters:
        command.add_argument(
            "--tables",
            required=True,
            help="folder of the six NAME.parquet tables to import",
        )
    for name in (name for name in parameters if name in _OPTIONS):
        command.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **_OPTIONS[name]
        )
    command.set_defaults(run=_run_job, job=job)


def _run_job(spark: SparkSession, given: argparse.Namespace) -> None:
    read_input = stream_table if given.job in _INCREMENTAL_JOBS else read_table
    kwargs = {name: value for name, value in vars(given).items() if name in _OPTIONS}
    for name in inspect.signature(given.job).parameters:
        if name == "seeds":
            kwargs[name] = (
                bootstrap.read_seeds(spark, given.seeds) if given.seeds else {}
            )
        elif name == "tables":
            kwargs[name] = {
                table.name: read_table(spark, given.tables, table)
                for table in schemas.STORED_TABLES
            }
        elif name == "sale_files" and getattr(given, "csv", False):
            kwargs[name] = read_sale_files(
                spark, given.landing, kwargs.get("years"), kwargs.get("departments")
            )
        elif name in _INPUTS:
            kwargs[name] = read_input(spark, given.landing, _INPUTS[name])
    given.job(Store(spark, given.store, given.base), **kwargs)


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> None:
    register_views(Store(spark, given.store, given.base))
    _write_or_show(spark.sql(given.text), given.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
