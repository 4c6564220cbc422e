"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from maisonry.audits import queries as audits
from maisonry.places import queries as places
from maisonry.plans import queries as plans
from maisonry.prices import queries as prices
from maisonry.rates import queries as rates
from maisonry.sources import queries as sources
from maisonry.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, sources, prices, rates, places, audits, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
