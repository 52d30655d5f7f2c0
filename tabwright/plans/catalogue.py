"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tabwright.plans.backtest import queries as backtest
from tabwright.plans.census import queries as census
from tabwright.plans.dense import queries as dense
from tabwright.plans.listing import queries as listing
from tabwright.plans.loan import queries as loan


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in (census, dense, listing, loan, backtest)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
