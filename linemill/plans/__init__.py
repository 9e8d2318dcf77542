"""Named queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

A query that needs files, a stored table or a stream creates them in scratch space and returns the
data read back from there. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB
SQL for the queries whose results are exact; the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemill.plans import (
    accounts,
    activity,
    countries,
    filters,
    history,
    learning,
    loads,
    network,
    quality,
    steps,
    streams,
    tokens,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    accounts,
    activity,
    countries,
    filters,
    history,
    learning,
    loads,
    network,
    quality,
    steps,
    streams,
    tokens,
    warehouse,
)


def named_queries() -> dict[str, Query]:
    """Return all queries by name. Every public function defined in a query module is a query."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
