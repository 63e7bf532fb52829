"""Ready-made queries: functions of a session and a folder of Parquet tables.

Beside each module of queries, a ``_sql`` module states the same results in DuckDB's SQL wherever
that is possible. The tests hold the two against each other.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.plans import aggregates, citations, measurements, orders, streams


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by its name."""
    return {
        name: function
        for module in (measurements, orders, aggregates, citations, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
