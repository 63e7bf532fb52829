"""Column expressions for numbers, dates, timestamps and arrays."""

import json
import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

DateMode = Literal["calendar", "numeric"]

# 2**14 registers give a standard error of about 0.8 percent.
SKETCH_PRECISION = 14


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    value = F.col(col_name)
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.when(F.abs(value) < math.inf, value)


def days_between(
    start: Column | str, end: Column | str, mode: DateMode = "calendar"
) -> Column:
    """Return the number of calendar days from ``start`` to ``end``.

    In ``numeric`` mode, subtract the dates as YYYYMMDD integers instead, to reproduce the results
    of MySQL's minus operator.
    """
    if mode == "calendar":
        return F.datediff(end, start).cast("long")
    if mode == "numeric":
        return _to_yyyymmdd(end) - _to_yyyymmdd(start)
    raise ValueError(f"Unknown date mode {mode!r}; use 'calendar' or 'numeric'.")


def _to_yyyymmdd(date: Column | str) -> Column:
    return F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return the seconds between two timestamp columns as a decimal with microsecond precision."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18, 6)")


def choose_by_position(position: Column, choices: Sequence[str]) -> Column:
    """Return the choice at a 1-based position, or null if the position is out of range."""
    return F.get(F.lit(list(choices)), (position - 1).cast("int"))


def append_null(values: Column | str) -> Column:
    """Append a null sentinel to an array. After exploding, its count is the number of arrays."""
    return F.concat(values, F.array(F.lit(None)))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate into a mergeable HyperLogLog sketch of the distinct non-null values."""
    return F.hll_sketch_agg(value, SKETCH_PRECISION)


def constant(value: list | dict, sql_type: str) -> Column:
    """Build a single literal for a nested value; ``lit`` creates one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def hashed_fraction(*cols: Column | str) -> Column:
    """Hash columns to a pseudorandom number between 0 and 1, stable across runs and retries."""
    return F.xxhash64(*cols) / 2.0**64 + 0.5
