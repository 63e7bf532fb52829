"""Statistics and comparisons that apply to any table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import distinct_sketch


def column_statistics(rows: DataFrame) -> DataFrame:
    """Per column: rows, nulls, the extremes as text and estimated distinct values. One scan."""

    def statistics(name: str) -> Column:
        sketch = distinct_sketch(F.when(F.isnotnull(name), F.xxhash64(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.min(name).cast("string").alias("min_text"),
            F.max(name).cast("string").alias("max_text"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    columns = F.array(*map(statistics, rows.columns)).alias("columns")
    return rows.agg(columns).select(F.inline("columns"))


def labelled_totals(
    tables: Mapping[str, DataFrame], label: str, *totals: Column
) -> DataFrame:
    """One row of aggregates per table, each measured on that table, to confirm a copy."""
    rows = [
        table.agg(F.lit(name).alias(label), *totals) for name, table in tables.items()
    ]
    return reduce(DataFrame.union, rows)


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The old and new value, as text, of each of ``old``'s columns that differs under a key.

    Null equals null. Keys that only one side has give no rows.
    """
    names = [name for name in old.columns if name != key]
    pairs = {name: (F.col(f"old.{name}"), F.col(f"new.{name}")) for name in names}
    return differences(old.alias("old").join(new.alias("new"), key), key, pairs)


def differences(
    rows: DataFrame, key: str, pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """One row for each named pair of an old and a new value whose texts differ within a row."""
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            old.cast("string").alias("old_text"),
            new.cast("string").alias("new_text"),
        )
        for name, (old, new) in pairs.items()
    ]
    compared = rows.select(key, F.inline(F.array(*comparisons)))
    return compared.filter(~F.col("old_text").eqNullSafe(F.col("new_text")))


def row_hash(rows: DataFrame) -> Column:
    """A hash of a whole row, which also tells in which columns its nulls stand."""
    return F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))


def content_digest(rows: DataFrame) -> tuple:
    """A count and a sum of hashes that are equal for the same rows in any order."""
    return tuple(
        rows.agg(F.count("*"), F.sum(row_hash(rows).cast("decimal(38, 0)"))).first()
    )
