"""MapReduce with user-defined Python functions, for cases that built-in aggregates can't handle.

Values are combined map-side, so even a hot key produces only one partial result per task. Partial
results are then merged by tree reduction, where a task merges at most about ``fan_in`` per key,
one at a time from a sorted stream. Rows are transferred in Arrow batches.
"""

import math
import pickle
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from millrace.sizing import get_shuffle_partitions, estimate_source_bytes

Row = dict[str, Any]
Combine = Callable[[Any, Any], Any]

_ROWS_PER_BATCH = 4096
# Used to estimate the number of map tasks, which only affects the shape of the reduction tree.
_BYTES_PER_TASK = 64 << 20
_MAX_TASKS = 1 << 20

# Pickle the combiner by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MergeConfig(NamedTuple):
    """Limits on the keys a map task buffers and the partial results a task merges per key.

    Both affect performance only, never the result.
    """

    held_keys: int = 400_000
    fan_in: int = 1024


def flat_map(
    rows: DataFrame, mapper: Callable[[Row], Iterable], schema: str
) -> DataFrame:
    """Map each row, passed as a dictionary, to zero or more rows of ``schema``.

    An output row is a tuple of column values, or a bare value for a single-column schema.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outputs = (output for row in _rows(batches) for output in mapper(row))
        return _to_record_batches(
            (_as_tuple(output, len(arrow_schema)) for output in outputs), arrow_schema
        )

    return rows.mapInArrow(map_partition, output_schema)


def map_reduce(
    rows: DataFrame,
    to_pairs: Callable[[Row], Iterable[tuple[Hashable, Any]]],
    combine: Combine,
    finalize: Callable[[Any], Any],
    key_schema: str,
    result_schema: str,
    merge_config: MergeConfig = MergeConfig(),
) -> DataFrame:
    """Aggregate to one row per key, with the columns of ``key_schema`` then ``result_schema``.

    ``to_pairs`` maps a row, passed as a dictionary, to zero or more ``(key, value)`` pairs.
    ``combine`` merges two values. It must be associative and commutative, and must not mutate
    shared values. ``finalize`` converts a key's combined value into its result.

    Values can be any picklable object. A key or result is a tuple of column values, or a bare
    value for a single-column schema. ``None`` is treated as an ordinary key or value.
    """
    key_fields = StructType.fromDDL(key_schema)
    result_fields = StructType.fromDDL(result_schema)
    partials = _map_and_combine(
        rows, to_pairs, combine, key_fields, merge_config.held_keys
    )
    partial_schema = to_arrow_schema(partials.schema)
    key_names = partials.columns[: len(key_fields)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = (
            (*group_key, _serialize(value))
            for group_key, value in _merge_partials(batches, combine)
        )
        return _to_record_batches(merged, partial_schema)

    for num_branches in _tree_levels(rows, merge_config.fan_in):
        regrouped = partials.withColumn("branch", F.col("branch") % num_branches)
        partials = _repartition_and_sort(regrouped, [*key_names, "branch"]).mapInArrow(
            merge, partials.schema
        )

    output_schema = StructType([*key_fields, *result_fields])
    output_arrow_schema = to_arrow_schema(output_schema)
    num_result_cols = len(result_fields)

    def merge_and_finalize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = _merge_partials(batches, combine)
        output_rows = (
            key + _as_tuple(finalize(value), num_result_cols) for key, value in merged
        )
        return _to_record_batches(output_rows, output_arrow_schema)

    return _repartition_and_sort(partials.drop("branch"), key_names).mapInArrow(
        merge_and_finalize, output_schema
    )


def reduce_all(
    rows: DataFrame,
    to_values: Callable[[Row], Iterable],
    combine: Combine,
    finalize: Callable[[Any], Any],
    result_schema: str,
    merge_config: MergeConfig = MergeConfig(),
) -> DataFrame:
    """Run ``map_reduce`` as a global aggregate, returning one row, or none if there are no values."""

    def to_pairs(row: Row) -> Iterator[tuple[bool, Any]]:
        return ((True, value) for value in to_values(row))

    key = "_everything"
    reduced = map_reduce(
        rows, to_pairs, combine, finalize, f"{key} boolean", result_schema, merge_config
    )
    return reduced.drop(key)


def _map_and_combine(
    rows: DataFrame,
    to_pairs: Callable,
    combine: Combine,
    key_fields: StructType,
    max_keys: int,
) -> DataFrame:
    """Return per-task partial results: key columns, the partition id as ``branch``, and ``value``."""
    indexed_fields = [
        StructField(f"key_{index}", field.dataType)
        for index, field in enumerate(key_fields)
    ]
    schema = StructType(
        [*indexed_fields, *StructType.fromDDL("branch int, value binary")]
    )
    arrow_schema = to_arrow_schema(schema)
    num_key_cols = len(key_fields)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        combined = _combine_by_key(map(to_pairs, _rows(batches)), combine, max_keys)
        partials = (
            (*_as_tuple(key, num_key_cols), partition_id, _serialize(value))
            for key, value in combined
        )
        return _to_record_batches(partials, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _combine_by_key(
    mapped: Iterable[Iterable], combine: Combine, max_keys: int
) -> Iterator[tuple]:
    """Combine by key in a two-generation cache, evicting only keys unseen for a full generation."""
    recent, older = {}, {}
    for pairs in mapped:
        for key, value in pairs:
            if key in recent:
                recent[key] = combine(recent[key], value)
                continue
            recent[key] = combine(older.pop(key), value) if key in older else value
            if 2 * len(recent) >= max_keys:
                yield from older.items()
                recent, older = {}, recent
    yield from older.items()
    yield from recent.items()


def _merge_partials(
    batches: Iterator[pa.RecordBatch], combine: Combine
) -> Iterator[tuple[tuple, Any]]:
    """Merge consecutive partial results that match on every column except the value."""
    partials = (
        row
        for batch in batches
        for row in zip(*map(_to_comparable_values, batch.columns))
    )
    for group_key, group_rows in groupby(partials, lambda row: row[:-1]):
        yield group_key, reduce(combine, (pickle.loads(row[-1]) for row in group_rows))


def _to_comparable_values(column: pa.Array) -> list:
    """Return a column's values, normalizing NaNs to one object so that key tuples compare equal."""
    values = column.to_pylist()
    if pa.types.is_floating(column.type):
        return [value if value == value else math.nan for value in values]
    return values


def _tree_levels(rows: DataFrame, fan_in: int) -> Iterator[int]:
    """Yield the number of branches remaining after each merge level except the last."""
    if fan_in < 2:
        raise ValueError("A merge takes at least two partial results.")
    spark = rows.sparkSession
    estimated_tasks = min(estimate_source_bytes(rows) // _BYTES_PER_TASK, _MAX_TASKS)
    num_branches = max(
        estimated_tasks,
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )
    while (num_branches := math.ceil(num_branches / fan_in)) > 1:
        yield num_branches


def _repartition_and_sort(partials: DataFrame, group_cols: list[str]) -> DataFrame:
    num_partitions = get_shuffle_partitions(partials.sparkSession)
    return partials.repartition(num_partitions, *group_cols).sortWithinPartitions(
        *group_cols
    )


def _serialize(value: Any) -> bytes:
    try:
        return pickle.dumps(value)
    except (AttributeError, pickle.PicklingError):
        # Classes serialized with the caller's functions aren't importable by name, so use cloudpickle.
        return cloudpickle.dumps(value)


def _as_tuple(value: Any, num_cols: int) -> tuple:
    return (value,) if num_cols == 1 else tuple(value)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        columns = zip(zip(*batch_rows, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, arrow_type) for values, arrow_type in columns],
            schema=schema,
        )
