"""Size thresholds for choosing between a simple plan and one that partitions the work further.

The thresholds are session settings. They affect the execution strategy, never the result.
"""

import math
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10


class IntSetting(NamedTuple):
    """An integer session setting and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum on-disk size at which a table is cheap to rescan and skips hot key detection.
SMALL_TABLE_BYTES = IntSetting("spark.millrace.smallTableBytes", 8 << 20)
# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = IntSetting("spark.millrace.broadcastBytes", 16 << 20)
# Maximum rows per task before a key, or a table being grouped, is split across tasks.
ROWS_PER_TASK = IntSetting("spark.millrace.rowsPerTask", 500_000)
# Maximum number of edges a task holds in memory at once.
EDGES_PER_TASK = IntSetting("spark.millrace.edgesPerTask", 300_000)


class TableSize(NamedTuple):
    """A table's row count and total uncompressed size in bytes."""

    rows: int
    row_bytes: int


# Cache of table sizes recorded at write time.
known_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables ``df`` reads, treating unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the source data of ``df`` is small enough for a single task."""
    return estimate_source_bytes(df) <= SMALL_TABLE_BYTES.of(df.sparkSession)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    lengths = [
        F.zeroifnull(F.octet_length(df[field.name].cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(lengths, F.lit(8 + 8 * len(df.columns)).cast("long"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is small enough, on disk and uncompressed, to broadcast."""
    if not is_small(df):
        return False
    stats = known_sizes.get(df)
    size = (
        stats.row_bytes
        if stats
        else df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    )
    return size <= BROADCAST_BYTES.of(df.sparkSession)


def row_count(df: DataFrame) -> int:
    """Return the row count, without running a job if it was recorded at write time."""
    return known_sizes[df].rows if df in known_sizes else df.count()


def rename_columns(df: DataFrame, **new_names: str) -> DataFrame:
    """Rename columns simultaneously, preserving any cached table size."""
    renamed = df.toDF(*(new_names.get(name, name) for name in df.columns))
    if df in known_sizes:
        known_sizes[renamed] = known_sizes[df]
    return renamed


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows it; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if can_broadcast(df) else df


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Mark the build side of a hash join: broadcast if ``can_broadcast``, otherwise shuffle hash.

    This keeps the other side from being sorted, or broadcast based on an inaccurate size estimate.
    ``df`` must have few rows per join key.
    """
    return df.hint("broadcast" if can_broadcast(df) else "shuffle_hash")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops adaptive query execution from coalescing
    partitions that are small but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that uses every core and caps tasks at about ``ROWS_PER_TASK`` rows."""
    spark = df.sparkSession
    min_tasks = math.ceil(row_count(df) / ROWS_PER_TASK.of(spark))
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def ensure_parallelism(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition an underpartitioned input across more cores before expensive per-row work.

    Only inputs with too few row groups to use half the cores are shuffled, never large ones.
    Streams have no size, so the size of the ``sized_like`` table is used instead.
    """
    source = df if sized_like is None else sized_like
    if source.isStreaming:
        return df
    size = estimate_source_bytes(source)
    tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES
    )
    needs_shuffle = (
        size < tasks // 2 * _ROW_GROUP_BYTES and len(source.inputFiles()) < tasks // 2
    )
    return df.repartition(tasks) if needs_shuffle else df
