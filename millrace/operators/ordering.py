"""Row numbers, running totals and lags that avoid sorting an entire group in a single task.

A window function shuffles each group to one task. These operators instead range-partition
oversized groups into consecutive blocks. Each block is processed independently and gets the state
of the preceding blocks from a summary table with one row per block.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.values import constant
from millrace.operators.skew import (
    SALT_BUCKETS_COLUMN,
    find_hot_keys,
    max_salt_buckets,
    with_salt_bucket_count,
)
from millrace.scratch import materialize

_BLOCK = "_block"


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, treating nulls in ``order_by`` as earliest.

    Uses an aggregation so that hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def filter_newer_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or a greater ``order_by`` than the existing row.

    Both inputs must have one row per key.
    """
    versions = existing.select(*keys, F.struct(*order_by).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
    return (
        incoming.join(versions, list(keys), "left")
        .filter(is_newer)
        .select(*incoming.columns)
    )


def with_position(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row number in the given sort order."""
    blocks = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _BLOCK: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a block, so one offset per shuffle partition removes the gaps.
    block_stats = sorted(
        blocks.groupBy(_BLOCK).agg(F.count("*"), F.min(output_col)).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 0)
    rows_before = 0
    for block, size, first_id in block_stats:
        offsets[block] = rows_before - first_id
        rows_before += size
    offset = constant(offsets, "array<bigint>")[F.col(_BLOCK)]
    return blocks.select(*df.columns, (F.col(output_col) + offset).alias(output_col))


def with_offset(
    df: DataFrame, amount_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer column. ``order_by`` must be unique."""
    blocks = materialize(
        df.repartitionByRange(*order_by).withColumn(_BLOCK, F.spark_partition_id())
    )
    totals = dict(blocks.groupBy(_BLOCK).agg(F.sum(amount_col)).collect())
    offsets = [
        0,
        *accumulate(totals.get(block, 0) for block in range(max(totals, default=0))),
    ]
    offset = constant(offsets, "array<bigint>")[F.col(_BLOCK)]
    local_sum = F.sum(amount_col).over(
        _preceding_frame(Window.partitionBy(_BLOCK).orderBy(*order_by))
    )
    return blocks.select(
        *df.columns, (F.zeroifnull(local_sum) + offset).alias(output_col)
    )


def with_batches(df: DataFrame, order_by: Sequence[str], batch_size: int) -> DataFrame:
    """Add ``position`` and a zero-based ``batch_no`` for every ``batch_size`` consecutive rows."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one row.")
    return with_position(df, order_by).withColumn(
        "batch_no", F.expr(f"position div {batch_size:d}")
    )


def collect_batch_values(value_col: str) -> Column:
    """Collect a column's values for one ``with_batches`` batch into an array ordered by position."""
    return F.sort_array(F.collect_list(F.struct("position", value_col)))[value_col]


def rank_descending(df: DataFrame, total_col: str) -> DataFrame:
    """Sort descending by an integer total and add its rank as ``place``. Ties share a rank.

    Only the distinct totals are ranked in a single task. The absolute values of k distinct totals
    sum to at least k * k / 4, so even 10**13 counted items produce only a few million of them.
    """
    tie_counts = df.groupBy(total_col).agg(F.count("*").alias("tied"))
    rows_before = F.sum("tied").over(Window.orderBy(F.desc(total_col))) - F.col("tied")
    ranks = tie_counts.select(total_col, (rows_before + 1).alias("place"))
    # Both sides of this join are shuffled, so AQE knows their sizes and either broadcasts the
    # ranks or splits the skewed partitions. Sorting on all columns spreads ties across partitions.
    return (
        df.join(ranks, total_col)
        .select(*df.columns, "place")
        .orderBy("place", *df.columns)
    )


def with_exclusive_running_total(
    df: DataFrame,
    amount: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group (0 for the first row)."""
    return _with_prefix_scan(
        df,
        group_by,
        order_by,
        output_col,
        of_rows=lambda window: F.sum(amount).over(_preceding_frame(window)),
        of_block=F.sum(amount),
        of_blocks=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        merge=lambda local_sum, carry: F.zeroifnull(local_sum) + F.zeroifnull(carry),
    )


def with_lag(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of ``columns`` from the previous row in each group (null for the first row)."""
    values = F.struct(*columns)
    return _with_prefix_scan(
        df,
        group_by,
        order_by,
        output_col,
        of_rows=lambda window: F.lag(values).over(window),
        of_block=F.max_by(values, F.struct(*order_by)),
        of_blocks=lambda summary, window: F.lag(summary).over(window),
        merge=F.coalesce,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_prefix_scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    of_rows: Callable[[WindowSpec], Column],
    of_block: Column,
    of_blocks: Callable[[Column, WindowSpec], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a column computed from a group's preceding rows. ``order_by`` must be unique per group.

    ``of_rows`` scans the preceding rows within a block, and ``of_block`` aggregates a block into a
    summary. ``of_blocks`` scans the summaries of the preceding blocks, and ``merge`` combines the
    block-local result with the value carried over from those blocks.
    """

    def scan_within(*partition_cols: str) -> Column:
        return of_rows(Window.partitionBy(*partition_cols).orderBy(*order_by))

    unsplit_scan = merge(scan_within(*group_by), F.lit(None)).alias(output_col)
    hot_keys = find_hot_keys(df, group_by)
    if hot_keys is None:
        return df.select(*df.columns, unsplit_scan)

    annotated = with_salt_bucket_count(df, hot_keys, group_by)
    block_count = min(
        hot_keys.agg(F.sum(SALT_BUCKETS_COLUMN)).first()[0],
        max_salt_buckets(df.sparkSession),
    )
    blocks = materialize(
        annotated.filter(F.col(SALT_BUCKETS_COLUMN) > 1)
        .repartitionByRange(block_count, *group_by, *order_by)
        .withColumn(_BLOCK, F.spark_partition_id())
    )
    # Small enough to broadcast: at most one row per hot group plus one per block.
    block_prefixes = (
        blocks.groupBy(*group_by, _BLOCK)
        .agg(of_block.alias("summary"))
        .select(
            F.struct(*group_by, _BLOCK).alias("_piece"),
            of_blocks(
                F.col("summary"), Window.partitionBy(*group_by).orderBy(_BLOCK)
            ).alias("_far"),
        )
    )
    hot_rows = blocks.join(
        F.broadcast(block_prefixes), F.struct(*group_by, _BLOCK) == F.col("_piece")
    ).select(
        *df.columns,
        merge(scan_within(*group_by, _BLOCK), F.col("_far")).alias(output_col),
    )
    return (
        annotated.filter(F.col(SALT_BUCKETS_COLUMN) == 1)
        .select(*df.columns, unsplit_scan)
        .unionByName(hot_rows)
    )
