"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which excludes the common case of joining a DataFrame to an aggregate of itself. These
helpers don't rely on AQE.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.scratch import materialize, measured
from millrace.sizing import (
    ROWS_PER_TASK,
    broadcast_if_small,
    can_broadcast,
    is_small,
    known_sizes,
    row_count,
    get_shuffle_partitions,
)

# Caps the broadcast size. Any key past this limit has under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key that fills exactly one task.
_SAMPLES_PER_TASK = 200
# A key is common if it appears at least twice in a sample of this fraction of the rows.
_COMMON_SAMPLE_FRACTION = 1 / 256

SALT_BUCKETS_COLUMN = "_parts"


def max_salt_buckets(spark: SparkSession) -> int:
    """Return a salt bucket count large enough to load all shuffle partitions evenly."""
    return 4 * get_shuffle_partitions(spark)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed the target rows per task, or ``None`` if there are none.

    Counts are estimated from a sample. They affect only partitioning, never the query result.
    Streams can't be sampled; their micro-batch size bounds the rows per key instead.
    """
    if df.isStreaming or is_small(df):
        return None
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    bucket_count = F.least(F.ceil("_tasks"), F.lit(max_salt_buckets(df.sparkSession)))
    hot_keys = materialize(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / (fraction * rows_per_task)).alias("_tasks"))
        .filter(F.col("_tasks") > 1)
        .orderBy(F.desc("_tasks"))
        .limit(MAX_HOT_KEYS)
        .select(
            F.struct(*keys).alias("_hot_key"), bucket_count.alias(SALT_BUCKETS_COLUMN)
        )
    )
    return None if hot_keys.isEmpty() else hot_keys


def with_salt_bucket_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the number of salt buckets for each row's key (1 unless the key is hot)."""
    # Struct comparison is null-safe, so a null key can also match as hot.
    joined = df.join(
        F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
    )
    return joined.select(
        *df.columns,
        F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1)).alias(SALT_BUCKETS_COLUMN),
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise, hot keys are salted
    across several tasks and their lookup rows are replicated for each salt value.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join can't be {how!r}.")
    if (lookup in known_sizes or not is_small(df)) and can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, find_hot_keys(df, keys), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting the keys from ``find_hot_keys`` across several tasks."""
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    # The salt is deterministic across task retries. Hashing the partition ID spreads duplicates.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(
        F.xxhash64(*hashable_cols, F.spark_partition_id()), F.col(SALT_BUCKETS_COLUMN)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS_COLUMN) - 1))
    salted = (
        with_salt_bucket_count(df, hot_keys, keys)
        .withColumn("_salt", salt)
        .drop(SALT_BUCKETS_COLUMN)
    )
    replicated = (
        with_salt_bucket_count(lookup, hot_keys, keys)
        .withColumn("_salt", all_salts)
        .drop(SALT_BUCKETS_COLUMN)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_aggregates(df: DataFrame, keys: list[str], **aggregates: Column) -> DataFrame:
    """Add per-key numeric aggregates to each row of a materialized table with non-null keys.

    When most keys are rare, this shuffles half as much data as aggregating and joining back. Rare
    keys use a window. The most common keys, found by sampling, are aggregated and broadcast
    instead, so their rows are not shuffled.
    """
    sample_counts = (
        df.select(keys).sample(_COMMON_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    )
    common_keys = (
        sample_counts.filter("count > 1").orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    common_rows = df.join(F.broadcast(common_keys), keys, "left_semi")
    common_aggs = measured(common_rows.groupBy(keys).agg(*agg_exprs))
    window_exprs = {
        name: expr.over(Window.partitionBy(keys)) for name, expr in aggregates.items()
    }
    if not row_count(common_aggs):
        return df.withColumns(window_exprs)
    rare_rows = df.join(F.broadcast(common_aggs), keys, "left_anti").withColumns(
        window_exprs
    )
    return rare_rows.unionByName(df.join(F.broadcast(common_aggs), keys))


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    A key's cost is the product of its row counts on the two sides. Keys too costly for one task
    are split into a grid of tiles, and each input row is replicated along one row or column of
    that grid. Both inputs are scanned twice and should not contain duplicate rows.
    """
    spark = left.sparkSession
    pairs_per_task = ROWS_PER_TASK.of(spark)
    tile_side = max(1, math.isqrt(pairs_per_task))
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            F.count_if("_is_left").alias("_down"),
            F.count_if(~F.col("_is_left")).alias("_across"),
        )
        .filter(F.col("_down").cast("double") * F.col("_across") > pairs_per_task)
        .withColumns(
            {name: F.ceil(F.col(name) / tile_side) for name in ("_down", "_across")}
        )
    )
    if grid_sizes.isEmpty():
        return left.join(right, list(keys))
    grid_sizes = broadcast_if_small(grid_sizes)
    tile_keys = [*keys, "_down", "_across"]

    def assign_tiles(df: DataFrame, hash_axis: str, replication_axis: str) -> DataFrame:
        return (
            df.join(grid_sizes, list(keys), "left")
            .fillna(1, [hash_axis, replication_axis])
            .withColumn(hash_axis, F.pmod(F.xxhash64(*df.columns), F.col(hash_axis)))
            .withColumn(
                replication_axis,
                F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
            )
            .repartition(get_shuffle_partitions(spark), *tile_keys)
        )

    joined = assign_tiles(left, "_down", "_across").join(
        assign_tiles(right, "_across", "_down"), tile_keys
    )
    return joined.drop("_down", "_across")
