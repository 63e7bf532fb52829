"""Data quality profiles of the raw fact table, to review before running any analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import days_between, distinct_sketch, finite_or_null
from millrace.operators.measurements.concepts import CONCEPT_ID, with_concept_name
from millrace.operators.skew import (
    SALT_BUCKETS_COLUMN,
    find_hot_keys,
    with_salt_bucket_count,
)
from millrace.sizing import is_small, estimate_task_count

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000

_READING_KEY = ("person_id", CONCEPT_ID, "measurement_date", "value_as_number")


def deduplicate_readings(measurement: DataFrame) -> DataFrame:
    """Return one row per reading, with its smallest id and its entry and row counts."""
    counts = {"entry_count": F.lit(1), "row_count": F.col("copies")}
    aggs = [F.min("measurement_id").alias("measurement_id"), *map(_sum_or_zero, counts)]
    num_partitions = _parts(measurement)
    df = _entries(measurement, num_partitions).withColumns(counts)
    if num_partitions > 1:
        # Partial aggregation needs no shuffle and reduces even a hot key to one row per partition.
        df = (
            df.groupBy("part", *_READING_KEY)
            .agg(*aggs)
            .repartition(num_partitions, *_READING_KEY)
        )
    return (
        df.groupBy(*_READING_KEY)
        .agg(*aggs)
        .select("measurement_id", *_READING_KEY, *counts)
    )


def profile_quality(measurement: DataFrame, concept: DataFrame) -> DataFrame:
    """Profile each concept id: whether it is known, duplicates, nulls, zeros and max load delay."""
    profile = (
        _entries(measurement, _parts(measurement), "loaded_at")
        .groupBy(CONCEPT_ID)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("entry_count"),
            F.count_if(F.isnull("person_id")).alias("no_person"),
            F.count_if(F.isnull("measurement_date")).alias("no_date"),
            F.count_if(F.isnull("value_as_number")).alias("no_value"),
            F.count_if(F.col("value_as_number") == 0).alias("zero_value"),
            F.max(days_between("measurement_date", F.to_date("loaded_at"))).alias(
                "max_delay_days"
            ),
        )
    )
    return profile.join(
        concept, F.col(CONCEPT_ID) == F.col("concept_id"), "left"
    ).select(
        CONCEPT_ID, F.isnotnull("concept_id").alias("is_known"), *profile.columns[1:]
    )


def approx_persons(measurement: DataFrame, concept: DataFrame) -> DataFrame:
    """Count rows and estimate distinct people per concept using fixed-size HyperLogLog sketches."""
    estimates = (
        measurement.filter(f"person_id IS NOT NULL AND {CONCEPT_ID} IS NOT NULL")
        .groupBy(CONCEPT_ID)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(distinct_sketch("person_id")).alias(
                "person_estimate"
            ),
        )
    )
    return with_concept_name(estimates, concept).select(
        CONCEPT_ID, "concept_name", "row_count", "person_estimate"
    )


def approx_quantiles(measurement: DataFrame) -> DataFrame:
    """Return the exact count, min and max and approximate quantiles of non-zero values by concept."""
    value_col = "value_as_number"
    quantiles = F.percentile_approx(
        value_col, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        measurement.filter(
            F.col(CONCEPT_ID).isNotNull() & (finite_or_null(value_col) != 0)
        )
        .groupBy(CONCEPT_ID)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value_col).alias("min_reading"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max(value_col).alias("max_reading"),
        )
    )


def _parts(measurement: DataFrame) -> int:
    return 1 if is_small(measurement) else estimate_task_count(measurement)


def _entries(
    measurement: DataFrame, num_partitions: int, *extra_cols: str
) -> DataFrame:
    """Return distinct entries with their ``copies`` count, plus ``part`` if ``num_partitions > 1``.

    Nearly every row is distinct, so a task's memory use grows with its row count. Rows are
    therefore hash-partitioned evenly, one partition per task, before grouping. Only hot keys
    (entries with too many duplicates for one task) are pre-aggregated.
    """
    keys = ["measurement_id", *_READING_KEY, *extra_cols]
    copy_count = _sum_or_zero("copies")
    df = measurement.withColumn("value_as_number", finite_or_null("value_as_number"))
    df = df.select(*keys, F.lit(1).alias("copies"))
    if num_partitions == 1:
        return df.groupBy(*keys).agg(copy_count)
    if (hot_keys := find_hot_keys(df, ["measurement_id"])) is not None:
        flagged_df = with_salt_bucket_count(df, hot_keys, ["measurement_id"])
        is_hot = F.col(SALT_BUCKETS_COLUMN) > 1
        hot_entries = flagged_df.filter(is_hot).groupBy(*keys).agg(copy_count)
        df = (
            flagged_df.filter(~is_hot)
            .drop(SALT_BUCKETS_COLUMN)
            .unionByName(hot_entries)
        )
    bucketed_df = df.withColumn(
        "part", F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
    )
    return (
        bucketed_df.repartitionById(num_partitions, "part")
        .groupBy("part", *keys)
        .agg(copy_count)
    )


def _sum_or_zero(count: str) -> Column:
    return F.zeroifnull(F.sum(count)).alias(count)
