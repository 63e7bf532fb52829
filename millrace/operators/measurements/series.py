"""Per-person time series of readings, ordered by date and then by ``measurement_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import days_between, finite_or_null
from millrace.operators.measurements.concepts import (
    BODY_WEIGHT,
    CONCEPT_ID,
    find_concept_ids_by_name,
    with_concept_name,
)
from millrace.operators.ordering import with_lag
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize_if_large

READING_ORDER = ("measurement_date", "measurement_id")
DAYS_PER_YEAR = 365
# A yearly slope below this is floating-point noise on a flat series.
FLAT_SLOPE_TOLERANCE = 1e-6


def get_weight_readings(
    measurement: DataFrame, concept: DataFrame, concept_name: str = BODY_WEIGHT
) -> DataFrame:
    """Return the positive readings of the named concept that have a non-null person and date.

    Redelivered rows are not deduplicated. ``measurement`` may be a streaming DataFrame.
    """
    valid_readings = (
        measurement.filter("person_id IS NOT NULL AND measurement_date IS NOT NULL")
        .filter(finite_or_null("value_as_number") > 0)
        .select(
            CONCEPT_ID,
            "measurement_id",
            "person_id",
            "measurement_date",
            "value_as_number",
        )
    )
    matched_readings = lookup_join(
        valid_readings,
        find_concept_ids_by_name(concept, concept_name),
        [CONCEPT_ID],
        "left_semi",
    )
    return matched_readings.drop(CONCEPT_ID).withColumnRenamed(
        "value_as_number", "weight"
    )


def aggregate_first_and_last(
    readings: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's ``first`` and ``last`` reading as structs, plus any extra aggregates.

    Duplicate readings don't affect either struct. ``readings`` may be a streaming DataFrame.
    """
    reading = F.struct(*READING_ORDER, value_col)
    first_and_last = [F.min(reading).alias("first"), F.max(reading).alias("last")]
    return readings.groupBy(*group_cols).agg(*first_and_last, *extra_aggs)


def compute_first_to_last_change(
    measurement: DataFrame, concept: DataFrame
) -> DataFrame:
    """Return the first and last non-zero value and their difference per person and concept."""
    group_cols = ["person_id", CONCEPT_ID]
    readings = (
        measurement.filter(finite_or_null("value_as_number") != 0)
        .select(*group_cols, *READING_ORDER, "value_as_number")
        .dropna()
        .distinct()
    )
    first_and_last = aggregate_first_and_last(
        readings, group_cols, "value_as_number", F.count("*").alias("reading_count")
    )
    return with_concept_name(first_and_last, concept).select(
        *group_cols,
        "concept_name",
        "reading_count",
        F.col("first.measurement_date").alias("first_date"),
        F.col("first.value_as_number").alias("first_reading"),
        F.col("last.measurement_date").alias("last_date"),
        F.col("last.value_as_number").alias("last_reading"),
        (F.col("last.value_as_number") - F.col("first.value_as_number")).alias(
            "value_change"
        ),
        days_between("first.measurement_date", "last.measurement_date").alias(
            "days_between"
        ),
    )


def get_baseline_and_latest(weights: DataFrame) -> DataFrame:
    """Return each person's first and last weight, and the change between them."""
    return aggregate_first_and_last(weights, ["person_id"], "weight").select(
        "person_id",
        F.col("first.measurement_date").alias("baseline_date"),
        F.col("first.weight").alias("baseline_weight"),
        F.col("last.measurement_date").alias("latest_date"),
        F.col("last.weight").alias("latest_weight"),
        (F.col("last.weight") - F.col("first.weight")).alias("weight_change"),
    )


def compute_successive_changes(weights: DataFrame) -> DataFrame:
    """Return each weight with the change and days elapsed since the person's previous reading."""
    distinct_weights = materialize_if_large(weights.distinct())
    lagged_weights = with_lag(
        distinct_weights,
        ["measurement_date", "weight"],
        ["person_id"],
        READING_ORDER,
        "previous",
    )
    return lagged_weights.select(
        *weights.columns,
        (F.col("weight") - F.col("previous.weight")).alias("weight_change"),
        days_between("previous.measurement_date", "measurement_date").alias(
            "days_between"
        ),
    )


def fit_weight_trends(weights: DataFrame) -> DataFrame:
    """Fit a least-squares trend line for each person weighed on two or more dates.

    The fit uses mergeable moments, so no task has to collect a full series.
    """
    epoch_day = F.unix_date("measurement_date")
    fits = (
        weights.distinct()
        .groupBy("person_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("measurement_date").alias("first_date"),
            F.max("measurement_date").alias("last_date"),
            F.avg(epoch_day).alias("mean_day"),
            F.avg("weight").alias("mean_weight"),
            F.regr_slope("weight", epoch_day).alias("daily_change"),
        )
        .filter(F.col("first_date") < F.col("last_date"))
    )
    days_to_mean = F.col("mean_day") - F.unix_date("first_date")
    yearly_slope = F.col("daily_change") * DAYS_PER_YEAR
    return fits.select(
        "person_id",
        "reading_count",
        "first_date",
        (F.col("mean_weight") - F.col("daily_change") * days_to_mean).alias(
            "fitted_start"
        ),
        F.when(F.abs(yearly_slope) < FLAT_SLOPE_TOLERANCE, 0.0)
        .otherwise(yearly_slope)
        .alias("yearly_change"),
    )
