"""Compare weight readings with each person's earliest weight in the mart.

The two sides are filtered differently: baselines by an exact match on ``concept_name`` in the mart,
readings by a substring match of ``phrase`` against the concept names of the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import equals_ignoring_case
from millrace.functions.values import DateMode, days_between, finite_or_null
from millrace.operators.measurements.concepts import (
    BODY_WEIGHT,
    filter_measurements_by_concept,
)
from millrace.operators.skew import lookup_join, many_to_many_join
from millrace.scratch import materialize


def get_baseline_measurements(
    mart: DataFrame, concept_name: str = BODY_WEIGHT
) -> DataFrame:
    """Return each person's earliest rows for the concept, keeping ties, duplicates and null values."""
    dated_rows = _get_dated_rows(mart, concept_name)
    earliest_dates = dated_rows.groupBy("person_id").agg(
        F.min("measurement_date").alias("measurement_date")
    )
    return lookup_join(
        dated_rows, earliest_dates, ["person_id", "measurement_date"], "left_semi"
    )


def get_baseline_values(mart: DataFrame, concept_name: str = BODY_WEIGHT) -> DataFrame:
    """Return each person's distinct non-missing ``baseline`` values with their ``baseline_date``."""
    return (
        get_baseline_measurements(mart, concept_name)
        .filter(finite_or_null("weight").isNotNull())
        .withColumnsRenamed({"measurement_date": "baseline_date", "weight": "baseline"})
        .distinct()
    )


def compute_change_from_baseline(
    mart: DataFrame,
    measurement: DataFrame,
    concept: DataFrame,
    concept_name: str = BODY_WEIGHT,
    phrase: str = BODY_WEIGHT,
    date_mode: DateMode = "calendar",
) -> DataFrame:
    """Return the distinct ``(person_id, weight_change, days_between)`` of all non-zero changes.

    Every reading is compared with each of the person's tied baselines. ``days_between`` is negative
    for readings before the baseline and null for undated readings.
    """
    baselines = materialize(get_baseline_values(mart, concept_name))
    return compute_change_from_stored_baselines(
        baselines, measurement, concept, phrase, date_mode
    )


def compute_change_from_stored_baselines(
    baselines: DataFrame,
    measurement: DataFrame,
    concept: DataFrame,
    phrase: str = BODY_WEIGHT,
    date_mode: DateMode = "calendar",
) -> DataFrame:
    """Like ``compute_change_from_baseline``, but using stored ``get_baseline_values`` output."""
    readings = _get_valid_readings(measurement, concept, phrase).drop("measurement_id")
    return (
        many_to_many_join(materialize(readings.distinct()), baselines, ["person_id"])
        .select(
            "person_id",
            (F.col("reading") - F.col("baseline")).alias("weight_change"),
            days_between("baseline_date", "measurement_date", date_mode).alias(
                "days_between"
            ),
        )
        .filter(F.col("weight_change") != 0)
        .distinct()
    )


def summarize_changes_by_period(changes: DataFrame, period_days: int = 90) -> DataFrame:
    """Summarize the dated rows of ``compute_change_from_baseline`` by follow-up period.

    Periods are numbered from 0 at the baseline, so the day before it falls in period -1.
    """
    return (
        changes.filter(F.col("days_between").isNotNull())
        .groupBy(F.floor(F.col("days_between") / period_days).alias("period_no"))
        .agg(
            F.count_distinct("person_id").alias("person_count"),
            F.count("*").alias("change_count"),
            F.count_if(F.col("weight_change") < 0).alias("loss_count"),
            F.avg("weight_change").alias("mean_change"),
        )
    )


def find_years_with_change(
    mart: DataFrame,
    measurement: DataFrame,
    concept: DataFrame,
    concept_name: str = BODY_WEIGHT,
    phrase: str = BODY_WEIGHT,
) -> DataFrame:
    """Return the calendar years in which any of a person's readings differs from a baseline.

    Baseline-reading pairs are counted without a many-to-many join: the maximum difference can
    always be derived from the minimum and maximum of each side.
    """
    baseline_stats = (
        get_baseline_values(mart, concept_name)
        .groupBy("person_id")
        .agg(
            F.count("*").alias("baselines"),
            F.min("baseline").alias("least_baseline"),
            F.max("baseline").alias("greatest_baseline"),
        )
    )
    yearly_stats = (
        _get_valid_readings(measurement, concept, phrase)
        .filter(F.col("measurement_date").isNotNull())
        .distinct()
        .groupBy("person_id", F.year("measurement_date").alias("reading_year"))
        .agg(
            F.count("*").alias("readings"),
            F.min("reading").alias("least_reading"),
            F.max("reading").alias("greatest_reading"),
        )
    )
    max_gain = F.col("greatest_reading") - F.col("least_baseline")
    max_loss = F.col("greatest_baseline") - F.col("least_reading")
    return (
        yearly_stats.join(baseline_stats, "person_id")
        .select(
            "person_id",
            "reading_year",
            (F.col("readings") * F.col("baselines")).alias("pair_count"),
            F.greatest(max_gain, max_loss).alias("max_abs_change"),
        )
        .filter(F.col("max_abs_change") > 0)
    )


def compute_followup_coverage(
    mart: DataFrame,
    measurement: DataFrame,
    concept: DataFrame,
    concept_name: str = BODY_WEIGHT,
    phrase: str = BODY_WEIGHT,
) -> DataFrame:
    """For each person with a baseline, count the valid readings before, on and after its date."""
    baseline_dates = (
        _get_dated_rows(mart, concept_name)
        .groupBy("person_id")
        .agg(F.min("measurement_date").alias("baseline_date"))
    )
    # Pre-aggregate to one row per person and day to bound the number of rows per join key.
    daily_counts = (
        _get_valid_readings(measurement, concept, phrase)
        .groupBy("person_id", "measurement_date")
        .agg(F.count_distinct("measurement_id").alias("readings"))
    )
    days = days_between("baseline_date", "measurement_date")
    period_conditions = {
        "before": days < 0,
        "on": days == 0,
        "after": days > 0,
        "undated": days.isNull(),
    }
    return (
        baseline_dates.join(daily_counts, "person_id", "left")
        .groupBy("person_id", "baseline_date")
        .agg(
            *[
                F.zeroifnull(F.sum(F.when(condition, F.col("readings")))).alias(
                    f"readings_{period}"
                )
                for period, condition in period_conditions.items()
            ],
            F.max(F.when(period_conditions["after"], days)).alias("followup_days"),
        )
    )


def _get_dated_rows(mart: DataFrame, concept_name: str) -> DataFrame:
    return (
        mart.filter(equals_ignoring_case("concept_name", concept_name))
        .filter("person_id IS NOT NULL AND measurement_date IS NOT NULL")
        .select(
            "person_id", "measurement_date", F.col("value_as_number").alias("weight")
        )
    )


def _get_valid_readings(
    measurement: DataFrame, concept: DataFrame, phrase: str
) -> DataFrame:
    # A value of 0 is a placeholder for a reading that wasn't taken.
    valid_readings = measurement.filter(
        F.col("person_id").isNotNull() & (finite_or_null("value_as_number") != 0)
    )
    return filter_measurements_by_concept(valid_readings, concept, phrase).select(
        "measurement_id",
        "person_id",
        "measurement_date",
        F.col("value_as_number").alias("reading"),
    )
