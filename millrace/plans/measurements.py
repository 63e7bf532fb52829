"""Clinical measurement queries: change from baseline, time series, data quality and models."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.values import DateMode
from millrace.jobs import measurements as jobs
from millrace.operators.measurements import (
    baselines,
    concepts,
    mart,
    models,
    quality,
    series,
)
from millrace.operators.measurements.concepts import BODY_WEIGHT
from millrace.scratch import new_folder
from millrace.sources.tables import read_table, read_tables, table_path


def weight_change_from_baseline(
    spark: SparkSession,
    data_dir: str,
    name: str = BODY_WEIGHT,
    phrase: str = BODY_WEIGHT,
    date_mode: DateMode = "calendar",
) -> DataFrame:
    """Return each person's distinct non-zero changes from their first weight, with days elapsed."""
    return baselines.compute_change_from_baseline(
        *_read_all_tables(spark, data_dir), name, phrase, date_mode
    )


def weight_change_numeric_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes from baseline, subtracting dates as YYYYMMDD integers to match MySQL."""
    return weight_change_from_baseline(spark, data_dir, date_mode="numeric")


def weight_change_by_period(
    spark: SparkSession, data_dir: str, period_days: int = 90
) -> DataFrame:
    """Summarize the cohort's changes from baseline by follow-up period."""
    return baselines.summarize_changes_by_period(
        weight_change_from_baseline(spark, data_dir), period_days
    )


def weight_change_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum absolute weight change from baseline per person and year, if non-zero."""
    return baselines.find_years_with_change(*_read_all_tables(spark, data_dir))


def baseline_measurements(
    spark: SparkSession, data_dir: str, name: str = BODY_WEIGHT
) -> DataFrame:
    """Return all data mart rows for a concept on each person's earliest measurement date."""
    return baselines.get_baseline_measurements(
        read_table(spark, data_dir, "dm_measurements"), name
    )


def baseline_followup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's valid readings before, on and after their baseline date."""
    return baselines.compute_followup_coverage(*_read_all_tables(spark, data_dir))


def concept_measurements(
    spark: SparkSession, data_dir: str, phrase: str = BODY_WEIGHT
) -> DataFrame:
    """Return the measurements whose concept name contains ``phrase``."""
    return concepts.filter_measurements_by_concept(
        *_read_source_tables(spark, data_dir), phrase
    )


def first_to_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from first to last value per person and measurement concept."""
    return series.compute_first_to_last_change(*_read_source_tables(spark, data_dir))


def weight_successive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between each person's consecutive weight readings."""
    return series.compute_successive_changes(_read_weights(spark, data_dir))


def weight_trend_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's annual weight change by least-squares linear regression."""
    return series.fit_weight_trends(_read_weights(spark, data_dir))


def weight_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's actual and predicted last weight, training with 20% of people held out."""
    return jobs.train_forecast(
        _read_weights(spark, data_dir), new_folder(spark, "weight-forecast")
    )


def weight_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign people to four clusters by starting weight and weight change."""
    return models.cluster_trajectories(_read_weights(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched readings between the mart and its source, per concept name."""
    return mart.reconcile(*_read_all_tables(spark, data_dir))


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a working copy of the mart and return the appended readings."""
    mart_table = jobs.open_mart(spark, new_folder(spark, "mart"))
    mart_table.start_from(table_path(data_dir, "dm_measurements"))
    return jobs.refresh_mart(mart_table, *_read_source_tables(spark, data_dir))


def measurement_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and re-entered readings, with row and entry counts for each."""
    return quality.deduplicate_readings(read_table(spark, data_dir, "measurement"))


def measurement_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile redeliveries, missing fields, placeholder values and load delay per concept ID."""
    return quality.profile_quality(*_read_source_tables(spark, data_dir))


def approx_persons_per_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct person count per measurement concept."""
    return quality.approx_persons(*_read_source_tables(spark, data_dir))


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles per measurement concept."""
    return quality.approx_quantiles(read_table(spark, data_dir, "measurement"))


def _read_source_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "measurement", "concept")


def _read_all_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "dm_measurements", "measurement", "concept")


def _read_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_weight_readings(*_read_source_tables(spark, data_dir))
