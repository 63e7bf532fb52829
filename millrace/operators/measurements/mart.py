"""Reconcile the denormalized mart with its source fact table.

The mart has no primary key, so readings are matched on person, lower-cased concept name, date and
value, using null-safe equality. The two sides are unioned and grouped rather than joined: that
takes one shuffle, and partial aggregation collapses duplicates before it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import finite_or_null
from millrace.operators.measurements.concepts import CONCEPT_ID, with_concept_name
from millrace.scratch import materialize

_READING_KEY = ("person_id", "folded_name", "measurement_date", "value_as_number")


def reconcile(mart: DataFrame, measurement: DataFrame, concept: DataFrame) -> DataFrame:
    """Count matched, mart-only and source-only readings per lower-cased concept name."""
    presence_flags = (
        _union_mart_and_source(mart, with_concept_name(measurement, concept))
        .groupBy(*_READING_KEY)
        .agg(
            F.bool_or("from_mart").alias("mart"),
            F.bool_or(~F.col("from_mart")).alias("source"),
        )
    )
    return presence_flags.groupBy(F.col("folded_name").alias("concept_name")).agg(
        F.count_if(F.col("mart") & F.col("source")).alias("in_both"),
        F.count_if(~F.col("source")).alias("mart_only"),
        F.count_if(~F.col("mart")).alias("source_only"),
    )


def find_missing_readings(
    mart: DataFrame, measurement: DataFrame, concept: DataFrame
) -> DataFrame:
    """Return source readings missing from the mart, limited to the concept names it contains.

    Readings without a person or date are excluded. The rest are deduplicated to their smallest id.
    """
    lowercase_name = F.lower("concept_name")
    mart_names = mart.select(lowercase_name.alias("folded_name")).distinct()
    mart_concepts = materialize(
        concept.join(mart_names, lowercase_name == F.col("folded_name"), "left_semi")
    )
    valid_readings = measurement.filter(
        "person_id IS NOT NULL AND measurement_date IS NOT NULL"
    )
    missing_readings = (
        _union_mart_and_source(
            mart, with_concept_name(valid_readings, mart_concepts, "inner")
        )
        .groupBy(*_READING_KEY)
        .agg(
            F.bool_or("from_mart").alias("in_mart"),
            F.min("measurement_id").alias("measurement_id"),
            F.min_by(CONCEPT_ID, "measurement_id").alias(CONCEPT_ID),
        )
        .filter(~F.col("in_mart"))
    )
    return with_concept_name(missing_readings, mart_concepts).select(
        "measurement_id",
        "person_id",
        "concept_name",
        "value_as_number",
        "measurement_date",
    )


def _union_mart_and_source(mart: DataFrame, source: DataFrame) -> DataFrame:
    return (
        mart.withColumn("from_mart", F.lit(True))
        .unionByName(
            source.withColumn("from_mart", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                "folded_name": F.lower("concept_name"),
                "value_as_number": finite_or_null("value_as_number"),
            }
        )
    )
