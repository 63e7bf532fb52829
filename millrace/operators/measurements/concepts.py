"""Filter and enrich measurements using the concept vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import contains_ignoring_case, equals_ignoring_case
from millrace.operators.skew import lookup_join

BODY_WEIGHT = "body weight"
CONCEPT_ID = "measurement_concept_id"


def with_concept_name(
    df: DataFrame, concept: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``concept_name``, which is null for a null or unknown concept id."""
    return lookup_join(
        df, concept.select(_concept_id(), "concept_name"), [CONCEPT_ID], how
    )


def filter_measurements_by_concept(
    measurement: DataFrame, concept: DataFrame, phrase: str = BODY_WEIGHT
) -> DataFrame:
    """Return the measurements whose concept name contains ``phrase``, adding ``concept_name``."""
    matching_concepts = concept.filter(contains_ignoring_case("concept_name", phrase))
    return with_concept_name(measurement, matching_concepts, "inner").select(
        "measurement_id",
        "person_id",
        "concept_name",
        "value_as_number",
        "measurement_date",
    )


def find_concept_ids_by_name(concept: DataFrame, concept_name: str) -> DataFrame:
    """Return the ids of all concepts whose name equals ``concept_name``, ignoring case."""
    return concept.filter(equals_ignoring_case("concept_name", concept_name)).select(
        _concept_id()
    )


def _concept_id() -> Column:
    return F.col("concept_id").alias(CONCEPT_ID)
