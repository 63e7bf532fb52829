"""Phrase search over the title and abstract of each publication's latest record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import contains_ignoring_case
from millrace.operators.citations.records import (
    abstract,
    parse_records,
    get_latest_records,
    pub_year,
    title,
)


def search(records: DataFrame, phrase: str, year: int) -> tuple[DataFrame, DataFrame]:
    """Return the latest records that match ``phrase`` and ``year``, and all records without an ID.

    A newer non-matching record must still supersede an older match, so non-matching records are
    included in the deduplication shuffle, but without their text.
    """
    is_hit = (pub_year() == year) & _matches(phrase)
    valid_records, rejected_records = parse_records(
        records, F.when(is_hit, F.col("record")).alias("hit")
    )
    hits = get_latest_records(valid_records, "hit").filter(F.isnotnull("hit"))
    return hits.withColumnRenamed("hit", "record"), rejected_records


def count_hits_per_year(records: DataFrame, phrase: str) -> DataFrame:
    """Count publications, phrase matches and title matches per year."""
    latest = get_latest_records(
        records,
        pub_year(),
        _matches(phrase).alias("is_hit"),
        contains_ignoring_case(title(), phrase).alias("is_title_hit"),
    )
    return latest.groupBy("pub_year").agg(
        F.count("*").alias("citation_count"),
        F.count_if("is_hit").alias("hit_count"),
        F.count_if("is_title_hit").alias("title_hit_count"),
    )


def _matches(phrase: str) -> Column:
    return contains_ignoring_case(title(), phrase) | contains_ignoring_case(
        abstract(), phrase
    )
