"""Parse MEDLINE responses into records and deduplicate to the latest record per publication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import medline
from millrace.operators.ordering import (
    collect_batch_values,
    get_latest_rows,
    with_batches,
)
from millrace.scratch import materialize
from millrace.sizing import ensure_parallelism

# Sort keys that determine the latest record for an ID.
RECORD_ORDER = ("fetched_at", "fetch_id", "record_no")
# Number of IDs per service request, and of rows per exported statement.
BATCH_SIZE = 100


def title() -> Column:
    """Extract the title from a ``split_records`` row."""
    return medline.first_value(F.col("record"), "TI").alias("title")


def abstract() -> Column:
    """Extract the abstract from a ``split_records`` row."""
    return medline.first_value(F.col("record"), "AB").alias("abstract")


def pub_year() -> Column:
    """Extract the publication year from a ``split_records`` row."""
    return medline.publication_year(F.col("record")).alias("pub_year")


def keywords() -> Column:
    """Extract the raw author keywords from a ``split_records`` row."""
    return medline.all_values(F.col("record"), "OT").alias("keywords")


def split_records(fetches: DataFrame) -> DataFrame:
    """Split responses into one row per record.

    Each row has the fetch metadata, a 1-based ``record_no``, the ``pmid`` and the ``record`` text.
    A response may span several input rows, each with a ``records_before`` offset.
    """
    offset = (
        F.col("records_before") if "records_before" in fetches.columns else F.lit(0)
    )
    indexed_records = F.posexplode(medline.records("medline")).alias("index", "record")
    exploded = ensure_parallelism(fetches).select("*", indexed_records)
    return exploded.select(
        "fetch_id",
        "fetched_at",
        (offset + F.col("index").cast("long") + 1).alias("record_no"),
        medline.record_id(F.col("record")).alias("pmid"),
        "record",
    )


def without_id(records: DataFrame) -> DataFrame:
    """Return the records with no ``pmid``, for quarantine."""
    return records.filter(F.isnull("pmid")).select("fetch_id", "record_no", "record")


def parse_records(records: DataFrame, *columns: Column) -> tuple[DataFrame, DataFrame]:
    """Parse once, returning ``columns`` for records with an ID, and the ``without_id`` rows."""
    rejected_text = F.when(F.isnull("pmid"), F.col("record")).alias("record")
    parsed = materialize(records.select("pmid", *RECORD_ORDER, *columns, rejected_text))
    return parsed.filter(F.isnotnull("pmid")).drop("record"), without_id(parsed)


def get_latest_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns from the latest record for each ID.

    The columns are projected first to avoid shuffling the full record text.
    """
    valid_records = records.filter(F.isnotnull("pmid")).select(
        "pmid", *RECORD_ORDER, *columns
    )
    return get_latest_rows(valid_records, ["pmid"], RECORD_ORDER)


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode each record into one row per field, with a 1-based ``field_no``."""
    exploded = records.select(
        "fetch_id",
        "record_no",
        F.posexplode(medline.fields(F.col("record"))).alias("index", "field"),
    )
    field_no = (F.col("index").cast("long") + 1).alias("field_no")
    return exploded.select("fetch_id", "record_no", field_no, "field.*")


def build_full_records(records: DataFrame) -> DataFrame:
    """Return each record's source keys and a ``fields`` map from each tag to all its values."""
    parsed = records.select(
        "fetch_id", "record_no", medline.fields(F.col("record")).alias("fields")
    )
    return parsed.withColumn("fields", medline.values_by_tag(F.col("fields")))


def to_keyword_records(full_records: DataFrame) -> DataFrame:
    """Select ``PMID`` and ``OT`` from ``build_full_records`` output. ``OT`` defaults to empty."""
    return full_records.select(
        F.col("fields")["PMID"][0].alias("PMID"),
        F.coalesce(F.col("fields")["OT"], F.array()).alias("OT"),
    )


def batch_ids(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Sort the distinct IDs lexicographically and split them into consecutive batches."""
    ids = records.filter(F.isnotnull("pmid")).select("pmid").distinct()
    return (
        with_batches(ids, ["pmid"], batch_size)
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("id_count"),
            F.min("pmid").alias("first_id"),
            F.max("pmid").alias("last_id"),
            F.array_join(collect_batch_values("pmid"), ",").alias("id_list"),
        )
    )


def audit_fetches(fetches: DataFrame) -> DataFrame:
    """Count records, records with missing fields, distinct IDs and malformed lines per response.

    This shuffles only when ``records_before`` is present, as responses may then span several rows.
    """
    text = F.coalesce("medline", F.lit(""))
    record_summaries = F.transform(
        medline.records(text),
        lambda record: F.struct(
            medline.record_id(record).alias("id"),
            medline.publication_year(record).alias("year"),
            F.when(medline.has_field(record, "OT"), True).alias("keywords"),
        ),
    )

    def get_non_null_values(field: str) -> Column:
        return F.array_compact(f"facts.{field}")

    counts = {
        "record_count": F.size("facts"),
        **{
            f"without_{field}": F.size("facts") - F.size(get_non_null_values(field))
            for field in ("id", "year", "keywords")
        },
        "distinct_ids": F.size(F.array_distinct(get_non_null_values("id"))),
        "stray_lines": medline.count_malformed_lines(text),
    }
    columns = [count.cast("long").alias(name) for name, count in counts.items()]
    parsed = ensure_parallelism(fetches).withColumn("facts", record_summaries)
    if "records_before" not in fetches.columns:
        return parsed.select("fetch_id", *columns)
    ids = parsed.select("fetch_id", F.explode(get_non_null_values("id"))).distinct()
    return (
        parsed.select("fetch_id", *columns)
        .drop("distinct_ids")
        .unionByName(
            ids.selectExpr("fetch_id", "1L AS distinct_ids"), allowMissingColumns=True
        )
        .groupBy("fetch_id")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in counts])
    )
