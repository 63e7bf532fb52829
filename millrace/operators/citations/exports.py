"""Normalize loosely typed JSON keyword exports and generate SQL from keyword rows.

``files`` has one export per row: a sortable ``file_id`` and its full ``content``. A large export
may be split into several arrays, each with a ``records_before`` offset, or be marked ``refused``
without being read.
"""

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import exact_json, json_values, sql_text
from millrace.functions.text import strip
from millrace.operators.citations.records import BATCH_SIZE
from millrace.operators.columns import compute_once, apply_arrow_udf, with_variant
from millrace.operators.ordering import collect_batch_values, with_batches
from millrace.scratch import materialize
from millrace.sizing import ensure_parallelism

# Target table and columns for the generated INSERT statements.
TARGET_TABLE = "pubmed_raw"
TARGET_COLUMNS = ("PMID", "OT")

_EXACT_FILE_SCHEMA = (
    "entries array<struct<pmid: string, keywords_json: string, keyword_count: bigint>>"
)
_EXACT_RECORD_SCHEMA = "pmid string, keywords array<string>"

# Pickle the lossless parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_keywords(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per exported object with a valid ID, and the files that aren't JSON arrays.

    The ID must be a string or integer and is trimmed. A single keyword is wrapped in a list, and a
    missing list defaults to empty. Keyword order, duplicates, JSON types and numeric precision are
    preserved. Parsing falls back to Python if Spark rejects a file or might alter its IDs or
    keywords.
    """
    defaults = {"records_before": F.lit(0), "refused": F.lit(False)}
    files = files.withColumns(
        {name: defaults[name] for name in defaults.keys() - files.columns}
    )
    elements = json_values.elements(F.col("parsed"))
    may_be_lossy = json_values.may_contain_surrogate("content") | (
        json_values.may_contain_inexact_number("content")
        & F.exists(elements, _may_lose_precision)
    )
    fallback_json = F.when(F.isnull("parsed") | may_be_lossy, F.col("content"))
    parsed = with_variant(ensure_parallelism(files), "parsed", "content")
    parsed = compute_once(
        parsed,
        "exact",
        apply_arrow_udf(_parse_file_exact, fallback_json, _EXACT_FILE_SCHEMA),
    )
    entries = F.coalesce("exact.entries", F.transform(elements, _build_entry))
    reason = (
        F.when(F.col("refused"), "not_an_array")
        .when(F.isnull("content"), "no_content")
        .when(F.isnull("parsed") & F.isnull("exact"), "not_json")
        .otherwise("not_an_array")
    )
    rejection = F.when(F.isnull("entries"), F.struct(reason.alias("reason"), "content"))
    materialized = materialize(
        parsed.withColumn("entries", entries)
        .select("file_id", "records_before", rejection.alias("rejection"), "entries")
        .select("*", F.posexplode_outer("entries").alias("index", "entry"))
        .select(
            "file_id",
            (F.col("records_before") + F.col("index").cast("long") + 1).alias(
                "record_no"
            ),
            strip("entry.pmid").alias("pmid"),
            "entry.keywords_json",
            "entry.keyword_count",
            "rejection",
        )
    )
    return (
        materialized.filter(F.col("pmid") != "").drop("rejection"),
        materialized.filter(F.isnotnull("rejection")).select("file_id", "rejection.*"),
    )


def explode_keywords(elements: DataFrame) -> DataFrame:
    """Explode an export's valid JSON ``(record_no, element)`` rows into one row per keyword.

    IDs and lists are normalized as in ``normalize_keywords``. ``keyword_no`` is 1-based, and a
    ``keyword`` that is neither a string nor an integer is null. An empty list produces one row with
    ``keyword_no`` 0. Parsing falls back to Python only for elements Spark rejects or might round.
    """
    parsed = compute_once(
        ensure_parallelism(elements), "parsed", F.try_parse_json("element")
    )
    pmid, keywords = _extract_id_and_keywords(F.col("parsed"))
    fallback_json = F.when(
        F.isnull("parsed") | _may_lose_precision(F.col("parsed")), F.col("element")
    )
    native_record = F.struct(
        json_values.string_or_integer(pmid).alias("pmid"),
        F.transform(keywords, json_values.string_or_integer).alias("keywords"),
    )
    record = F.coalesce(
        apply_arrow_udf(_parse_record_exact, fallback_json, _EXACT_RECORD_SCHEMA),
        native_record,
    )
    exploded_keywords = F.posexplode_outer("record.keywords").alias("index", "keyword")
    keyword_no = F.zeroifnull(F.col("index").cast("long") + 1).alias("keyword_no")
    return (
        compute_once(parsed, "record", record)
        .withColumn("pmid", strip("record.pmid"))
        .filter(F.col("pmid") != "")
        .select("record_no", "pmid", exploded_keywords)
        .select("record_no", keyword_no, "pmid", "keyword")
    )


def keyword_list_columns(keywords: Column | str) -> list[Column]:
    """Return compact ``keywords_json`` and ``keyword_count`` columns for an array column."""
    return [
        F.to_json(keywords).alias("keywords_json"),
        F.size(keywords).cast("long").alias("keyword_count"),
    ]


def with_row_literals(
    keywords: DataFrame, order_by: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch rows and add ``value_sql``, an escaped literal of ``pmid`` and ``keywords_json``."""
    literal = sql_text.row_literal(
        sql_text.string_literal("pmid"), sql_text.json_literal("keywords_json")
    )
    return with_batches(keywords, order_by, batch_size).withColumn("value_sql", literal)


def build_insert_statements(
    literals: DataFrame, table: str = TARGET_TABLE
) -> DataFrame:
    """Build one ``INSERT`` per batch from ``with_row_literals``. Empty input produces none."""
    statement = sql_text.insert_statement(
        table, TARGET_COLUMNS, collect_batch_values("value_sql")
    )
    return literals.groupBy("batch_no").agg(
        F.count("*").alias("row_count"), statement.alias("sql_text")
    )


def _extract_id_and_keywords(value: Column) -> tuple[Column, Column]:
    return json_values.member(value, "PMID"), json_values.as_list(
        json_values.member(value, "OT")
    )


def _may_lose_precision(value: Column) -> Column:
    pmid, keywords = _extract_id_and_keywords(value)
    return F.exists(
        F.array_append(keywords, pmid), lambda item: ~json_values.is_simple_scalar(item)
    )


def _build_entry(value: Column) -> Column:
    pmid, keywords = _extract_id_and_keywords(value)
    pmid_string = json_values.string_or_integer(pmid).alias("pmid")
    return F.struct(pmid_string, *keyword_list_columns(keywords))


def _parse_file_exact(content: str) -> dict | None:
    """Losslessly parse a file into one entry per element, matching ``_build_entry``.

    Return ``None`` for invalid JSON, and null ``entries`` for JSON that is not an array.
    """
    if (value := exact_json.parse(content)) is None:
        return None
    if exact_json.type_of(value) != "array":
        return {"entries": None}
    entries = [
        (
            pmid,
            exact_json.compact(keywords),
            sum(1 for _ in exact_json.elements(keywords)),
        )
        for pmid, keywords in map(
            _extract_id_and_keywords_exact, exact_json.elements(value)
        )
    ]
    return {"entries": entries}


def _parse_record_exact(element: str) -> dict:
    pmid, keywords = _extract_id_and_keywords_exact(exact_json.parse(element))
    keyword_strings = map(exact_json.string_or_integer, exact_json.elements(keywords))
    return {"pmid": pmid, "keywords": list(keyword_strings)}


def _extract_id_and_keywords_exact(
    value: exact_json.Tokens,
) -> tuple[str | None, exact_json.Tokens]:
    members = exact_json.members(value)
    pmid = members.get("PMID", ["null"])
    keywords = members.get("OT", ["[", "]"])
    is_list = exact_json.type_of(keywords) == "array"
    return exact_json.string_or_integer(pmid), (
        keywords if is_list else ["[", *keywords, "]"]
    )
