"""Helpers for adding expensive columns to a DataFrame."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.functions import exact_json, json_values

_JSON_OUTLINE_SCHEMA = (
    "json_type string, members map<string, struct<json_type: string, text: string>>"
)


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Catalyst inlines a projected expression into every filter that it pushes down, which repeats
    parsing or decryption. Wrapping the column in a generator blocks predicate pushdown.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def with_variant(df: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Parse ``text`` into a variant column, or null unless it is exactly one parsable JSON value.

    Null doesn't imply invalid JSON: Spark also rejects very long strings, keys and numbers,
    deep nesting and, by default, duplicate keys.
    """
    # Spark's parser ignores trailing content. To detect it, wrap the text in an array followed by a
    # random sentinel: the text is a single value only if the sentinel parses as the second element.
    sentinel = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))
    is_single_value = F.variant_get(name, "$[1]", "string") == sentinel
    value = F.when(is_single_value, F.variant_get(name, "$[0]", "variant"))
    return compute_once(df.withColumn(name, wrapped), name, value)


def with_json_outline(df: DataFrame, text_col: str) -> DataFrame:
    """Add the ``json_type`` of ``text_col``, which is null unless it holds exactly one JSON value.

    Objects also get ``members``, a map from each top-level key to its ``json_type`` and, for
    strings, its ``text``. Duplicate keys keep their last value. There is no size or depth limit,
    since input that Spark's parser rejects falls back to a Python parser.
    """
    parsed_df = with_variant(df, "_value", text_col)
    unparsed_text = F.when(F.isnull("_value"), F.col(text_col))
    fallback_df = compute_once(
        parsed_df,
        "_exact",
        apply_arrow_udf(exact_json.outline, unparsed_text, _JSON_OUTLINE_SCHEMA),
    )
    members = json_values.summarize_members(F.col("_value"))
    return fallback_df.select(
        *df.columns,
        F.coalesce(
            F.when(F.isnotnull("_value"), json_values.json_type_from_text(text_col)),
            "_exact.json_type",
        ).alias("json_type"),
        F.coalesce(members, "_exact.members").alias("members"),
    )


def apply_arrow_udf(
    func: Callable[[str], object], text: Column, sql_type: str
) -> Column:
    """Apply ``func`` to each non-null string using an Arrow UDF."""
    result_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(result_type)

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        results = [
            None if value is None else func(value) for value in texts.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(apply_to_batch, result_type)(F.try_validate_utf8(text))
