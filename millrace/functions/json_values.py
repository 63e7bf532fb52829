"""Column expressions for JSON with an unknown schema, stored as variants or strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.exact_json import TYPE_BY_FIRST_CHAR
from millrace.functions.values import constant

# Maps a variant's schema prefix to its JSON type, for all types except number.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}

_FRACTION_OR_LONG_NUMBER = r"(?:\A|[\[:,])\s*+-?(?:\d++[.eE]|\d{19})"
_SURROGATE = r"\\u[dD][89a-fA-F]"


def may_contain_surrogate(text: Column | str) -> Column:
    """Check whether JSON may contain an escaped surrogate. Variants lose unpaired surrogates."""
    return F.rlike(text, F.lit(_SURROGATE))


def may_contain_inexact_number(text: Column | str) -> Column:
    """Check whether JSON may contain a number that a variant would not preserve as written."""
    return F.rlike(text, F.lit(_FRACTION_OR_LONG_NUMBER))


def is_simple_scalar(value: Column) -> Column:
    """Check whether a variant is a string, a 64-bit integer, a boolean or a JSON null."""
    return F.schema_of_variant(value).isin("STRING", "BIGINT", "BOOLEAN", "VOID")


def member(value: Column | str, name: str) -> Column:
    """Extract a top-level object member, or SQL null if missing. A JSON null stays a variant."""
    return F.variant_get(value, f"$['{name}']", "variant")


def string_or_integer(value: Column) -> Column:
    """Cast a JSON string or 64-bit integer to a string, returning null for other types."""
    return F.when(
        F.schema_of_variant(value).isin("STRING", "BIGINT"), value.cast("string")
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return value.try_cast("array<variant>")


def as_list(value: Column) -> Column:
    """Return a JSON array's elements, or wrap any other value in a single-element array.

    JSON null is wrapped like any other value, while SQL null produces an empty array.
    """
    return F.coalesce(
        elements(value), F.when(value.isNotNull(), F.array(value)), F.array()
    )


def summarize_members(value: Column) -> Column:
    """Map each object key to its value's ``json_type`` and, for strings, unescaped ``text``."""

    def summarize_member(_: Column, variant: Column) -> Column:
        json_type = _lookup_json_type(
            F.substring(F.schema_of_variant(variant), 1, 3), _JSON_TYPES
        )
        text = F.when(json_type == "string", variant.cast("string"))
        return F.struct(json_type.alias("json_type"), text.alias("text"))

    return F.transform_values(value.try_cast("map<string, variant>"), summarize_member)


def json_type_from_text(text: Column | str) -> Column:
    """Return the top-level type of a JSON text, which must be valid.

    The result is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    return _lookup_json_type(
        F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1), TYPE_BY_FIRST_CHAR
    )


def _lookup_json_type(prefix: Column, type_by_prefix: dict[str, str]) -> Column:
    return F.coalesce(
        constant(type_by_prefix, "map<string, string>")[prefix], F.lit("number")
    )
