"""Column expressions for parsing MEDLINE tagged text.

Empty lines separate blocks, and a block with at least one field is a record. A field begins with
a tag padded to four characters and a hyphen, as in ``OT  - graphs``. A line that starts with six
spaces continues the block's last field. Any other line is malformed and is ignored.

``records`` prefixes every line with a line feed, so the other expressions can extract only the
tags a query needs instead of parsing the entire record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY_TAG = r"(?:[A-Z]{4}|[A-Z]{3} |[A-Z]{2} {2}|[A-Z] {3})-"
_INDENT = " " * 6
# (?d) makes LF the only line terminator. The possessive *+ avoids stack overflow on long fields.
_FIELD_BODY = rf"(?d).*(?:\n(?!{_ANY_TAG}).*)*+"
_MALFORMED_LINE = rf"\n(?!{_ANY_TAG}|{_INDENT})[^\n]"
_VALUE_START = len("\nPMID-") + 1


def records(text: Column | str) -> Column:
    """Split a response into an array of record strings, preserving order."""
    blocks = F.split(_normalize_newlines(text), r"\n(?=\n)")
    return F.filter(blocks, lambda block: block.rlike(rf"\n{_ANY_TAG}"))


def count_malformed_lines(text: Column | str) -> Column:
    """Count the non-empty lines in a response that are neither fields nor continuations."""
    return F.regexp_count(_normalize_newlines(text), F.lit(_MALFORMED_LINE))


def has_field(record: Column, tag: str) -> Column:
    """Check whether the record contains the tag, even if its value is empty."""
    return record.contains(_tag_prefix(tag))


def first_value(record: Column, tag: str) -> Column:
    """Return the tag's first value with continuation lines joined, or null if the tag is absent."""
    return _value(F.regexp_substr(record, F.lit(_tag_prefix(tag) + _FIELD_BODY)))


def all_values(record: Column, tag: str) -> Column:
    """Return all unwrapped values for the tag in order, including duplicates and empty values."""
    matches = F.regexp_extract_all(record, F.lit(_tag_prefix(tag) + _FIELD_BODY), 0)
    return F.transform(matches, _value)


def fields(record: Column) -> Column:
    """Parse a record into an ordered array of structs with ``tag`` and ``field_value``."""
    matches = F.regexp_extract_all(record, F.lit(rf"\n{_ANY_TAG}{_FIELD_BODY}"), 0)
    return F.transform(
        matches,
        lambda field: F.struct(
            F.rtrim(F.substring(field, 2, 4)).alias("tag"),
            _value(field).alias("field_value"),
        ),
    )


def values_by_tag(record_fields: Column) -> Column:
    """Group the output of ``fields`` into a map from each tag to all its values."""

    def get_values(tag: Column) -> Column:
        return F.filter(record_fields, lambda field: field["tag"] == tag)["field_value"]

    tags = F.array_distinct(record_fields["tag"])
    return F.map_from_arrays(tags, F.transform(tags, get_values))


def record_id(record: Column) -> Column:
    """Return the first ``PMID`` value, or null if it is missing or empty."""
    return F.nullif(first_value(record, "PMID"), F.lit(""))


def publication_year(record: Column) -> Column:
    """Extract the year as the first four consecutive digits of the free-form publication date."""
    return F.regexp_substr(first_value(record, "DP"), F.lit("[0-9]{4}")).cast("int")


def _normalize_newlines(text: Column | str) -> Column:
    return F.concat(F.lit("\n"), F.replace(text, F.lit("\r\n"), F.lit("\n")))


def _tag_prefix(tag: str) -> str:
    return f"\n{tag:<4}-"


def _value(field: Column) -> Column:
    lines = F.split(F.substr(field, F.lit(_VALUE_START)), "\n")
    trimmed_lines = F.transform(
        lines,
        lambda line, index: F.when(
            (index == 0) | line.startswith(_INDENT), F.trim(line)
        ),
    )
    return F.array_join(F.array_remove(trimmed_lines, ""), " ")
