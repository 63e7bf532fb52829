"""Column expressions for plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four ASCII separators that Python also strips.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def words(text: Column | str) -> Column:
    """Split text on single spaces, keeping empty tokens and applying no normalization."""
    return F.split(text, " ")


def terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, for models that ignore case and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def equals_ignoring_case(text: Column | str, expected: str) -> Column:
    """Check whether the text equals ``expected``, ignoring case. Whitespace is not trimmed."""
    return F.lower(text) == F.lower(F.lit(expected))


def contains_ignoring_case(text: Column | str, phrase: str) -> Column:
    """Check whether the text contains ``phrase`` literally (no wildcards), ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(phrase)))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")
