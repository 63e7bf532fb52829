"""Strict, lossless JSON parsing for the rare inputs that Spark's parser rejects or would round.

Values are represented as token lists. Numbers keep their original digits and parsing is iterative,
so there is no limit on size, nesting depth or precision.
"""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Tokens = list[str]

# Maps a value's first character to its JSON type, for all types except number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Matches RFC 8259 tokens. Any other non-whitespace character matches with an empty capture group.
_TOKEN = re.compile(
    r'("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
    r"|true|false|null|[][{}:,])|[^ \t\r\n].*",
    re.DOTALL,
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_ESCAPE = re.compile(r"\\\\|\\u(....)|([\ud800-\udfff])")


def parse(text: str | None) -> Tokens | None:
    """Tokenize the text, returning ``None`` unless it is exactly one valid JSON value."""
    tokens = _TOKEN.findall(text or "")
    stack, expected, previous = [], "value", None
    for token in tokens:
        if (
            stack
            and token == stack[-1]
            and (expected == "comma" or previous in _CLOSING_BRACKETS)
        ):
            stack.pop()
            expected = "comma"
        elif expected == "value" and token in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[token])
            expected = "name" if token == "{" else "value"
        elif expected == "value" and token not in ("", "]", "}", ":", ","):
            expected = "comma"
        elif expected == "name" and token.startswith('"'):
            expected = "colon"
        elif expected == "colon" and token == ":":
            expected = "value"
        elif expected == "comma" and token == "," and stack:
            expected = "name" if stack[-1] == "}" else "value"
        else:
            return None
        previous = token
    return tokens if expected == "comma" and not stack else None


def is_valid(data: bytes) -> bool:
    """Check whether the bytes are exactly one UTF-8 JSON value. Much faster than ``parse``."""
    try:
        text = data.decode()
        # Skip numeric conversion to avoid digit limits. ``int`` rejects NaN and Infinity.
        json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=int).decode(
            text
        )
    except RecursionError:
        return parse(text) is not None
    except ValueError:
        return False
    return True


def type_of(value: Tokens) -> str:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return TYPE_BY_FIRST_CHAR.get(value[0][0], "number")


def decode_string(value: Tokens) -> str | None:
    """Unescape a JSON string, or return ``None`` for other types.

    Unpaired surrogates are replaced with ``?``, matching Spark.
    """
    return (
        json.loads(value[0]).encode(errors="replace").decode()
        if value[0][0] == '"'
        else None
    )


def string_or_integer(value: Tokens) -> str | None:
    """Return an unescaped string or an integer as text, or ``None`` for other types."""
    if value[0].lstrip("-").isdigit():
        return "0" if value[0] == "-0" else value[0]
    return decode_string(value)


def elements(container: Tokens) -> Iterator[Tokens]:
    """Yield the tokens of each array element or object member, splitting on top-level commas."""
    depth, start = 0, 1
    for index, token in enumerate(container):
        depth += (token in _CLOSING_BRACKETS) - (token in ("]", "}"))
        if (depth == 0 and index > start) or (depth == 1 and token == ","):
            yield container[start:index]
            start = index + 1


def members(value: Tokens) -> dict[str, Tokens]:
    """Return an object's members by key (last duplicate wins), or an empty dict for other types."""
    return (
        {decode_string(pair): pair[2:] for pair in elements(value)}
        if value[0] == "{"
        else {}
    )


def compact(value: Tokens) -> str:
    """Serialize to compact JSON with minimal escaping, using uppercase hex to match Spark."""

    def uppercase_escape(match: re.Match) -> str:
        hex_code = match[1] or (match[2] and f"{ord(match[2]):x}")
        return f"\\u{hex_code.upper()}" if hex_code else match[0]

    return "".join(
        (
            _ESCAPE.sub(
                uppercase_escape, json.dumps(json.loads(token), ensure_ascii=False)
            )
            if "\\" in token
            else token
        )
        for token in value
    )


def outline(text: str | None) -> dict | None:
    """Return the JSON type and, for an object, each member's type and string value, if any."""
    if (value := parse(text)) is None:
        return None
    member_summaries = [
        (name, {"json_type": type_of(member), "text": decode_string(member)})
        for name, member in members(value).items()
    ]
    return {
        "json_type": type_of(value),
        "members": member_summaries if value[0] == "{" else None,
    }
