"""Small synthetic input tables covering edge cases."""

import math
from datetime import date, datetime, timedelta
from itertools import pairwise

NAN, INF = math.nan, math.inf
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)


def date_from_offset(days: int | None) -> date | None:
    return None if days is None else date(2023, 12, 1) + timedelta(days)


def timestamp_from_offset(seconds: float | None) -> datetime | None:
    return (
        None
        if seconds is None
        else datetime(2024, 3, 9, 23, 59) + timedelta(seconds=seconds)
    )


CONCEPT = [
    (0, None),
    (1, "Body weight"),
    (2, "BODY WEIGHT"),
    (3, "Antibody weight fraction"),
    (4, "Body  weight"),
    (5, "Height"),
    (6, " Body weight"),
]

# (person ID, concept ID, value, day offset)
_READINGS = [
    *[
        (1, 1, value, day)
        for value, day in [(80.0, 0), (82.0, 1), (82.0, 1), (0.0, 2), (78.5, 95)]
    ],
    *[
        (1, 3, value, day)
        for value, day in [(79.0, -1), (81.0, None), (-1.0, 400), (-0.0, 2)]
    ],
    *[(2, 2, value, 10) for value in (60.0, 61.0, NAN, INF, -INF, None)],
    *[(3, concept_id, 70.0, 5) for concept_id in (0, 4, 5, 6, 99, None)],
    (4, 1, 90.0, 2),
    (4, 1, 90.0, 900),
    (5, 1, 50.0, 3),
    (5, 2, 501.0, 4),
    (-10, 1, 65.0, 3),
    (-10, 1, 66.0, 33),
    (None, 1, 75.0, 1),
    (None, None, None, None),
    *[(7, 1, 70 + i % 7 / 10, i // 9) for i in range(45)],
    *[
        (20 + n, 1, 55.0 + 3 * n + n * i % 5, i * (n + 20))
        for n in range(9)
        for i in (0, 1)
    ],
]
_ENTRIES = [
    (
        1000 - 7 * index,
        person_id,
        concept_id,
        value,
        date_from_offset(day),
        timestamp_from_offset(index * 4000),
    )
    for index, (person_id, concept_id, value, day) in enumerate(_READINGS)
]
MEASUREMENT = _ENTRIES + _ENTRIES[:12] + [_ENTRIES[1]] * 30

DM_MEASUREMENTS = [
    (person_id, concept_name, value, date_from_offset(day))
    for person_id, concept_name, value, day in [
        *[(1, "Body weight", 80.0, 0)] * 12,
        (1, "Body weight", 99.0, None),
        (1, "Height", 180.0, -50),
        (1, " Body weight", 10.0, -60),
        (1, "body weight", -0.0, 2),
        *[(2, "BODY WEIGHT", value, 10) for value in (60.0, 61.0, None, NAN, INF)],
        (3, None, 70.0, 5),
        (4, "body weight", None, 1),
        (4, "body weight", 90.0, 2),
        (5, "Body weight", 0.0, 0),
        (5, "Body weight", -0.0, 0),
        (6, "Body weight", 44.0, 0),
        (7, "Body weight", 70.0, 1),
        (None, "Body weight", 75.0, 1),
        (None, None, None, None),
    ]
]

ORDER_LEDGER = [
    (1, 42, date(2024, 3, 1), INT_MAX, "paid", None),
    (2, 42, date(2024, 6, 30), INT_MAX, "Paid", ""),
    (10, 42, date(2024, 7, 1), INT_MIN, "closed ", "it's a \\ and a\nline  "),
    (12345, 7, date(2023, 12, 31), -5, "", "😀" * 100),
    (50000, 7, date(2024, 2, 29), 4, "shipped", "\uffff"),
    (50001, 2**40, date(2024, 4, 4), 0, "😀" * 12, "é"),
    (-3, 7, date(2024, 4, 4), -3, "SHIPPED", "x"),
]

_APRIL = date(2024, 4, 1)
_VERSIONS = [
    (1, 42, date(2024, 3, 1), INT_MAX, "paid", "", 5),
    (2, 43, _APRIL, 1, "new", None, None),
    (2, 44, _APRIL, 2, "new", "no time either", None),
    (10, 42, _APRIL, 3, "new", "tie", 7),
    (10, 42, _APRIL, 4, "paid", "tie, later message", 7),
    (10, 42, _APRIL, 5, "paid", "no time", None),
    (10, 42, _APRIL, INT_MAX + 1, "paid", "newest but invalid", 99),
    (20, None, None, None, None, "x" * 101, 1),
    (20, 1, _APRIL, INT_MIN, "😀" * 12, "😀" * 100, 9000.000001),
    (21, 1, _APRIL, INT_MIN - 1, "twelve chars ", None, 2),
    (22, 1, _APRIL, None, "no amount", None, 61),
    *[(None, 1, _APRIL, 1, "new", None, 3)] * 14,
    *[(30, 5, _APRIL, i, "paid", None, i % 5) for i in range(20)],
]
_MESSAGES = [
    (
        index,
        *order,
        timestamp_from_offset(change_offset),
        timestamp_from_offset(index * 3000.5),
    )
    for index, (*order, change_offset) in enumerate(_VERSIONS)
]
ORDER_FEED = _MESSAGES[::-1] + _MESSAGES[:9] + [_MESSAGES[0]] * 15


def _format_keyword_lines(*keywords: str) -> str:
    return "".join(f"OT  - {keyword}\n" for keyword in keywords)


_MANY_KEYWORDS = [f"kw{i:03}" for i in range(140)]

# Deliberately malformed responses: untagged and truncated lines, mixed line endings, and blocks
# without fields.
_RESPONSES = [
    None,
    "",
    "<html>\nToo many requests\n</html>",
    "PMID- 1\nDP  - 2025 Mar\nTI  - A Graph  \n        DATABASE.\n"
    + _format_keyword_lines("A", "a", ""),
    "\r\nPMID- 2\r\nDP  - Fall 12025-2026\r\nAB  - two  spaces\tand a tab\r\n\r\n\r\nPMID- 3\r",
    "      orphan\nstray\nPMID-4\nTI  -\nstray\n      after stray\n      \n   \n      end \nAB  -",
    "PMID-\nPMID- 5\nTI  - first id empty\n\nTI  - no id\n\n      lone\n\not  - lower\nABCDE- 5",
    "PMID- 6\nDP  - 2025\nAB  - graph database\n\nPMID- 6\nDP  - 2025\nTI  - revised, no hit",
    "PMID- o'7\\\nDP  - ٢٠٢٤ 2025\nDP  - 1999\nTI  - x\nTI  - y\nAB  - subgraph databases\n"
    + _format_keyword_lines(
        "Crohn's", 'a "b" \\ c', "𝛼", "\uffff", "Éa", "a\u2028b\x85c", "\tt\t"
    ),
    "PMID- 10\nA B - gap\nDP  - 25\nAB  - x\ry\n"
    + _format_keyword_lines(*_MANY_KEYWORDS, "a", "éa"),
    "PMID- 9\nDP  - 0000\n"
    + _format_keyword_lines(*_MANY_KEYWORDS[60:70], "A", "ÉA", "𝛼", "\uffff"),
    "\n".join(f"PMID- 8\nTI  - copy {i}\n" for i in range(30)),
    "\n".join(
        f"PMID- {n}\nDP  - 2025\nTI  - graph database {n}\n" for n in range(50, 260)
    ),
]
CITATION_FETCHES = [
    *[
        (index, timestamp_from_offset(-index // 2), text)
        for index, text in enumerate(_RESPONSES)
    ],
    (90, timestamp_from_offset(-999), "PMID- 1\nTI  - older despite its id"),
    (91, timestamp_from_offset(-2), "PMID- 2\nTI  - same time, greater id\nAB  - a  a"),
]

# Exports with deliberately malformed JSON or incorrect data types.
_EXPORTS = [
    None,
    "",
    "[]",
    '{"PMID": "1"}',
    '[{"PMID": "1", "OT": ["cut',
    '[{"PMID": "1"}] trailing',
    '[{"PMID": "1"}][{"PMID": "2"}]',
    '"[{\\"PMID\\": \\"1\\"}]"',
    '[null, 3, "x", [{"PMID": "1"}], {"PMID": " 103\\t\\n", "OT": "solo"}, {"PMID": -104}]',
    '[{"PMID": "\\u00a0o\'5\\\\", "OT": ["\\u00e9", "é", null, 7, "a\\nb", "\\"\'\\\\", true]}]',
    '[{"PMID": "6", "OT": null}, {"PMID": "6", "OT": 5}, {"PMID": "6", "OT": {"a": [1]}}]',
    '[{"PMID": " "}, {"PMID": null}, {"pmid": "7"}, {"PMID": 1.5}, {"PMID": 2.0}, {"PMID": true}]',
    '\n [{"PMID": ["8"]}, {"PMID": 18446744073709551615, "ot": ["x"]}, {"PMID": 0, "OT": "[1]"}] ',
    "[" + ", ".join(['{"PMID": "9", "OT": [[], " \\ud835\\udefc "]}'] * 230) + "]",
]
KEYWORD_FILES = [(50 - index, content) for index, content in enumerate(_EXPORTS)]

_MAPS = {
    1: ["AB", "BA", "AC", "AC", "AD", "BD", "CD"],
    2: ["AB", "BC"],
    3: ["AB", "BC", "CA", "AA"],
    4: ["AB", "BC", "CA", "DE", "EF", "FD"],
    5: [("A", None), (None, None)],
    6: [("a", "A"), ("A", "A "), ("", "a"), ("𝛼", "\uffff"), ("\uffff", "")],
    7: ["ZZ"],
    8: ["AB", "CD", "DC"],
    -9: list(pairwise(f"n{i * 7 % 31}" for i in range(30))),
    10: [("hub", f"leaf{i % 6}") for i in range(24)] + [("hub", "leaf0")] * 14,
}
_EDGES = [
    (map_id, *endpoints) for map_id, bridges in _MAPS.items() for endpoints in bridges
]
BRIDGES = [((index * 37) % 101 - 20, *edge) for index, edge in enumerate(_EDGES)]
LANDMASSES = [(1, "A"), (1, "A"), (1, None), (3, "D"), (11, "B"), (11, "A"), (12, None)]

DOCUMENTS = list(
    enumerate(
        [None, "", " ", "a  b", "a b", "a b", "A\tb\nc é é", "𝛼 \uffff", "x " * 200]
    )
)

LINEITEM = [
    *[(1, quantity, 0.1) for quantity in (0.5, 1.5, 2.5, -0.5, 0.49999999999999994)],
    *[(2, value, value) for value in (NAN, INF, -INF, None)],
    (3, 5.0, 1.0),
    (4, -2.5, 2.0),
    (99, 5.0, 4.0),
    (None, 1.0, 8.0),
]
PART = [(1, "Books"), (2, "books "), (3, None), (4, "Books"), (5, "Unsold")]

TABLES = {
    "concept": CONCEPT,
    "measurement": MEASUREMENT,
    "dm_measurements": DM_MEASUREMENTS,
    "order_ledger": ORDER_LEDGER,
    "order_feed": ORDER_FEED,
    "citation_fetches": CITATION_FETCHES,
    "keyword_files": KEYWORD_FILES,
    "bridges": BRIDGES,
    "landmasses": LANDMASSES,
    "documents": DOCUMENTS,
    "lineitem": LINEITEM,
    "part": PART,
}
