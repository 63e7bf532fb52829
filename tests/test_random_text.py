"""Fuzz tests comparing the parsing expressions with independent reference parsers."""

import json
import random

from hypothesis import given
from hypothesis import strategies as st

from millrace.functions import exact_json
from millrace.operators.columns import with_json_outline
from millrace.plans import citations, citations_sql
from tests.awkward import timestamp_from_offset
from tests.plain_fernet import NOT_JSON, parse_json
from tests.support import add_rows, assert_matches_sql, make_df, collect_rows

MEDLINE_FRAGMENTS = [
    *[
        "\nPMID-",
        "\nTI  -",
        "\nAB  - ",
        "\nOT  -",
        "\nDP  -",
        "\nA   -",
        "\nab  -",
        "PMID- ",
    ],
    *[
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\n      ",
        "\n     ",
        " ",
        "  ",
        "\t",
        "x",
        "É",
        "2025",
        "-",
    ],
]
JSON_FRAGMENTS = [
    *'{}[]",: \n\\-.e01',
    '"a"',
    '"a":',
    "true",
    "null",
    "\\u00e9",
    "/",
    "\x00",
    "\xa0",
]


def random_texts(fragments: list[str], count: int, max_pieces: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_pieces)))
        for _ in range(count)
    ]


def test_medline_parsing_matches_line_by_line_reference_parser(spark, tmp_path):
    texts = random_texts(MEDLINE_FRAGMENTS, count=2000, max_pieces=40)
    fetches = [
        (index, timestamp_from_offset(index % 7), text)
        for index, text in enumerate(texts)
    ]
    data_dir = add_rows(tmp_path, citation_fetches=fetches)
    for query, sql in [
        (citations.medline_parse_fields, citations_sql.MEDLINE_PARSE_FIELDS),
        (citations.citation_fetch_audit, citations_sql.CITATION_FETCH_AUDIT),
        (citations.abstract_word_count, citations_sql.ABSTRACT_WORD_COUNT),
    ]:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_json_validation_matches_strict_parser(spark):
    texts = sorted(set(random_texts(JSON_FRAGMENTS, count=40_000, max_pieces=6)))
    parsed_df = with_json_outline(make_df(spark, "text string", zip(texts)), "text")
    valid_rows = collect_rows(parsed_df.filter("json_type IS NOT NULL"), "text")
    assert valid_rows == [(text,) for text in texts if parse_json(text) is not NOT_JSON]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@given(st.lists(json_values, max_size=4))
def test_exact_json_round_trips_array_elements(values):
    elements = exact_json.elements(exact_json.parse(json.dumps(values, indent=1)))
    assert [json.loads(exact_json.compact(element)) for element in elements] == values
