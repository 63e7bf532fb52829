"""Test parallel reads of a large JSON array. All records are synthetic; some are malformed."""

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions import exact_json
from millrace.jobs.citations import load_single_export
from millrace.operators.citations.exports import normalize_keywords
from millrace.session import temporary_settings
from millrace.sources import chunks
from millrace.sources.json_arrays import MalformedArrayError, split_arrays
from millrace.sources.text_files import read_json_arrays, read_keyword_files
from tests.support import collect_dict, hadoop_only_path, collect_rows

EDGE_CASE_STRINGS = [
    "a,b\\",
    '",[',
    '\\",\\\\"',
    "]},{[",
    ",,,",
    "é😀\n\u0001",
    "x," * 200,
]
RECORDS = [
    {
        "PMID": f" {n},",
        "OT": [EDGE_CASE_STRINGS[n % 7], n, None][: n % 4],
        "more": [[EDGE_CASE_STRINGS[n % 5]], {}],
    }
    for n in range(60)
]
VALID_ARRAYS = [b"[]", b" [\n] ", b"[1]", b'\xef\xbb\xbf[[],{"a":[1,2]}, "]"]\n']
VALID_ARRAYS.append(b"[1e999,-0," + b"7" * 5000 + b"]")
MALFORMED_ARRAYS = [
    *(b"[", b"]", b"[1,2", b'[1,"2]', b"[1,2]]", b"[1,2}", b" ", b","),
    *(b"[1,2],", b"\xef\xbb\xbf[1],", b"[1,{],2]", b"[01]"),
    *(
        b"[1,2] 3",
        b"[1][2]",
        b"[1],[2]",
        b"[1,]",
        b"[,1]",
        b"[1,,2]",
        b"[1 2]",
        b",[1]",
        b"[,]",
    ),
    *(b'{"a":[1,2]}', b'"[1,2]"', b"[1,NaN,2]", b'[1,"\xff",2]', b'[1,"\\,",2]'),
]


def use_small_splits(spark, split_bytes: int):
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }
    return temporary_settings(spark, conf)


def test_split_read_matches_whole_file_rows_and_record_numbers(spark, tmp_path):
    (tmp_path / "one line.json").write_text(
        json.dumps([1, *RECORDS, []], separators=",:")
    )
    (tmp_path / "indented.json").write_text(
        json.dumps(RECORDS, indent=2, ensure_ascii=False)
    )
    (tmp_path / "cut.json").write_text(json.dumps(RECORDS)[:-1])
    expected_df, _ = normalize_keywords(read_keyword_files(spark, str(tmp_path)))
    # Splits this small start at varied positions, including inside escapes and multibyte characters.
    with use_small_splits(spark, 23):
        chunks_df = chunks.read_delimited_bytes(spark, str(tmp_path), ",")
        assert chunks_df.select("file", "split").distinct().count() > 500
        result_df, rejected_df = normalize_keywords(
            read_keyword_files(spark, str(tmp_path), 100)
        )
    assert len(collect_rows(expected_df)) == 120 and collect_rows(
        result_df
    ) == collect_rows(expected_df)
    [rejection] = rejected_df.collect()
    assert rejection.file_id.endswith("cut.json") and rejection.reason == "not_an_array"


@pytest.mark.parametrize("split_bytes", [5, 1 << 20])
def test_accepts_only_well_formed_arrays(spark, tmp_path, split_bytes):
    for index, content in enumerate(VALID_ARRAYS + MALFORMED_ARRAYS):
        (tmp_path / f"{index:02}").write_bytes(content)
    with use_small_splits(spark, split_bytes):
        result = split_arrays(spark, str(tmp_path))
    is_array_flags = list(collect_dict(result.files, "path", "is_array").values())
    assert dict(zip(VALID_ARRAYS + MALFORMED_ARRAYS, is_array_flags, strict=True)) == {
        content: content in VALID_ARRAYS for content in VALID_ARRAYS + MALFORMED_ARRAYS
    }
    elements_df = result.elements.join(result.files.filter("is_array"), "file")
    elements = [
        row[2].strip()
        for row in collect_rows(elements_df, "path", "record_no", "element")
    ]
    assert elements == ["1", "[]", '{"a":[1,2]}', '"]"', "1e999", "-0", "7" * 5000]


@pytest.mark.usefixtures("as_if_large")
def test_load_single_export_returns_one_row_per_keyword(spark, tmp_path):
    large_number = "9" * 40
    elements = [
        '{"PMID": " a\\u0062\\t", "OT": ["x, \\"y\\"", 7, -0, null, true, ["z"], "x, \\"y\\""]}',
        '"no object", {"pmid": "1"}, {"PMID": " "}, {"PMID": 1.0}',
        f'{{"PMID": {large_number}, "OT": [{large_number}, 1.0, 1e2]}}',
        '{"PMID": "1", "OT": "first", "PMID": 2, "OT": "last", "share": 0.5}',
        '{"PMID": "3"}, {"PMID": "3", "OT": null}',
    ]
    (tmp_path / "export.json").write_text(f"[{','.join(elements)}]")
    path = f"{hadoop_only_path(spark, tmp_path)}/export.json"
    with use_small_splits(spark, 56):
        assert collect_rows(load_single_export(spark, path, str(tmp_path / "out"))) == [
            *[
                (1, n, "ab", text)
                for n, text in enumerate(['x, "y"', "7", "0"], start=1)
            ],
            *[
                (1, n, "ab", text)
                for n, text in enumerate([None] * 3 + ['x, "y"'], start=4)
            ],
            *[
                (6, 1, large_number, large_number),
                (6, 2, large_number, None),
                (6, 3, large_number, None),
            ],
            *[(7, 1, "2", "last"), (8, 0, "3", None), (9, 1, "3", None)],
        ]


@pytest.mark.parametrize("content", ["", '[{"PMID": "1"}, {"PMID": "2"}'])
def test_malformed_export_raises_before_writing_output(spark, tmp_path, content):
    (tmp_path / "export.json").write_text(content)
    with pytest.raises(MalformedArrayError):
        load_single_export(spark, str(tmp_path / "export.json"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reads_typed_rows_from_small_and_large_compressed_files(spark, tmp_path):
    (tmp_path / "small.json").write_text('[{"PMID": "s"}]')
    (tmp_path / "large.json.gz").write_bytes(
        gzip.compress(json.dumps(RECORDS).encode())
    )
    result_df = read_json_arrays(
        spark, str(tmp_path), "PMID string", whole_file_bytes=100
    )
    assert collect_rows(result_df) == sorted(
        [("s",), *((record["PMID"],) for record in RECORDS)]
    )


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*'[]{},:" \n\\-01.eu', '"a"', "null", "NaN", "\\u00e9"]))
)
def test_is_valid_matches_exact_parser(tokens):
    text = "".join(tokens)
    assert exact_json.is_valid(text.encode()) == (exact_json.parse(text) is not None)
