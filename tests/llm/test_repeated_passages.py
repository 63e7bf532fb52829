"""Test passage deduplication against a brute-force window lookup. All texts are synthetic."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import arrays, queries, queries_sql, repeated_passages
from millrace.llm.recompression import anchor_word_counts, window_anchors
from millrace.llm.repeated_passages import with_repeats_removed
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus_rows,
    make_documents,
    generate_text,
)
from tests.support import make_df, sort_rows, collect_rows


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def brute_force_passages(rows: list[tuple], width: int) -> list[tuple]:
    def sliding_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_by_window, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        is_removed = [False] * len(split_words(text))
        for i, window in enumerate(sliding_windows(text)):
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                is_removed[i : i + width] = [True] * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(is_removed)), is_removed.__getitem__)
            if removed
        ]
        kept_words = [
            word for word, removed in zip(split_words(text), is_removed) if not removed
        ]
        result.append(
            (
                doc_id,
                len(is_removed),
                sum(is_removed),
                [(r[0], r[-1] + 1) for r in runs],
                kept_words,
            )
        )
    return sort_rows(result)


def assert_matches_brute_force(spark, rows: list[tuple], width: int = 50) -> None:
    deduplicated = with_repeats_removed(
        make_df(spark, "doc_id long, text string", rows), width
    ).collect()
    actual = [
        (row.doc_id, *row[2:4], [*map(tuple, row.removed)], split_words(row.kept_text))
        for row in deduplicated
    ]
    assert sort_rows(actual) == brute_force_passages(rows, width)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4)), min_size=1, max_size=40),
    st.integers(1, 30),
)
def test_anchor_depends_only_on_its_window(runs, width):
    words = arrays.mix64(np.array([word for word, count in runs for _ in range(count)]))
    expected = [
        window_anchors(words[i : i + width], width)
        for i in range(len(words) - width + 1)
    ]
    assert window_anchors(words, width).tolist() == [
        int(anchor[0]) for anchor in expected
    ]


def test_anchors_are_long_and_shared_by_many_windows():
    anchors = window_anchors(arrays.mix64(np.arange(100_000)), 50)
    assert np.percentile(anchor_word_counts(anchors), 1) >= 5
    assert len(np.unique(anchors)) < len(anchors) / 12


@pytest.mark.usefixtures("any_scale")
def test_handles_boundary_lengths_periodic_text_and_edge_cases(spark):
    passage = generate_text(0, 300).split()
    long_passage = generate_text(1, 70_000).split()
    texts = [
        " ".join(passage),
        " ".join(long_passage),
        " ".join(long_passage[30_000:] + passage[:49] + long_passage[:60]),
    ]
    for n, length in enumerate([49, 50, 51, 99, 100, 101, 250] * 2):
        shared = "\n \t"[n % 3].join(passage[3 * n : 3 * n + length])
        texts.append(
            f"{generate_text(10 + n, n * 7)} {shared} {generate_text(40 + n, 90 - n * 7)}"
        )
    texts += [
        "la " * 49,
        "la " * 60,
        "x " + "la " * 50,
        "la " * 400,
        "do re " * 25,
        "re do " * 90,
    ]
    texts += [
        generate_text(2, 60) + " " + generate_text(2, 60),
        generate_text(3, 60),
        generate_text(3, 60).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


@pytest.mark.parametrize("width", [1, 7, 12])
def test_random_texts_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices(["a", "é"], k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-99, 99), 80), texts)), width
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    first, second, third = (generate_text(n, 70) for n in range(3))
    rows = [
        (None, first),
        (4, first),
        (4, first),
        (4, f"{second} {first}"),
        (5, second),
    ]
    assert_matches_brute_force(
        spark, [*rows, (5, second), (None, third), (None, f"so {third}")]
    )


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    documents = make_documents(
        spark, ["a b c", " x\ta  b\nc\n\ny  z ", "w\na b c ", " \n", None]
    )
    extra_columns = ["start", "place", "row", "n_words"]
    deduplicated = with_repeats_removed(
        documents.withColumns(dict.fromkeys(extra_columns, F.lit("own"))), 3
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        *extra_columns,
        "n_removed",
        "removed",
        "kept_text",
    ]
    assert collect_rows(deduplicated, "doc_id", "start", "n_words", "kept_text") == [
        (0, "own", 3, "a b c"),
        (1, "own", 6, " x\ty  z "),
        (2, "own", 4, "w\n"),
        (3, "own", 0, " \n"),
        (4, "own", 0, None),
    ]


def test_passage_shared_by_all_documents_compares_only_boundary_windows(
    spark, monkeypatch
):
    range_counts = []
    original_with_is_repeat = repeated_passages._with_is_repeat

    def spy_with_is_repeat(ranges):
        range_counts.append(ranges.count())
        return original_with_is_repeat(ranges)

    monkeypatch.setattr(repeated_passages, "_with_is_repeat", spy_with_is_repeat)
    texts = [f"own{n} {generate_text(0, 2000)} own{n}" for n in range(300)]
    deduplicated = with_repeats_removed(make_documents(spark, texts))
    assert collect_rows(deduplicated, "n_removed") == [(0,)] + [(2000,)] * 299
    assert sum(range_counts) < 300 * 2000 / 8


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(make_documents(spark, [])).collect() == []


def test_matches_duckdb_on_sample_documents(spark, data_root):
    actual = collect_rows(queries.passage_removals(spark, str(data_root / "sf0.001")))
    assert actual == query_corpus_rows(
        queries_sql.PASSAGE_REMOVALS, data_root / "sf0.001"
    )
    assert any(row[2] for row in actual)
