"""Tests for aggregations and word counts on inputs small enough to verify by hand."""

from millrace.operators import totals, words
from tests.support import make_df, collect_rows


def test_counts_and_sums_of_one_to_six(spark):
    assert collect_rows(totals.compute_count_and_sums(spark.range(1, 7), "id")) == [
        (6, 21, 42, 3, 12)
    ]


def test_squares_must_exceed_the_threshold(spark):
    squares_df = totals.filter_squares_above(spark.range(-6, 8), "id", 25)
    assert collect_rows(squares_df) == [(-6, 36), (6, 36), (7, 49)]


def test_mean_by_key_ignores_nulls(spark):
    scores = [("a", 85), ("b", 90), ("a", 95), ("b", None), ("a", 78), ("c", None)]
    means_df = totals.mean_by_key(
        make_df(spark, "name string, score int", scores), "name", "score"
    )
    assert collect_rows(means_df) == [
        ("a", 258, 3, 86.0),
        ("b", 90, 1, 90.0),
        ("c", None, 0, None),
    ]


def test_words_are_split_on_single_spaces_only(spark):
    lines_df = make_df(spark, "line string", zip(["a  b a", "", None, "A\tb b"]))
    assert collect_rows(words.count_words_and_lines(lines_df, "line")) == [
        ("", 2, 2),
        ("A\tb", 1, 1),
        ("a", 2, 1),
        ("b", 2, 2),
    ]
