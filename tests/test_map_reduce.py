"""Test MapReduce against a local fold, using functions with no built-in Spark equivalent."""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from operator import add

import pytest
from pyspark.sql.types import StructType

from millrace.operators import map_reduce as operator
from millrace.operators.map_reduce import MergeConfig, flat_map, map_reduce, reduce_all
from tests.support import sort_rows, collect_rows


@pytest.mark.parametrize("merging", [MergeConfig(), MergeConfig(held_keys=4, fan_in=3)])
def test_composite_keys_and_values_match_local_fold(spark, merging):
    @dataclass
    class Summary:
        total: Fraction
        divisor: int

    def to_pairs(row):
        n = row["id"]
        return [
            ((n % 5 or None, "ab"[k % 2]), Summary(Fraction(1, n), n))
            for k in range(n % 4)
        ]

    def combine(a, b):
        return Summary(a.total + b.total, math.gcd(a.divisor, b.divisor))

    def finalize(summary):
        return str(summary.total), summary.divisor

    expected = {}
    for key, value in (pair for n in range(1, 300) for pair in to_pairs({"id": n})):
        expected[key] = combine(expected[key], value) if key in expected else value
    schemas = "branch int, value string", "total string, divisor long"
    result_df = map_reduce(
        spark.range(1, 300, 1, 7), to_pairs, combine, finalize, *schemas, merging
    )
    assert collect_rows(result_df) == sort_rows(
        key + finalize(value) for key, value in expected.items()
    )


def test_null_and_nan_are_valid_grouping_keys(spark):
    def to_pairs(row):
        return [(key, 1) for key in (None, float("nan"), 0.5)]

    result_df = map_reduce(spark.range(20), to_pairs, add, int, "key double", "n long")
    assert [(str(key), n) for key, n in collect_rows(result_df)] == [
        ("None", 20),
        ("0.5", 20),
        ("nan", 20),
    ]


def test_map_side_combine_emits_hot_key_once_per_task_at_high_cardinality(spark):
    def to_pairs(row):
        return [(-1, 1), (row["id"], 1)]

    key_schema = StructType.fromDDL("key long")
    partials_df = operator._map_and_combine(
        spark.range(0, 4000, 1, 4), to_pairs, add, key_schema, 10
    )
    key_counts = Counter(key for (key,) in collect_rows(partials_df, "key_0"))
    assert (key_counts[-1], len(key_counts), key_counts.total()) == (4, 4001, 4004)


def test_reduce_tree_depth_grows_with_task_count(spark):
    assert list(operator._tree_levels(spark.range(10), 1024)) == []
    assert list(operator._tree_levels(spark.range(10**13), 100)) == [10486, 105, 2]


def test_reduce_all_combines_values_into_single_result(spark):
    def compute_product(df):
        def multiply(a, b):
            return a * b

        merge_config = MergeConfig(fan_in=3)
        return reduce_all(
            df, dict.values, multiply, str, "product string", merge_config
        )

    assert collect_rows(compute_product(spark.range(1, 101))) == [
        (str(math.factorial(100)),)
    ]
    assert collect_rows(compute_product(spark.range(0))) == []


def test_flat_map_emits_zero_or_more_rows_per_input(spark):
    def find_divisors(row):
        return ((row["id"], d) for d in range(2, row["id"]) if row["id"] % d == 0)

    assert collect_rows(flat_map(spark.range(7), find_divisors, "n long, d int")) == [
        (4, 2),
        (6, 2),
        (6, 3),
    ]
