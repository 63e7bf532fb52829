"""Test that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from millrace.operators.words import find_frequent_words
from millrace.plans import aggregates, measurements, orders
from millrace.plans.aggregates_sql import WORD_AND_LINE_COUNTS
from millrace.session import temporary_settings
from tests.support import make_df, collect_rows, query_rows


def near(exact_count: int, rel_tolerance: float):
    return pytest.approx(exact_count, abs=max(2, rel_tolerance * exact_count))


def assert_frequency_estimates(rows, exact_counts: dict, min_support: float):
    total = sum(exact_counts.values())
    estimates = {word: estimate for word, estimate, _ in rows}
    assert len(estimates) == len(rows)
    assert all(row[2] == total for row in rows)
    assert estimates.keys() >= {
        word for word, n in exact_counts.items() if n >= min_support * total
    }
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.75 * min_support * total
        assert 0 <= exact_counts[word] - estimate <= 0.25 * min_support * total


def test_frequent_words(spark, data_dir):
    counts = {
        word: count for word, count, _ in query_rows(WORD_AND_LINE_COUNTS, data_dir)
    }
    assert_frequency_estimates(
        collect_rows(aggregates.approx_frequent_words(spark, data_dir)), counts, 0.001
    )


def test_frequent_words_are_retained_across_small_batches_of_rare_words(spark):
    lines = [
        " ".join(["steady", *(f"rare{line}.{n}" for n in range(9))])
        for line in range(400)
    ]
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        texts_df = make_df(spark, "text string", zip(lines)).repartition(3)
        result = collect_rows(find_frequent_words(texts_df, "text", 0.1))
    assert_frequency_estimates(result, Counter(" ".join(lines).split(" ")), 0.1)


def test_persons_per_concept(spark, data_dir):
    exact_rows = query_rows(
        """
        SELECT measurement_concept_id, concept_name, count(*), count(DISTINCT person_id)
        FROM measurement LEFT JOIN concept ON concept_id = measurement_concept_id
        WHERE person_id IS NOT NULL AND measurement_concept_id IS NOT NULL GROUP BY 1, 2
        """,
        data_dir,
    )
    expected = [
        (*fields, near(person_count, 0.05)) for *fields, person_count in exact_rows
    ]
    assert (
        collect_rows(measurements.approx_persons_per_concept(spark, data_dir))
        == expected
    )


def test_measurement_quantiles(spark, data_dir):
    exact_rows = query_rows(
        """
        SELECT measurement_concept_id, list(value_as_number ORDER BY value_as_number)
        FROM measurement
        WHERE measurement_concept_id IS NOT NULL AND isfinite(value_as_number)
          AND value_as_number <> 0 GROUP BY 1
        """,
        data_dir,
    )
    result = collect_rows(measurements.approx_measurement_quantiles(spark, data_dir))
    for row, (concept_id, values) in zip(result, exact_rows, strict=True):
        count = len(values)
        assert (*row[:3], row[-1]) == (concept_id, count, values[0], values[-1])
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:6]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_customers_per_month(spark, data_dir):
    monthly_customers = query_rows(
        """
        SELECT date_trunc('month', order_date)::DATE, list(customer_id) FROM order_ledger GROUP BY 1
        """,
        data_dir,
    )
    expected, seen = [], set()
    for month, customer_ids in monthly_customers:
        seen.update(customer_ids)
        estimates = near(len(set(customer_ids)), 0.05), near(len(seen), 0.05)
        expected.append((month, len(customer_ids), *estimates))
    assert collect_rows(orders.approx_customers_per_month(spark, data_dir)) == expected


def test_column_statistics(spark, data_dir):
    result = collect_rows(orders.orders_column_statistics(spark, data_dir))
    assert len(result) == 6
    for name, *stats in result:
        [(*exact_stats, distinct_count)] = query_rows(
            f"""
            SELECT count(*), count(*) - count({name}), min({name})::TEXT, max({name})::TEXT,
                   count(DISTINCT {name})
            FROM order_ledger
            """,
            data_dir,
        )
        assert stats == [*exact_stats, near(distinct_count, 0.05)]
