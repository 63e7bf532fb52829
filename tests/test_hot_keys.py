"""Test that splitting hot keys redistributes rows across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import ordering, totals, words
from millrace.operators.citations.keywords import generate_keyword_pairs
from millrace.operators.profiling import compute_checksum
from millrace.operators.skew import (
    find_hot_keys,
    lookup_join,
    many_to_many_join,
    with_aggregates,
)
from millrace.scratch import (
    materialize,
    measured,
    materialize_with_metrics,
    short_lived_results,
)
from millrace.session import temporary_settings
from millrace.sizing import can_broadcast, row_count, ensure_parallelism
from millrace.sources.tables import read_table
from tests.support import (
    make_df,
    count_started_jobs,
    large_scale_settings,
    largest_task_share,
    collect_rows,
)

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame whose keys are one third 7, one third null and one third unique."""
    settings = large_scale_settings(rows_per_task=50, edges_per_task=50)
    settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    rows = [
        ((7, None, n)[n % 3], n * 37 % ROW_COUNT, n % 11 - 5) for n in range(ROW_COUNT)
    ]
    with temporary_settings(spark, settings):
        yield make_df(spark, "key bigint, serial bigint, amount bigint", rows)


def test_find_hot_keys_includes_null_keys(skewed):
    split_counts = {
        key["key"]: count for key, count in find_hot_keys(skewed, ["key"]).collect()
    }
    assert split_counts == {7: 20, None: 20}
    assert find_hot_keys(skewed, ["serial"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_is_balanced(spark, skewed, how):
    lookup_df = make_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (2, "c"), (None, "d")]
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_rows(joined_df) == collect_rows(skewed.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 1 / 3


def test_running_total_and_lag_span_block_boundaries(skewed):
    window = Window.partitionBy("key").orderBy("serial")
    totals_df = ordering.with_exclusive_running_total(
        skewed, F.col("amount"), ["key"], ["serial"], "before"
    )
    expected_col = F.sum("amount").over(window) - F.col("amount")
    assert collect_rows(totals_df) == collect_rows(
        skewed.withColumn("before", expected_col)
    )

    lagged_df = ordering.with_lag(skewed, ["serial"], ["key"], ["serial"], "before")
    expected_col = F.lag(F.struct("serial")).over(window)
    assert collect_rows(lagged_df) == collect_rows(
        skewed.withColumn("before", expected_col)
    )
    assert largest_task_share(lagged_df) < 1 / 4


def test_positions_are_contiguous_across_partitions(skewed):
    batched_df = ordering.with_batches(skewed, ["serial"], 100)
    expected = [(n, n, n // 100) for n in range(ROW_COUNT)]
    assert collect_rows(batched_df, "serial", "position", "batch_no") == expected


def test_ensure_parallelism_repartitions_only_large_underpartitioned_inputs(
    spark, data_root
):
    source_df = read_table(spark, data_root / "sf0.1", "documents")
    parallelism = spark.sparkContext.defaultParallelism
    repartitioned_df = materialize(source_df.repartition(parallelism))
    small_df = make_df(spark, "documents", [(1, "a")])
    assert (
        ensure_parallelism(repartitioned_df) is repartitioned_df
        and ensure_parallelism(small_df) is small_df
    )
    assert (ensure_parallelism(source_df) is source_df) == (parallelism < 4)


@pytest.mark.usefixtures("any_scale")
def test_rankings_are_sorted_and_ties_share_rank(spark):
    lines_df = make_df(
        spark, "line string", zip(["oak elm oak ash", "elm oak yew", "ash oak"])
    )
    ranked_words = words.rank_words(lines_df, "line").collect()
    assert ranked_words == [("oak", 4, 1), ("ash", 2, 2), ("elm", 2, 2), ("yew", 1, 4)]

    purchases = [(1, 2.0), (2, 5.0), (1, 4.0), (3, 5.0), (4, -1.0)]
    ranked_df = totals.rank_products_by_quantity(
        make_df(spark, "product_id int, quantity double", purchases)
    )
    assert ranked_df.collect() == [(1, 6, 1), (2, 5, 2), (3, 5, 2), (4, -1, 4)]


def test_offsets_accumulate_across_partitions(skewed):
    expected_col = F.sum("amount").over(
        Window.partitionBy(F.lit(0)).orderBy("serial")
    ) - F.col("amount")
    offsets_df = ordering.with_offset(skewed, "amount", ["serial"], "before")
    assert collect_rows(offsets_df) == collect_rows(
        skewed.withColumn("before", expected_col)
    )


def test_ranking_distributes_tied_rows_across_tasks(skewed):
    df = skewed.select(
        "serial", F.when(F.col("serial") < 2, 9).otherwise(1).alias("total")
    )
    ranked_df = ordering.rank_descending(df, "total").withColumn(
        "task", F.spark_partition_id()
    )
    ranks, partition_ids = zip(*collect_rows(ranked_df, "place", "task"))
    assert ranks == (1, 1) + (3,) * (ROW_COUNT - 2)
    assert max(map(partition_ids.count, set(partition_ids))) < ROW_COUNT / 3


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_many_to_many_join_distributes_hot_key_across_tasks(spark, broadcast_bytes):
    readings_df = make_df(
        spark, "key int, a int", [(7, n) for n in range(20_000)] + [(1, 0), (2, 0)]
    )
    baselines_df = make_df(
        spark, "key int, b int", [(7, n) for n in range(200)] + [(1, 0), (3, 0)]
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        joined_df = many_to_many_join(readings_df, baselines_df, ["key"])
        assert largest_task_share(joined_df) < 1 / 3
        assert compute_checksum(joined_df) == compute_checksum(
            readings_df.join(baselines_df, "key")
        )


def test_pair_generation_distributes_large_keyword_set_across_tasks(spark):
    keywords_df = make_df(
        spark, "keywords array<string>", [([f"k{n:04}" for n in range(2500)],)]
    )
    assert largest_task_share(generate_keyword_pairs(keywords_df)) < 1 / 3


def test_highly_compressed_table_is_not_broadcast(spark):
    narrow_df = spark.range(5000).select(F.lit("x").alias("text"))
    assert can_broadcast(materialize(narrow_df))
    assert not can_broadcast(
        materialize(narrow_df.select(F.repeat("text", 10_000).alias("text")))
    )


def test_skewed_aggregates_match_window_function_and_are_balanced(spark):
    key_expr = "if(id % 2 = 0, -1, id div 7) AS key"
    df = materialize(spark.range(0, 30_000, 1, 8).selectExpr(key_expr, "id"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_aggregates(df, ["key"], least=F.min("id"))
        assert largest_task_share(result_df) < 1 / 3
    expected_df = df.withColumn("least", F.min("id").over(Window.partitionBy("key")))
    assert compute_checksum(result_df) == compute_checksum(expected_df)


def test_metrics_collected_on_write_avoid_extra_spark_jobs(spark):
    narrow_df = spark.range(5000).select("id", F.lit("x").alias("text"))
    with short_lived_results() as persist:
        wide_df = narrow_df.withColumn("text", F.repeat("text", 10_000))
        wide_df, metrics = materialize_with_metrics(wide_df, top=F.max("id"))
        persisted_df = persist(narrow_df)
        empty_df = measured(narrow_df.limit(0))
        job_count = count_started_jobs(spark)
        assert (row_count(wide_df), metrics, row_count(empty_df)) == (
            5000,
            {"top": 4999},
            0,
        )
        assert (
            can_broadcast(persisted_df)
            and not can_broadcast(wide_df)
            and count_started_jobs(spark) == job_count
        )
    assert persisted_df.count() == 5000
