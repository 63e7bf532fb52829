"""Word count operators. Text is split on single spaces, so a word may be an empty string."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.operators.ordering import rank_descending
from millrace.scratch import materialize


def tokenize_words(lines: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per word, with its one-based position in ``word_no``."""
    other_cols = [name for name in lines.columns if name != text_col]
    tokens = lines.select(
        *other_cols, F.posexplode(words(text_col)).alias("index", "word")
    )
    return tokens.select(
        *other_cols, (F.col("index").cast("long") + 1).alias("word_no"), "word"
    )


def count_words(lines: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences`` of each word."""
    tokens = lines.select(F.explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def count_words_and_lines(
    lines: DataFrame, text_col: str, line_count_col: str = "line_count"
) -> DataFrame:
    """Count the ``occurrences`` of each word and the number of lines that contain it.

    Each line is exploded twice: into all its words and into its distinct words. Both counts are
    then plain sums, which need one shuffle and no distinct aggregate, and support streaming input.
    """
    word_arrays = F.array("words", F.array_distinct("words"))
    return (
        lines.select(words(text_col).alias("words"))
        .select(F.posexplode(word_arrays).alias("is_distinct", "listed"))
        .select("is_distinct", F.explode("listed").alias("word"))
        .groupBy("word")
        .agg(
            F.sum(1 - F.col("is_distinct")).alias("occurrences"),
            F.sum("is_distinct").alias(line_count_col),
        )
    )


def rank_words(lines: DataFrame, text_col: str) -> DataFrame:
    """Rank all words by descending frequency. Ties share the same ``place``."""
    return rank_descending(count_words(lines, text_col), "occurrences")


def top_words(lines: DataFrame, text_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent words, numbered from 1, with ties in code-point order."""
    order_by = [F.desc("occurrences"), F.asc("word")]
    top_counts = count_words(lines, text_col).orderBy(*order_by).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return top_counts.select(rank.alias("place"), "word", "occurrences")


def find_frequent_words(lines: DataFrame, text_col: str, min_share: float) -> DataFrame:
    """Find words that account for at least ``min_share`` of all words, with estimated counts.

    Each task keeps a fixed-size Misra-Gries summary, so the full vocabulary is never shuffled.
    The merged summaries undercount a word by at most ``min_share / 4`` of the total word count.
    There are no false negatives, and no word with a share below ``0.75 * min_share`` is returned.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie above 0 and not above 1.")
    capacity = int(4 / min_share)

    def prune_counts(counts: pa.Table) -> pa.Table:
        if len(counts) <= capacity:
            return counts
        threshold = np.partition(counts["count"].to_numpy(), -capacity - 1)[
            -capacity - 1
        ]
        top_counts = counts.filter(pc.greater(counts["count"], threshold))
        return top_counts.set_column(
            1, "count", pc.subtract(top_counts["count"], threshold)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "count": pa.int64()})
        summary, token_count = schema.empty_table(), 0
        for batch in batches:
            tokens = pc.split_pattern(batch[0], " ").flatten()
            token_count += len(tokens)
            batch_counts = prune_counts(
                pa.table(tokens.value_counts().flatten(), schema=schema)
            )
            grouped = pa.concat_tables([summary, batch_counts]).group_by(
                "word", use_threads=False
            )
            summary = prune_counts(
                grouped.aggregate([("count", "sum")]).rename_columns(schema.names)
            )
        yield from summary.to_batches()
        # Words are never null, so a null sentinel row can hold the exact total.
        yield pa.record_batch([[None], [token_count]], schema=schema)

    estimates = materialize(
        lines.select(text_col)
        .mapInArrow(summarize_partition, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count_estimate"))
    )
    total_words = estimates.filter(F.isnull("word")).select("count_estimate").scalar()
    return (
        estimates.filter(F.isnotnull("word"))
        .withColumn("total_words", total_words)
        .filter(F.col("count_estimate") >= F.col("total_words") * (0.75 * min_share))
    )
